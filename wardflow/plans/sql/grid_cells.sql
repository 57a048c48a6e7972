-- Every cell of the grid as a row, with each way of filling it and the final value.
-- uses: cohort_subjects, feature_means, bucket_last_value
SELECT *, coalesce(forward, backward, mean) AS value
FROM (
    SELECT subject_id, label, feature, step::INT AS step, mean, nullif(value, 0) AS measured,
           last_value(measured IGNORE NULLS)
               OVER (PARTITION BY subject_id, feature ORDER BY step) AS forward,
           last_value(measured IGNORE NULLS)
               OVER (PARTITION BY subject_id, feature ORDER BY step DESC) AS backward
    FROM (SELECT * FROM cohort_subjects, feature_means, range(48) steps(step))
    LEFT JOIN bucket_last_value USING (subject_id, feature, step)
)
