-- What the store of the cohort's series holds.
-- uses: feature_series, cohort_subjects
SELECT subject_id, feature, count(*) AS n_rows, count(value) AS n_values,
       min(charttime) AS first_time, max(charttime) AS last_time
FROM feature_series JOIN cohort_subjects USING (subject_id)
GROUP BY subject_id, feature
