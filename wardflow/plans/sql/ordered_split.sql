-- The cohort cut 60, 20, 20 in id order.
-- uses: cohort_subjects
SELECT subject_id, position,
       CASE WHEN position < 3 * n // 5 THEN 'train'
            WHEN position < 4 * n // 5 THEN 'validation'
            ELSE 'test' END AS split
FROM (
    SELECT subject_id, row_number() OVER (ORDER BY subject_id) - 1 AS position,
           count(*) OVER () AS n
    FROM cohort_subjects
)
