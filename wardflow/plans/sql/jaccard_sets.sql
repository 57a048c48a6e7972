-- Overlap of the diagnoses of successive admissions.
WITH coded AS (
    SELECT hadm_id, a.subject_id, admittime, list_distinct(list(icd9_code)) AS codes
    FROM admissions a LEFT JOIN diagnoses_icd USING (hadm_id)
    GROUP BY ALL
), paired AS (
    SELECT *, lag(hadm_id) OVER history AS prev_hadm_id, lag(codes) OVER history AS prev_codes
    FROM coded
    WINDOW history AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT hadm_id, subject_id, prev_hadm_id,
       len(list_intersect(codes, prev_codes))::INT AS n_shared,
       len(list_distinct(codes || prev_codes))::INT AS n_union,
       n_shared / greatest(n_union, 1) AS similarity
FROM paired
WHERE prev_hadm_id IS NOT NULL
