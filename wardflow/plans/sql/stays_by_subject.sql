-- All stays of the cohort's subjects, numbered by entry.
-- uses: cohort_subjects
SELECT subject_id, icustay_id, hadm_id, intime, outtime,
       (row_number() OVER (PARTITION BY subject_id ORDER BY intime, icustay_id))::INT AS position,
       anchor_time
FROM icustays JOIN cohort_subjects USING (subject_id)
