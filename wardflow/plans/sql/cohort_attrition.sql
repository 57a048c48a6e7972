-- Stays and subjects left after each cohort rule.
-- uses: stay_rank
SELECT 0 AS stage_no, 'all_stays' AS stage, count(*) AS n_stays,
       count(DISTINCT subject_id) AS n_subjects
FROM icustays
UNION ALL
SELECT 1, 'known_patient', count(*), count(DISTINCT subject_id) FROM stay_rank
UNION ALL
SELECT 2, 'first_stay', count(*), count(DISTINCT subject_id) FROM stay_rank
WHERE icustay_id_order = 1
UNION ALL
SELECT 3, 'adult', count(*), count(DISTINCT subject_id) FROM stay_rank
WHERE icustay_id_order = 1 AND age >= 16
UNION ALL
SELECT 4, 'two_days', count(*), count(DISTINCT subject_id) FROM stay_rank WHERE eligible
