-- The eligible first stays.
-- uses: stay_rank
SELECT r.subject_id, hadm_id, icustay_id, intime, icu_length_of_stay, age, icustay_id_order
FROM stay_rank r JOIN icustays USING (icustay_id)
WHERE eligible
