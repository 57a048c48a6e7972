-- Length, age, order and eligibility of every stay of a known patient.
SELECT icustay_id, subject_id, icu_length_of_stay, age,
       CASE WHEN age >= 300 THEN 90 ELSE age END AS capped_age,
       icustay_id_order,
       coalesce(icustay_id_order = 1 AND age >= 16 AND icu_length_of_stay >= 2, false) AS eligible
FROM (
    SELECT icustay_id, subject_id,
           date_diff('second', intime, outtime) / 86400 AS icu_length_of_stay,
           date_diff('second', dob, intime) / 86400 / 365.242::DOUBLE AS age,
           (rank() OVER (PARTITION BY subject_id ORDER BY intime NULLS FIRST))::INT
               AS icustay_id_order
    FROM icustays JOIN patients USING (subject_id)
)
