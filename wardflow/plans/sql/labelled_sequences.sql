-- Each subject's grid as one matrix, with the label.
-- uses: hourly_grid, cohort_subjects
SELECT subject_id, list([
    bicarbonate, bilirubin, sodium, body_temperature, blood_pressure, fio2, pao2, hr,
    nitrogen, potassium, urine, white_blood, gcs
] ORDER BY step) AS seq, count(*)::INT AS length, label
FROM hourly_grid JOIN cohort_subjects USING (subject_id)
GROUP BY subject_id, label
