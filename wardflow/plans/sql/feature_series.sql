-- All 13 numeric series.
-- uses: extracted_numbers, gcs_series, cohort
SELECT feature, row_id AS source_id, subject_id, charttime,
       if(feature = 'body_temperature' AND number < 50, 1.8 * number + 32, number) AS value
FROM extracted_numbers
UNION ALL
SELECT 'gcs', icustay_id, subject_id, charttime, gcs
FROM gcs_series LEFT JOIN cohort USING (icustay_id)
