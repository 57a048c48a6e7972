-- Rows and subjects of the 19 extracts.
-- uses: patients_clean, cohort, feature_names, feature_series, comorbidity_lists, admission_type
WITH names(extract_name) AS (
    SELECT feature FROM feature_names
    UNION ALL
    SELECT unnest(['patients', 'icustays', 'aids', 'hem', 'mets', 'admission_type'])
), owners(name, id) AS (
    SELECT 'patients', subject_id FROM patients_clean
    UNION ALL SELECT 'icustays', subject_id FROM cohort
    UNION ALL SELECT feature, if(feature = 'gcs', source_id, subject_id) FROM feature_series
    UNION ALL SELECT comorbidity, subject_id FROM comorbidity_lists
    UNION ALL SELECT 'admission_type', subject_id FROM admission_type
)
SELECT extract_name, count(name) AS n_rows, count(DISTINCT id) AS n_subjects
FROM names LEFT JOIN owners ON name = extract_name
GROUP BY extract_name
