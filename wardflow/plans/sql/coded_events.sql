-- Every event of a known patient that has a code.
SELECT * FROM (
    SELECT d.subject_id, 'diagnosis' AS kind, icd9_code AS code, admittime AS event_time,
           seq_num::VARCHAR AS detail, -seq_num::BIGINT AS tie_break
    FROM diagnoses_icd d LEFT JOIN admissions USING (hadm_id)
    UNION ALL
    SELECT subject_id, 'medication', drug, startdate, NULL, 0 FROM medications
    UNION ALL
    SELECT subject_id, 'lab', itemid::VARCHAR, charttime, value, row_id FROM labevents
)
WHERE code IS NOT NULL AND subject_id IN (SELECT subject_id FROM patients)
