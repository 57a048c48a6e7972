-- Every patient and every code.
-- uses: coded_events
SELECT 'patient' AS kind, subject_id::VARCHAR AS vertex_key, gender, dob, dod FROM patients
UNION ALL BY NAME
SELECT DISTINCT kind, code AS vertex_key FROM coded_events
