-- The admission class of every stay with a known admission.
-- uses: first_service
SELECT icustay_id, s.subject_id,
       CASE WHEN surgical = 0 OR a.admission_type IS NULL THEN 'Medical'
            WHEN a.admission_type = 'ELECTIVE' THEN 'ScheduledSurgical'
            ELSE 'UnscheduledSurgical' END AS admission_class
FROM icustays s JOIN admissions a USING (hadm_id) JOIN first_service USING (hadm_id)
