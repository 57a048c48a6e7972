-- Admission flags, age and blood cancer flag of every classified stay.
-- uses: admission_type, stay_rank, comorbidity_lists
SELECT icustay_id, subject_id,
       (admission_class = 'Medical')::INT AS ad_m,
       (admission_class = 'UnscheduledSurgical')::INT AS ad_u,
       (admission_class = 'ScheduledSurgical')::INT AS ad_s,
       coalesce(capped_age, avg(capped_age) OVER ()) AS age,
       (subject_id IN (SELECT subject_id FROM comorbidity_lists WHERE comorbidity = 'hem'))::INT
           AS hem,
       icustay_id IN (SELECT icustay_id FROM stay_rank WHERE eligible) AS in_cohort
FROM admission_type
LEFT JOIN (SELECT DISTINCT subject_id, capped_age FROM stay_rank WHERE eligible) USING (subject_id)
