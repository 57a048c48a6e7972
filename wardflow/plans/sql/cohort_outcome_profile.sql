-- The cohort by admission class and conditions.
-- uses: cohort_subjects, stay_rank, admission_type, comorbidity_flags
SELECT coalesce(t.admission_class, 'Unknown') AS admission_class, aids, hem, mets,
       count(*) AS n_subjects, sum(label)::BIGINT AS n_died, avg(label) AS death_rate,
       avg(capped_age) AS mean_age, avg(icu_length_of_stay) AS mean_length_of_stay
FROM cohort_subjects
JOIN comorbidity_flags USING (subject_id)
JOIN stay_rank r ON r.icustay_id = index_stay
LEFT JOIN admission_type t ON t.icustay_id = index_stay
GROUP BY ALL
