-- One row per cohort subject, with anchor time, index stay and label.
-- uses: cohort
SELECT subject_id, min(intime) AS anchor_time, min(icustay_id) AS index_stay, expire_flag AS label
FROM cohort JOIN patients USING (subject_id)
GROUP BY subject_id, expire_flag
