-- The observations of each cohort subject's first 48 hours.
-- uses: feature_series, cohort_subjects
SELECT s.*, date_diff('second', anchor_time, charttime) AS offset_seconds,
       greatest(offset_seconds // 3600 - 1, 0)::INT AS step
FROM feature_series s JOIN cohort_subjects USING (subject_id)
WHERE charttime BETWEEN anchor_time AND anchor_time + INTERVAL 48 HOUR
