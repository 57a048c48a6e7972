-- The preferred coma score of each stay and clock hour.
-- uses: gcs_series
SELECT icustay_id, date_trunc('hour', charttime) AS chart_hour, charttime, gcs,
       list_count([gcs_motor, gcs_verbal, gcs_eyes])::INT AS components_measured, endotrach_flag,
       count(*) OVER (PARTITION BY icustay_id, chart_hour) AS n_candidates
FROM gcs_series
WHERE icustay_id IS NOT NULL AND charttime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icustay_id, chart_hour
    ORDER BY components_measured DESC, endotrach_flag, gcs, charttime DESC
) = 1
