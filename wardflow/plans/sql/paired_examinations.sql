-- Each coma examination beside the latest earlier one under six hours old.
-- uses: gcs_components
WITH recent AS (
    SELECT e.icustay_id, e.charttime, p.charttime AS prev_charttime, p.motor AS prev_motor,
           p.verbal AS prev_verbal, p.eyes AS prev_eyes
    FROM gcs_components e
    ASOF JOIN gcs_components p ON e.icustay_id = p.icustay_id AND e.charttime > p.charttime
    WHERE date_diff('second', p.charttime, e.charttime) < 6 * 3600
)
SELECT *, list_count([coalesce(motor, prev_motor), coalesce(verbal, prev_verbal),
                      coalesce(eyes, prev_eyes)])::INT AS components_measured
FROM gcs_components LEFT JOIN recent USING (icustay_id, charttime)
