-- Each patient's latest event per code.
-- uses: coded_events
SELECT subject_id, kind, code, event_time, detail
FROM coded_events
QUALIFY row_number() OVER (
    PARTITION BY subject_id, kind, code
    ORDER BY event_time DESC NULLS LAST, tie_break DESC NULLS LAST
) = 1
