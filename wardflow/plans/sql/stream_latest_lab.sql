-- Each known patient's latest result per lab item.
SELECT subject_id, itemid, row_id, charttime, value
FROM labevents JOIN patients USING (subject_id)
QUALIFY row_number() OVER (
    PARTITION BY subject_id, itemid ORDER BY charttime DESC NULLS LAST, row_id DESC
) = 1
