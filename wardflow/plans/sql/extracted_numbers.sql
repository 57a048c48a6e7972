-- The rows of the twelve extracted features, with the first number of their text.
-- uses: chart_series_extract, lab_series_extract, urine_extract
SELECT *, regexp_extract(value, '[-+]?[0-9]*\.[0-9]+|[0-9]+') AS digits,
       CASE WHEN isfinite(TRY_CAST(digits AS DOUBLE)) THEN TRY_CAST(digits AS DOUBLE) END AS number
FROM (
    SELECT e.*, itemid, error FROM chart_series_extract e JOIN chartevents USING (row_id)
    UNION ALL BY NAME
    SELECT e.*, itemid FROM lab_series_extract e JOIN labevents USING (row_id)
    UNION ALL BY NAME
    SELECT 'urine' AS feature, e.*, itemid FROM urine_extract e JOIN outputevents USING (row_id)
)
