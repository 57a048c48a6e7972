-- The first number of every lab result.
SELECT row_id, itemid, CASE WHEN isfinite(found) THEN found END AS number
FROM (
    SELECT *, TRY_CAST(regexp_extract(value, '[-+]?[0-9]*\.[0-9]+|[0-9]+') AS DOUBLE) AS found
    FROM labevents
)
