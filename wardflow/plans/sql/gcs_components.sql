-- One numbered coma examination per stay and time.
WITH entries AS (
    SELECT icustay_id, charttime, itemid,
           coalesce(itemid || ':' || value IN ('723:1.0 ET/Trach', '223900:No Response-ETT'), false)
               AS tube,
           CASE WHEN tube THEN 0 WHEN isfinite(valuenum) THEN valuenum END AS points
    FROM chartevents
    WHERE itemid IN (454, 223901, 723, 223900, 184, 220739) AND coalesce(error, 0) <> 1
)
SELECT icustay_id, charttime,
       max(points) FILTER (itemid IN (454, 223901)) AS motor,
       max(points) FILTER (itemid IN (723, 223900)) AS verbal,
       max(points) FILTER (itemid IN (184, 220739)) AS eyes,
       bool_or(tube)::INT AS endotrach_flag,
       row_number() OVER (PARTITION BY icustay_id ORDER BY charttime NULLS FIRST) AS rn
FROM entries
GROUP BY icustay_id, charttime
