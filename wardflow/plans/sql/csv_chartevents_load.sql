-- The delivered chart lines with readable ids, typed by header name.
-- uses: delivered_lines
WITH cells AS (
    SELECT path, line_no, unnest(names) AS name, unnest(fields) AS field
    FROM delivered_lines
    WHERE accepted AND table_name = 'chartevents'
), readings AS (
    SELECT *,
           if(field SIMILAR TO ' *[-+]?\d+ *', TRY_CAST(field AS BIGINT), NULL) AS whole,
           if(field SIMILAR TO ' *[-+]?[\d.]+([eE][-+]?\d+)? *', TRY_CAST(field AS DOUBLE), NULL)
               AS number,
           if(field SIMILAR TO ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *',
              try_strptime(trim(field), '%Y-%m-%d %H:%M:%S'), NULL) AS moment
    FROM cells
)
SELECT path, line_no,
       max(whole) FILTER (name = 'row_id') AS row_id,
       max(whole) FILTER (name = 'subject_id') AS subject_id,
       max(whole) FILTER (name = 'hadm_id') AS hadm_id,
       max(whole) FILTER (name = 'icustay_id') AS icustay_id,
       max(TRY_CAST(whole AS INT)) FILTER (name = 'itemid') AS itemid,
       max(moment) FILTER (name = 'charttime') AS charttime,
       max(moment) FILTER (name = 'storetime') AS storetime,
       max(field) FILTER (name = 'value') AS value,
       max(number) FILTER (name = 'valuenum' AND isfinite(number)) AS valuenum,
       max(field) FILTER (name = 'valueuom') AS valueuom,
       max(TRY_CAST(whole AS INT)) FILTER (name = 'error') AS error
FROM readings
GROUP BY path, line_no
HAVING row_id IS NOT NULL AND subject_id IS NOT NULL
