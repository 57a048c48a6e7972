-- Every delivered line with its table, its unquoted fields and those of its header.
WITH split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM csv_lines
), headers AS (
    SELECT path, list_transform(fields, lambda field: lower(field)) AS names
    FROM split_lines
    WHERE line_no = 1 AND line <> ''
)
SELECT *,
       coalesce(nullif(lower(regexp_extract(regexp_replace(path, '\.csv$', ''), '\w+$')), ''), path)
           AS table_name,
       if(line_no = 1 OR line = '', NULL, len(fields) IS NOT DISTINCT FROM len(names)) AS accepted
FROM split_lines LEFT JOIN headers USING (path)
