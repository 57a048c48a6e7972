-- The winning version of every stored or delivered chart row.
-- uses: csv_chartevents_load
SELECT * EXCLUDE (path, line_no),
       CASE WHEN path IS NULL THEN 'kept'
            WHEN row_id IN (SELECT row_id FROM chartevents) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT * FROM chartevents UNION ALL BY NAME SELECT * FROM csv_chartevents_load)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY storetime DESC NULLS LAST, path DESC NULLS LAST, line_no DESC
) = 1
