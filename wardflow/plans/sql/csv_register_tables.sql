-- Files, accepted lines and malformed lines per delivered table.
-- uses: delivered_lines
SELECT table_name, count(DISTINCT path) AS n_files, count(*) FILTER (accepted) AS n_rows,
       count(*) FILTER (NOT accepted) AS n_malformed
FROM delivered_lines
GROUP BY table_name
