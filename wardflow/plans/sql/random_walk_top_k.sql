-- The ten patients with the most mass after ten steps of a walk with restart.
-- uses: patient_links
WITH RECURSIVE origin AS (
    SELECT min(subject_id) AS source_id FROM patient_links
), moves AS (
    SELECT subject_id::VARCHAR AS vertex, code AS target, 0.85 / n_codes AS share FROM patient_links
    UNION ALL
    SELECT code, subject_id::VARCHAR, 0.85 / n_holders FROM patient_links
    UNION ALL
    SELECT 'restart', unnest(['restart', source_id::VARCHAR]), unnest([1, 0.15]) FROM origin
), walk(step, vertex, mass) AS (
    SELECT 0, unnest(['restart', source_id::VARCHAR]), 1::DOUBLE FROM origin
    UNION ALL
    SELECT step + 1, target, sum(mass * share)
    FROM walk JOIN moves USING (vertex)
    WHERE step < 10
    GROUP BY step, target
)
SELECT source_id, (row_number() OVER (ORDER BY mass DESC, subject_id))::INT AS position,
       subject_id, mass AS score
FROM walk JOIN patients ON vertex = subject_id::VARCHAR JOIN origin ON subject_id <> source_id
WHERE step = 10
QUALIFY position <= 10
