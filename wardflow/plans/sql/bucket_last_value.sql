-- The last observation of every cell.
-- uses: observation_window
SELECT subject_id, feature, step,
       count(*) OVER (PARTITION BY subject_id, feature, step) AS n_observations, charttime, value
FROM observation_window
QUALIFY row_number() OVER (
    PARTITION BY subject_id, feature, step ORDER BY charttime DESC, source_id DESC
) = 1
