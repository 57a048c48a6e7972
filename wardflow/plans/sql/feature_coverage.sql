-- How the cells of each feature were filled.
-- uses: feature_names, grid_cells
SELECT feature, count(DISTINCT subject_id) AS n_subjects,
       count(DISTINCT subject_id) FILTER (measured IS NOT NULL) AS n_subjects_measured,
       count(measured) AS n_measured,
       count(forward) FILTER (measured IS NULL) AS n_forward,
       count(backward) FILTER (forward IS NULL) AS n_backward,
       count(step) FILTER (forward IS NULL AND backward IS NULL) AS n_mean
FROM feature_names LEFT JOIN grid_cells USING (feature)
GROUP BY feature
