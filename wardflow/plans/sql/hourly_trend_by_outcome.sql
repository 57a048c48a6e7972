-- Each feature per label and step.
-- uses: grid_cells
SELECT label, feature, step, count(value) AS n_subjects, avg(value) AS mean,
       min(value) AS minimum, max(value) AS maximum
FROM grid_cells
GROUP BY label, feature, step
