-- Each subject's last grid row, with the label.
-- uses: hourly_grid, cohort_subjects
SELECT g.* EXCLUDE (step), label
FROM hourly_grid g JOIN cohort_subjects USING (subject_id)
WHERE step = 47
