-- Cohort subjects per label.
-- uses: cohort_subjects
SELECT label, count(*) AS n_subjects, count(*) / sum(count(*)) OVER () AS share
FROM cohort_subjects
GROUP BY label
