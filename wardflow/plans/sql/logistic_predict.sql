-- The stored logistic model at the last step.
-- uses: hourly_margins
SELECT subject_id, label, 1 / (1 + exp(-margin)) AS score, (margin > 0)::INT AS prediction
FROM hourly_margins
WHERE step = 47
