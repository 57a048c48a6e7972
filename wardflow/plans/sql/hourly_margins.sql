-- The log-odds of the stored logistic model at every step.
-- uses: grid_cells, feature_names
SELECT subject_id, label, step,
       any_value(bias.weights[1])::DOUBLE
           + sum(slope.weights[place]::DOUBLE * coalesce(value, 0) ORDER BY place) AS margin
FROM grid_cells JOIN feature_names USING (feature), model_weights slope, model_weights bias
WHERE slope.tensor = 'logistic.weight' AND bias.tensor = 'logistic.bias'
GROUP BY subject_id, label, step
