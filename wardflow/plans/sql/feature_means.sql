-- The mean of each feature over all its values.
-- uses: feature_names, feature_series
SELECT feature, count(s.feature) AS n_rows, count(value) AS n_values, avg(value) AS mean
FROM feature_names LEFT JOIN feature_series s USING (feature)
GROUP BY feature
