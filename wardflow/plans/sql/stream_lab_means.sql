-- The means of the laboratory features that occur.
-- uses: feature_means, lab_series_extract
SELECT * FROM feature_means
WHERE feature IN (SELECT feature FROM lab_series_extract)
