-- The grid that falls back on the training subjects' means.
-- uses: grid_cells, feature_series, ordered_split
WITH train_means AS (
    SELECT feature, avg(value) AS train_mean
    FROM feature_series JOIN ordered_split USING (subject_id)
    WHERE split = 'train'
    GROUP BY feature
), filled AS (
    SELECT subject_id, step, split, feature, coalesce(forward, backward, train_mean) AS value
    FROM grid_cells JOIN ordered_split USING (subject_id) LEFT JOIN train_means USING (feature)
)
SELECT * FROM filled
PIVOT (max(value) FOR feature IN (
    'bicarbonate', 'bilirubin', 'sodium', 'body_temperature', 'blood_pressure', 'fio2', 'pao2',
    'hr', 'nitrogen', 'potassium', 'urine', 'white_blood', 'gcs'
))
