-- The grid filled forward only.
-- uses: grid_cells
SELECT * FROM (SELECT subject_id, step, feature, forward AS value FROM grid_cells)
PIVOT (max(value) FOR feature IN (
    'bicarbonate', 'bilirubin', 'sodium', 'body_temperature', 'blood_pressure', 'fio2', 'pao2',
    'hr', 'nitrogen', 'potassium', 'urine', 'white_blood', 'gcs'
))
