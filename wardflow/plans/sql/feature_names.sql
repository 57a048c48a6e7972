-- The 13 features and their place among the model inputs, from 1.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'bicarbonate', 'bilirubin', 'sodium', 'body_temperature', 'blood_pressure', 'fio2', 'pao2',
    'hr', 'nitrogen', 'potassium', 'urine', 'white_blood', 'gcs'
] AS names)
