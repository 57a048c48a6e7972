-- The cells of the four bedside features.
-- uses: bucket_last_value
SELECT * FROM bucket_last_value
WHERE feature IN ('hr', 'blood_pressure', 'body_temperature', 'fio2')
