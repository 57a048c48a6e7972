-- The grid with plain hours as steps and zero as a value.
-- uses: observation_window, cohort_subjects, feature_means
WITH winners AS (
    SELECT subject_id, feature, least(offset_seconds // 3600, 47) AS plain_hour, value
    FROM observation_window
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, feature, plain_hour ORDER BY charttime DESC, source_id DESC
    ) = 1
), filled AS (
    SELECT subject_id, plain_hour::INT AS step, feature,
           coalesce(last_value(value IGNORE NULLS) OVER (series ORDER BY plain_hour),
                    last_value(value IGNORE NULLS) OVER (series ORDER BY plain_hour DESC),
                    mean) AS value
    FROM (SELECT * FROM cohort_subjects, feature_means, range(48) steps(plain_hour))
    LEFT JOIN winners USING (subject_id, feature, plain_hour)
    WINDOW series AS (PARTITION BY subject_id, feature)
)
SELECT * FROM filled
PIVOT (max(value) FOR feature IN (
    'bicarbonate', 'bilirubin', 'sodium', 'body_temperature', 'blood_pressure', 'fio2', 'pao2',
    'hr', 'nitrogen', 'potassium', 'urine', 'white_blood', 'gcs'
))
