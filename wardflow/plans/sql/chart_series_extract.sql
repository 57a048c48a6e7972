-- The chart rows of the four bedside features, by item code.
SELECT feature, row_id, subject_id, hadm_id,
       CASE WHEN feature <> 'fio2' THEN icustay_id END AS icustay_id, charttime, value
FROM chartevents
JOIN (VALUES
    ('hr', [211, 220045]),
    ('blood_pressure', [51, 442, 455, 6701, 220179, 220050]),
    ('body_temperature', [678, 223761, 676, 223762]),
    ('fio2', [223835, 3420, 3422, 190])
) features(feature, items) ON list_contains(items, itemid)
