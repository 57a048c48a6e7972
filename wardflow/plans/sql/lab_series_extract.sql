-- The lab rows of the seven laboratory features, by item code.
SELECT feature, row_id, subject_id, hadm_id, charttime, value
FROM labevents
JOIN (VALUES
    ('pao2', [50821, 50816]),
    ('nitrogen', [51006]),
    ('white_blood', [51300, 51301]),
    ('bicarbonate', [50882]),
    ('sodium', [950824, 50983]),
    ('potassium', [50822, 50971]),
    ('bilirubin', [50885])
) features(feature, items) ON list_contains(items, itemid)
