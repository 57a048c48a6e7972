-- The fluid outputs with one of the 26 urine item codes.
SELECT row_id, subject_id, hadm_id, icustay_id, charttime, value
FROM outputevents
WHERE itemid IN (
    40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056, 40405, 40428, 40086, 40096,
    40651, 226559, 226560, 226561, 226584, 226563, 226564, 226565, 226567, 226557, 226558,
    227488, 227489
)
