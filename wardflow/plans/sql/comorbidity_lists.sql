-- The subjects with a diagnosis in the ICD-9 ranges of each condition.
SELECT DISTINCT comorbidity, subject_id
FROM diagnoses_icd
JOIN (VALUES
    ('aids', '042', '0449'),
    ('hem', '20000', '20238'), ('hem', '20240', '20248'), ('hem', '20250', '20382'),
    ('hem', '20400', '20522'), ('hem', '20580', '20702'), ('hem', '20720', '20892'),
    ('hem', '2386', '2386'), ('hem', '2733', '2733'),
    ('mets', '1960', '1991'), ('mets', '20970', '20975'), ('mets', '20979', '20979'),
    ('mets', '78951', '78951')
) ranges(comorbidity, low, high)
    ON rpad(icd9_code, 5, ' ') BETWEEN rpad(low, 5, ' ') AND rpad(high, 5, ' ')
