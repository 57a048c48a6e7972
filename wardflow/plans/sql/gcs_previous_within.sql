-- What each coma examination may borrow from its predecessor.
-- uses: paired_examinations
SELECT icustay_id, charttime, prev_charttime, prev_motor, prev_verbal, prev_eyes,
       components_measured
FROM paired_examinations
