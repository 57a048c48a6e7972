-- The coma score of every examination.
-- uses: paired_examinations
SELECT icustay_id, charttime,
       CASE WHEN coalesce(verbal, prev_verbal) = 0 THEN 15
            ELSE coalesce(motor, if(after_tube, NULL, prev_motor), 6)
               + coalesce(verbal, if(after_tube, NULL, prev_verbal), 5)
               + coalesce(eyes, if(after_tube, NULL, prev_eyes), 4) END AS gcs,
       coalesce(motor, prev_motor) AS gcs_motor,
       coalesce(verbal, prev_verbal) AS gcs_verbal,
       coalesce(eyes, prev_eyes) AS gcs_eyes,
       endotrach_flag
FROM (SELECT *, prev_verbal = 0 AS after_tube FROM paired_examinations)
