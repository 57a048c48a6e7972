-- The patient list as text without nulls.
SELECT subject_id,
       coalesce(gender, '') AS gender,
       coalesce(strftime(dob, '%Y-%m-%d %H:%M:%S'), '') AS dob,
       coalesce(strftime(dod, '%Y-%m-%d %H:%M:%S'), '') AS dod,
       coalesce(expire_flag::VARCHAR, '') AS expire_flag
FROM patients
WHERE subject_id IS NOT NULL
