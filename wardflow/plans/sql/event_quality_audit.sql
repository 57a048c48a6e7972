-- The doubtful rows of each extracted feature.
-- uses: extracted_numbers
SELECT feature, count(*) AS n_rows,
       count(*) FILTER (charttime IS NULL) AS n_no_time,
       count(*) FILTER (subject_id NOT IN (SELECT subject_id FROM patients)) AS n_unknown_subject,
       count(*) FILTER (number IS NULL) AS n_no_number,
       count(number) FILTER (digits <> value) AS n_extra_text,
       count(*) FILTER (number = 0) AS n_zero,
       count(*) FILTER (error = 1) AS n_error,
       count(*) - count(DISTINCT (subject_id, itemid, charttime, value)) AS n_repeats
FROM extracted_numbers
GROUP BY feature
