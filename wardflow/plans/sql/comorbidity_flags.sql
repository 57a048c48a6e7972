-- A flag per patient and condition.
-- uses: comorbidity_lists
SELECT subject_id,
       (count(*) FILTER (comorbidity = 'aids'))::INT AS aids,
       (count(*) FILTER (comorbidity = 'hem'))::INT AS hem,
       (count(*) FILTER (comorbidity = 'mets'))::INT AS mets
FROM patients LEFT JOIN comorbidity_lists USING (subject_id)
GROUP BY subject_id
