-- The first service of every admission.
SELECT hadm_id, row_id AS service_row_id, transfertime, curr_service,
       coalesce(lower(curr_service) LIKE '%surg%', false)::INT AS surgical,
       count(row_id) OVER (PARTITION BY hadm_id) AS n_services
FROM admissions LEFT JOIN services USING (hadm_id)
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY transfertime NULLS FIRST, row_id) = 1
