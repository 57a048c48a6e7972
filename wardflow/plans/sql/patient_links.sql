-- Each patient and code once, with the degrees of both.
-- uses: coded_events
SELECT *, count(*) OVER (PARTITION BY subject_id) AS n_codes,
       count(*) OVER (PARTITION BY code) AS n_holders
FROM (SELECT DISTINCT subject_id, kind || ':' || code AS code FROM coded_events)
