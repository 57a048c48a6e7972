-- The ten patients most similar to the first patient with a code.
-- uses: patient_links, jaccard_all_pairs
WITH scored AS (
    SELECT source_id, subject_id, coalesce(similarity, 0) AS similarity
    FROM patients
    JOIN (SELECT min(subject_id) AS source_id FROM patient_links) ON subject_id <> source_id
    LEFT JOIN jaccard_all_pairs ON subject_a = source_id AND subject_b = subject_id
)
SELECT source_id, (row_number() OVER (ORDER BY similarity DESC, subject_id))::INT AS position,
       subject_id, similarity
FROM scored
QUALIFY position <= 10
