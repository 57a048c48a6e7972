-- The observed part of each sequence in zero-padded batches of 32.
-- uses: labelled_sequences, observation_window, ordered_split
WITH sized AS (
    SELECT subject_id, position // 32 AS batch_no, coalesce(max(step), 0) + 1 AS n_steps
    FROM ordered_split LEFT JOIN observation_window USING (subject_id)
    GROUP BY subject_id, position
), batched AS (
    SELECT *, max(n_steps) OVER (PARTITION BY batch_no) AS longest,
           row_number() OVER (PARTITION BY batch_no ORDER BY n_steps DESC, subject_id) - 1 AS slot
    FROM sized
)
SELECT subject_id, batch_no, slot::INT AS slot, n_steps AS length, label,
       list_transform(seq[1:longest], lambda cells, place:
           list_transform(cells, lambda cell: if(place <= n_steps, coalesce(cell, 0), 0)::FLOAT)
       ) AS seq
FROM batched JOIN labelled_sequences USING (subject_id)
