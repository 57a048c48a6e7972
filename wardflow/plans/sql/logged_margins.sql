-- The trainer's distinct rows, with margin and larger logit where they are usable.
SELECT run_name, epoch, subject_id, split, batch_no, label, logits,
       if(usable, logits[2] - logits[1], NULL) AS margin,
       if(usable, list_max(logits), NULL) AS max_logit,
       (margin > 0)::INT AS prediction
FROM (
    SELECT DISTINCT *, len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]) AS usable
    FROM model_outputs
)
