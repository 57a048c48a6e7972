-- True and false positives at every distinct margin.
-- uses: judged_predictions
SELECT DISTINCT run_name, epoch, split, margin AS threshold,
       (sum(label) OVER at_least)::BIGINT AS tp, (sum(1 - label) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(label) OVER whole, 0) AS tpr,
       fp / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM judged_predictions
WINDOW whole AS (PARTITION BY run_name, epoch, split),
       at_least AS (PARTITION BY run_name, epoch, split ORDER BY margin DESC)
