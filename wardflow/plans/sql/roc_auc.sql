-- ROC areas by the rank-sum formula.
-- uses: judged_predictions
SELECT run_name, epoch, split,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(margin_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
       (avg(logit_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0)
           AS auc_max_logit
FROM (
    SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS margin_rank,
           (rank() OVER by_logit + count(*) OVER by_logit) / 2 AS logit_rank
    FROM judged_predictions
    WINDOW by_margin AS (PARTITION BY run_name, epoch, split ORDER BY margin),
           by_logit AS (PARTITION BY run_name, epoch, split ORDER BY max_logit)
)
GROUP BY run_name, epoch, split
