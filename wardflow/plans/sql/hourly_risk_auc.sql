-- Accuracy and rank-sum ROC area of the stored logistic model at every step.
-- uses: hourly_margins
SELECT step, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       count(*) FILTER (margin > 0) AS n_flagged,
       avg(((margin > 0) = (label = 1))::INT) AS accuracy,
       (avg(midrank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS midrank
    FROM hourly_margins
    WINDOW by_risk AS (PARTITION BY step ORDER BY margin)
)
GROUP BY step
