-- Precision, recall, F1 and support per class, and their means.
-- uses: judged_predictions
WITH classes AS (
    SELECT run_name, epoch, split, class::VARCHAR AS entry,
           coalesce(avg(hit) FILTER (prediction = class), 0) AS "precision",
           coalesce(avg(hit) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support
    FROM judged_predictions JOIN range(2) both_classes(class) ON class IN (label, prediction)
    GROUP BY run_name, epoch, split, class
)
SELECT * FROM classes
UNION ALL
SELECT run_name, epoch, split, 'macro avg', avg("precision"), avg(recall), avg(f1),
       sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT run_name, epoch, split, 'weighted avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY ALL
