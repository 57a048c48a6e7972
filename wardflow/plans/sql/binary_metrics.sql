-- Confusion counts and the measures that follow from them.
-- uses: judged_predictions
SELECT run_name, epoch, split,
       count(*) FILTER (label = 1 AND hit = 1) AS tp, count(*) FILTER (label = 0 AND hit = 1) AS tn,
       count(*) FILTER (label = 0 AND hit = 0) AS fp, count(*) FILTER (label = 1 AND hit = 0) AS fn,
       avg(hit) FILTER (prediction = 1) AS "precision",
       avg(hit) FILTER (label = 1) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
       avg(hit) AS accuracy
FROM judged_predictions
GROUP BY run_name, epoch, split
