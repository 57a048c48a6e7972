-- Loss and accuracy per run, epoch and split.
-- uses: judged_predictions
SELECT run_name, epoch, split, count(*) AS n, avg(row_loss) AS loss,
       100 * sum(hit) / count(*) AS accuracy_pct
FROM judged_predictions
GROUP BY ALL
