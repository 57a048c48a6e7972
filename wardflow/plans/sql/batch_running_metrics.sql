-- Loss and accuracy per batch, with their running means.
-- uses: judged_predictions
SELECT *, sum(n * loss) OVER so_far / sum(n) OVER so_far AS running_loss,
       sum(n * accuracy_pct) OVER so_far / sum(n) OVER so_far AS running_accuracy_pct
FROM (
    SELECT run_name, epoch, split, batch_no, count(*) AS n, avg(row_loss) AS loss,
           100 * avg(hit) AS accuracy_pct
    FROM judged_predictions
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY run_name, epoch, split ORDER BY batch_no)
