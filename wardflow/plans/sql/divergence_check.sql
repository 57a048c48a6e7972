-- Broken and incomplete rows of each run, and its first broken training batch.
-- uses: logged_margins
SELECT run_name, count(*) AS n_rows, count(*) FILTER (broken) AS n_broken,
       count(*) FILTER (NOT broken AND margin IS NULL) AS n_incomplete,
       bool_or(broken AND split = 'train') AS diverged,
       min(epoch) FILTER (broken AND split = 'train') AS first_epoch,
       first(batch_no ORDER BY epoch, batch_no) FILTER (broken AND split = 'train')
           AS first_batch_no
FROM (
    SELECT *, coalesce(len(list_filter(logits, lambda x: NOT isfinite(x))) > 0, false) AS broken
    FROM logged_margins
)
GROUP BY run_name
