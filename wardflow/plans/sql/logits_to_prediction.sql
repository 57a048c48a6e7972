-- Class and probability for every logged row.
-- uses: logged_margins
SELECT run_name, epoch, subject_id, split, label, prediction, 1 / (1 + exp(-margin)) AS score,
       max_logit
FROM logged_margins
