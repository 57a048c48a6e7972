-- The four confusion cells as shares of their true class.
-- uses: judged_predictions
SELECT run_name, epoch, split, truth AS label, guess AS prediction,
       count(*) FILTER (p.label = truth AND p.prediction = guess) AS n,
       avg((p.prediction = guess)::INT) FILTER (p.label = truth) AS share
FROM judged_predictions p, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(truth, guess)
GROUP BY run_name, epoch, split, truth, guess
