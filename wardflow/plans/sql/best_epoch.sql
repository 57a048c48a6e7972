-- Each run's earliest epoch with the best validation accuracy.
-- uses: learning_curve
SELECT run_name, epoch, n, accuracy_pct
FROM learning_curve
WHERE split = 'validation' AND accuracy_pct > 0
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY accuracy_pct DESC, epoch) = 1
