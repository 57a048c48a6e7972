-- The test results of each run's best epoch.
-- uses: best_epoch, learning_curve, binary_metrics, roc_auc
SELECT run_name, epoch, coalesce(n, 0) AS n_test, loss, accuracy, "precision", recall, f1, auc
FROM (SELECT run_name, epoch, 'test' AS split FROM best_epoch)
LEFT JOIN learning_curve USING (run_name, epoch, split)
LEFT JOIN binary_metrics USING (run_name, epoch, split)
LEFT JOIN roc_auc USING (run_name, epoch, split)
