"""Jobs that evaluate the training log stored in the `model_outputs` table.

Duplicate rows are counted once. Metrics use only rows with a label and two finite logits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import metrics, roc, trainer_log
from wardflow.operators.trainer_log import EVALUATION_KEY, ROW_KEY
from wardflow.sources.tables import read_table
from wardflow.sources.workspace import materialize


def _read_trainer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trainer_log.get_valid_predictions(_read_trainer_log(spark, data_dir))


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        _read_predictions(spark, data_dir), EVALUATION_KEY
    )


def logits_to_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pair of logits to a predicted class and a mortality probability."""
    return trainer_log.get_logged_predictions(
        _read_trainer_log(spark, data_dir)
    ).select(*ROW_KEY, "split", "label", "prediction", "score", "max_logit")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean cross-entropy and accuracy per run, epoch and split."""
    return metrics.compute_loss_and_accuracy(
        _read_predictions(spark, data_dir), EVALUATION_KEY
    )


def batch_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and accuracy per batch, and their running means within each epoch."""
    return metrics.compute_running_loss_and_accuracy(
        _read_predictions(spark, data_dir), EVALUATION_KEY
    )


def divergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run diverged, and its first training batch with non-finite logits."""
    return trainer_log.detect_divergence(_read_trainer_log(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's earliest epoch with the highest validation accuracy."""
    return metrics.select_best_epochs(learning_curve(spark, data_dir), ["run_name"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion counts, precision, recall, F1 and accuracy per run, epoch and split."""
    return metrics.with_binary_metrics(_load_confusion_counts(spark, data_dir))


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each confusion matrix normalized by true class, including empty cells."""
    return metrics.normalize_confusion_counts(
        _load_confusion_counts(spark, data_dir), EVALUATION_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(
        _load_confusion_counts(spark, data_dir), EVALUATION_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true and false positive rates at every distinct logit margin."""
    threshold_counts = roc.count_by_threshold(
        _read_predictions(spark, data_dir), EVALUATION_KEY, "margin"
    )
    return roc.compute_roc_curve(threshold_counts, EVALUATION_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run, epoch and split.

    `auc_max_logit` ranks rows by their maximum logit, regardless of class, instead of the margin.
    That is not a risk score and is included only for comparison with reports that used it.
    """
    ranking_scores = _read_predictions(spark, data_dir).selectExpr(
        "*", "stack(2, true, margin, false, max_logit) AS (by_margin, ranking_score)"
    )
    group_cols = [*EVALUATION_KEY, "by_margin"]
    return (
        roc.compute_auc(
            roc.count_by_threshold(ranking_scores, group_cols, "ranking_score"),
            group_cols,
        )
        .groupBy(*EVALUATION_KEY, "n_positive", "n_negative")
        .agg(
            F.expr("max(auc) FILTER (WHERE by_margin) AS auc"),
            F.expr("max(auc) FILTER (WHERE NOT by_margin) AS auc_max_logit"),
        )
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ROC AUC to within 0.005, without sorting the predictions."""
    return roc.compute_approx_auc(
        _read_predictions(spark, data_dir), EVALUATION_KEY, "margin"
    )


def best_model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epoch on the validation set, then evaluate it on the test set."""
    model_key = ["run_name", "epoch"]
    best_epochs = materialize(
        best_epoch(spark, data_dir).select(model_key), "best-epochs"
    )
    test_log = (
        _read_trainer_log(spark, data_dir)
        .filter("split = 'test'")
        .join(best_epochs, model_key, "left_semi")
    )
    test_predictions = trainer_log.get_valid_predictions(test_log)
    confusion_counts = metrics.compute_confusion_counts(
        test_predictions,
        model_key,
        F.count("*").alias("n_test"),
        F.avg(metrics.cross_entropy()).alias("loss"),
    )
    return (
        best_epochs.join(
            metrics.with_binary_metrics(confusion_counts), model_key, "left"
        )
        .join(
            roc.compute_auc(
                roc.count_by_threshold(test_predictions, model_key, "margin"), model_key
            ),
            model_key,
            "left",
        )
        .select(
            *model_key, "n_test", "loss", "accuracy", "precision", "recall", "f1", "auc"
        )
        .fillna(0, "n_test")
    )
