"""Binary classification metrics, computed as aggregates over predictions.

Predictions have a `label` and a `prediction`, both 0 or 1, with 1 as the positive class. Loss
metrics also require `margin`, the log-odds of class 1. `group_cols` lists the grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import softplus
from wardflow.operators.ordering import with_running_sums

_BATCH_CHUNK_BITS = 16


def cross_entropy() -> Column:
    """Return the per-row binary cross-entropy loss."""
    margin = F.col("margin")
    return softplus(F.when(F.col("label") == 1, -margin).otherwise(margin))


def _aggregate_prediction_totals(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.sum(cross_entropy()).alias("summed_loss"),
        F.expr("count_if(prediction = label) AS n_right"),
    )


_MEAN_METRIC_EXPRS = (
    "n",
    "summed_loss / n AS loss",
    "100 * n_right / n AS accuracy_pct",
)


def compute_loss_and_accuracy(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count `n`, mean cross-entropy `loss` and `accuracy_pct` per group."""
    return _aggregate_prediction_totals(predictions, group_cols).selectExpr(
        *group_cols, *_MEAN_METRIC_EXPRS
    )


def compute_running_loss_and_accuracy(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute loss and accuracy per `batch_no`, and their running means weighted by batch size."""
    running_totals = with_running_sums(
        _aggregate_prediction_totals(predictions, [*group_cols, "batch_no"]),
        group_cols,
        order=["batch_no"],
        chunk=F.shiftright("batch_no", _BATCH_CHUNK_BITS),
        amounts={name: F.col(name) for name in ("n", "summed_loss", "n_right")},
    )
    return running_totals.selectExpr(
        *group_cols,
        "batch_no",
        *_MEAN_METRIC_EXPRS,
        "running_summed_loss / running_n AS running_loss",
        "100 * running_n_right / running_n AS running_accuracy_pct",
    )


def select_best_epochs(
    learning_curve: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest epoch with the highest validation accuracy per group.

    Groups whose validation accuracy never exceeds 0 are omitted.
    """
    sort_key = F.struct("accuracy_pct", -F.col("epoch").cast("long"))
    return (
        learning_curve.filter("split = 'validation' AND accuracy_pct > 0")
        .groupBy(*group_cols)
        .agg(F.max_by(F.struct("epoch", "n", "accuracy_pct"), sort_key).alias("best"))
        .filter(F.isnotnull("best"))
        .select(*group_cols, "best.*")
    )


def compute_confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `tp`, `tn`, `fp` and `fn` per group, plus any extra aggregates in the same pass."""
    return predictions.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1 AND prediction = 1) AS tp"),
        F.expr("count_if(label = 0 AND prediction = 0) AS tn"),
        F.expr("count_if(label = 0 AND prediction = 1) AS fp"),
        F.expr("count_if(label = 1 AND prediction = 0) AS fn"),
        *extra_aggs,
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy to confusion counts. Undefined metrics are null."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "if(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1",
        "try_divide(tp + tn, tp + tn + fp + fn) AS accuracy",
    )


def normalize_confusion_counts(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the confusion matrix into four rows, with `share` normalized by true class."""
    unpivot_expr = """stack(4,
        0, 0, tn, tn + fp,
        0, 1, fp, tn + fp,
        1, 0, fn, tp + fn,
        1, 1, tp, tp + fn) AS (label, prediction, n, support)"""
    return counts.selectExpr(*group_cols, unpivot_expr).selectExpr(
        *group_cols, "label", "prediction", "n", "try_divide(n, support) AS share"
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per observed class, with macro and weighted means.

    Undefined metrics count as 0. Each class row contributes to three entries with different
    weights, so one weighted mean yields the per-class, 'macro avg' and 'weighted avg' rows.
    """
    class_rows_expr = """stack(2,
        '0', tn, tn + fn, tn + fp,
        '1', tp, tp + fp, tp + fn) AS (class, n_right, n_predicted, support)"""
    entry_rows_expr = """stack(3,
        class, 1L,
        'macro avg', 1L,
        'weighted avg', support) AS (entry, weight)"""
    metric_exprs = {
        "precision": "try_divide(n_right, n_predicted)",
        "recall": "try_divide(n_right, support)",
        "f1": "2 * n_right / (n_predicted + support)",
    }
    weighted_means = [
        F.expr(f"sum(weight * coalesce({metric_expr}, 0)) / sum(weight) AS {name}")
        for name, metric_expr in metric_exprs.items()
    ]
    return (
        counts.selectExpr(*group_cols, class_rows_expr)
        .filter("n_predicted + support > 0")
        .selectExpr("*", entry_rows_expr)
        .groupBy(*group_cols, "entry")
        .agg(*weighted_means, F.sum("support").alias("support"))
    )
