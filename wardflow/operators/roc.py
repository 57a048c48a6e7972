"""ROC curves and AUC for groups of any size.

Predictions have a `label` of 0 or 1 and a non-null numeric score that increases with the
probability of class 1. Metrics are reported per combination of `group_cols`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.numbers import integer_divide
from wardflow.operators.ordering import with_running_sums, with_value_range

_QUANTILES_PER_CLASS = 400
_SKETCH_ACCURACY = 2000


def count_by_threshold(
    predictions: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute `n_positive` and `n_negative` per group and distinct score (`threshold`).

    The result is the input to `compute_roc_curve` and `compute_auc`. Ties are aggregated before
    sorting, and thresholds are bucketed into balanced ranges so that no task sorts a whole group.
    """
    counts = predictions.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
    )
    return with_value_range(counts, "threshold")


def compute_roc_curve(
    threshold_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute true and false positive counts and rates at every threshold."""
    cumulative_counts = with_running_sums(
        threshold_counts,
        group_cols,
        order=[F.desc("threshold")],
        chunk=-F.col("value_range").cast("int"),
        amounts={"tp": F.col("n_positive"), "fp": F.col("n_negative")},
    )
    return cumulative_counts.selectExpr(
        *group_cols,
        "threshold",
        "running_tp AS tp",
        "running_fp AS fp",
        "try_divide(running_tp, total_tp) AS tpr",
        "try_divide(running_fp, total_fp) AS fpr",
    )


def _merge_score_ranges(
    range_stats: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge adjacent score ranges into one row per group.

    Each range has class counts and `wins`, its Mann-Whitney U statistic. When ranges are merged,
    each positive also forms a concordant pair with every negative in a lower range.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_lower_negatives = F.coalesce(
        F.sum("n_negative").over(preceding_window), F.lit(0)
    ).cast("double")
    return (
        range_stats.withColumn(
            "wins", F.col("wins") + F.col("n_positive") * n_lower_negatives
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
        )
    )


def _tie_correction() -> Column:
    return F.col("n_positive") / 2 * F.col("n_negative")


def _auc_expr() -> Column:
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return F.try_divide("wins", n_pairs).alias("auc")


def compute_auc(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and exact `auc`, the probability that a positive outranks a negative.

    Tied pairs count as 0.5. The AUC is null if either class is absent.
    """
    threshold_stats = threshold_counts.withColumn("wins", _tie_correction())
    range_stats = _merge_score_ranges(
        threshold_stats, [*group_cols, "value_range"], "threshold"
    )
    group_stats = _merge_score_ranges(range_stats, group_cols, "value_range")
    return group_stats.select(*group_cols, "n_positive", "n_negative", _auc_expr())


def compute_operating_point(
    threshold_counts: DataFrame, group_cols: Sequence[str], cut: float
) -> DataFrame:
    """Compute `n_flagged` and `accuracy` when scores above `cut` are classified as positive."""
    is_flagged = F.col("threshold") > cut
    n_rows = F.col("n_positive") + F.col("n_negative")
    n_correct = F.when(is_flagged, F.col("n_positive")).otherwise(F.col("n_negative"))
    return threshold_counts.groupBy(*group_cols).agg(
        F.sum(F.when(is_flagged, n_rows).otherwise(0)).alias("n_flagged"),
        (F.sum(n_correct) / F.sum(n_rows)).alias("accuracy"),
    )


def compute_approx_auc(
    predictions: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute class counts and `auc` to within 0.004 in one pass, without sorting the predictions.

    Each class is approximated by 400 evenly spaced quantiles from a mergeable sketch. The error
    this adds to its CDF, and hence to the AUC, is at most 1/800 plus the sketch error of 1/2000.
    """
    k = _QUANTILES_PER_CLASS
    probabilities_sql = ", ".join(f"{(index + 0.5) / k}D" for index in range(k))
    sketches = predictions.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n"),
        F.expr(
            f"percentile_approx({score_col}, array({probabilities_sql}), {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    # Each quantile represents 1/k of its class, so these counts are inflated by a factor of k.
    threshold_counts = (
        sketches.selectExpr("*", "explode(quantiles) AS threshold")
        .groupBy(*group_cols, "threshold")
        .agg(
            F.expr("sum(n * label) AS n_positive"),
            F.expr("sum(n * (1 - label)) AS n_negative"),
        )
    )
    return _merge_score_ranges(
        threshold_counts.withColumn("wins", _tie_correction()), group_cols, "threshold"
    ).select(
        *group_cols,
        integer_divide(F.col("n_positive"), k).alias("n_positive"),
        integer_divide(F.col("n_negative"), k).alias("n_negative"),
        _auc_expr(),
    )
