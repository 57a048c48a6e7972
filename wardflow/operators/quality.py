"""Data quality checks for measurements, which are not validated during extraction."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import first_number, is_bare_number

_SKETCH_ACCURACY = 5000


def audit_events(tagged_events: Sequence[DataFrame], patients: DataFrame) -> DataFrame:
    """Count rows with data quality issues per feature. A row can fail several checks.

    Duplicate measurements are aggregated first, which counts the duplicates and avoids parsing
    their text repeatedly. Patients are joined per subject rather than per event.
    """
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_events
    )
    measurements = (
        events.groupBy("feature", "subject_id", "itemid", "charttime", "value")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("error") == 1).alias("withdrawn"),
        )
        .withColumn("number", first_number(F.col("value")))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    count_exprs = {
        "n_rows": F.sum("copies"),
        "n_no_time": count_rows_where(F.isnull("charttime")),
        "n_no_number": count_rows_where(F.isnull("number")),
        "n_extra_text": count_rows_where(
            F.isnotnull("number") & ~is_bare_number(F.col("value"))
        ),
        "n_zero": count_rows_where(F.col("number") == 0),
        "n_error": F.sum("withdrawn"),
        "n_repeats": F.sum(F.col("copies") - 1),
    }
    subject_counts = (
        measurements.groupBy("feature", "subject_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(
            patients.select("subject_id", F.lit(True).alias("known")),
            "subject_id",
            "left",
        )
        .withColumn(
            "n_unknown_subject", F.when(F.col("known"), 0).otherwise(F.col("n_rows"))
        )
    )
    metric_cols = (
        "n_rows",
        "n_no_time",
        "n_unknown_subject",
        "n_no_number",
        "n_extra_text",
        "n_zero",
        "n_error",
        "n_repeats",
    )
    return subject_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def compute_feature_quantiles(
    series: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles per feature with a mergeable sketch, within 0.02 percent rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("value", probabilities, _SKETCH_ACCURACY)
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        series.groupBy("feature")
        .agg(F.count("value").alias("n_values"), quantile_map.alias("quantiles"))
        .selectExpr("*", "explode(quantiles) AS (percent, value)")
        .select("feature", "percent", "n_values", "value")
    )
