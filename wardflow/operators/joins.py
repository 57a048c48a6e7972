"""Join helpers shared across operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table in a way that lets Spark split a hot key across tasks.

    Adaptive query execution splits a skewed join only if each side has its own shuffle and no
    downstream operator relies on its partitioning. A join adjacent to an aggregate on the same key
    meets neither requirement unless the join condition is null-safe. Null keys still never match.
    """
    non_null_lookup = lookup.filter(F.isnotnull(join_key)).withColumnRenamed(
        join_key, "_key"
    )
    return df.join(non_null_lookup, F.expr(f"{join_key} <=> _key"), how).drop("_key")


def reindex_report(
    report: DataFrame, key_col: str, key_values: Iterable[str]
) -> DataFrame:
    """Reindex a report to exactly one row per key value, with nulls for missing keys."""
    all_keys = report.sparkSession.tvf.explode(F.lit(list(key_values))).toDF(key_col)
    return all_keys.join(report, key_col, "left")
