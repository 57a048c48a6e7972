"""Ordered window computations over groups that may be too large for one task.

A standard window sends a whole group to one task. These operators split each group into chunks
along its sort order and apply the window within each chunk. A summary table with one row per
chunk supplies the state from preceding chunks.

A `chunk` is any expression that is non-decreasing in the sort order: the week of a timestamp,
the leading bits of a hash, or the column added by `with_value_range`.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.times import time_bucket, seconds_between
from wardflow.session import estimate_task_count
from wardflow.sources.workspace import materialize

_RANGES_PER_TASK = 8
_LOOKBACKS_PER_CHUNK = 28


def with_value_range(df: DataFrame, column: str) -> DataFrame:
    """Add `value_range`, which buckets a numeric column into ranges with similar row counts.

    The boundaries are quantiles, so the buckets stay balanced regardless of the distribution.
    The input is materialized first because it is read for the quantiles and again downstream.
    """
    materialized_df = materialize(df, "ranged")
    n_ranges = estimate_task_count(materialized_df) * _RANGES_PER_TASK
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    bounds = materialized_df.approxQuantile(column, probabilities, 0.25 / n_ranges)
    splits = sorted({-inf, 0.0, inf, *bounds})
    return Bucketizer(
        splits=splits, inputCol=column, outputCol="value_range"
    ).transform(materialized_df)


def _with_chunk_key(
    df: DataFrame, group_cols: Sequence[str], chunk: Column
) -> DataFrame:
    """Add `_part`, the group and chunk key. Using a struct makes joins on its fields null-safe."""
    return df.withColumn("_part", F.struct(*group_cols, chunk.alias("_chunk")))


def _cross_chunk_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(f"_part.{name}" for name in group_cols)).orderBy(
        "_part._chunk"
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and group total `total_<name>` per amount.

    Rows that tie in `order` are summed together, as in a SQL range frame.
    """
    chunked_df = _with_chunk_key(df, group_cols, chunk)
    preceding_window = _cross_chunk_window(group_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_window = _cross_chunk_window(group_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        chunked_df.groupBy("_part")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_part",
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ),
        )
    )
    chunk_window = Window.partitionBy("_part").orderBy(*order)
    running_sums = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(amount).over(chunk_window)
        for name, amount in amounts.items()
    }
    return chunked_df.join(offsets_df, "_part").withColumns(running_sums).drop("_part")


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
) -> DataFrame:
    """Add a 1-based `rank` and `group_size`. Tied rows share the same rank."""
    chunked_df = _with_chunk_key(df, group_cols, chunk)
    group_window = _cross_chunk_window(group_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        chunked_df.groupBy("_part")
        .count()
        .select(
            "_part",
            (
                F.sum("count").over(_cross_chunk_window(group_cols)) - F.col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank = F.col("_before") + F.rank().over(Window.partitionBy("_part").orderBy(*order))
    return (
        chunked_df.join(offsets_df, "_part")
        .withColumn("rank", rank)
        .drop("_part", "_before")
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], chunk: Column
) -> DataFrame:
    """Add `previous`, a struct of the `order` columns of the group's preceding row, or null."""
    chunked_df = _with_chunk_key(df, group_cols, chunk)
    sort_key = F.struct(*order)
    boundaries_df = (
        chunked_df.groupBy("_part")
        .agg(F.max(sort_key).alias("_last"))
        .select(
            "_part",
            F.lag("_last").over(_cross_chunk_window(group_cols)).alias("previous"),
        )
    )
    chunk_window = Window.partitionBy("_part").orderBy(*order)
    previous = F.coalesce(F.lag(sort_key).over(chunk_window), "previous")
    return (
        chunked_df.join(boundaries_df, "_part")
        .withColumn("previous", previous)
        .drop("_part")
    )


def with_previous_within(
    df: DataFrame, key_col: str, time_col: str, lookback_seconds: int
) -> DataFrame:
    """Add the struct `previous`: the key's preceding row, if less than `lookback_seconds` older.

    Rows must be unique by key and time. A row with a null key or time has no predecessor and is
    never used as one. The lookback is short, so no summary table is needed: the few rows near
    the end of a chunk are replicated into the next chunk.
    """
    chunk_seconds = lookback_seconds * _LOOKBACKS_PER_CHUNK
    source_chunk = F.col("_home")
    shifted_chunk = F.col("_reach")
    replicated_df = df.withColumns(
        {
            "_home": time_bucket(F.col(time_col), chunk_seconds),
            "_reach": time_bucket(
                F.col(time_col), chunk_seconds, shift=lookback_seconds
            ),
        }
    ).withColumn(
        "_chunk",
        F.explode(
            F.when(
                shifted_chunk > source_chunk, F.array(source_chunk, shifted_chunk)
            ).otherwise(F.array(source_chunk))
        ),
    )
    chunk_window = Window.partitionBy(key_col, "_chunk").orderBy(time_col)
    previous_row = F.lag(F.struct(*df.drop(key_col).columns)).over(chunk_window)
    gap_seconds = seconds_between(F.col(f"previous.{time_col}"), F.col(time_col))
    return (
        replicated_df.withColumn("previous", previous_row)
        .filter(source_chunk.eqNullSafe(F.col("_chunk")))
        .withColumn(
            "previous",
            F.when(
                F.isnotnull(key_col) & (gap_seconds < lookback_seconds),
                F.col("previous"),
            ),
        )
        .drop("_home", "_reach", "_chunk")
    )
