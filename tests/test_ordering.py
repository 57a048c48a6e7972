"""Test that the chunked operators match a standard window function over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, time_at, make_df
from wardflow.functions.times import DAY, HOUR, time_bucket, seconds_between
from wardflow.operators import ordering


@pytest.fixture(scope="module")
def rows(spark):
    """A skewed DataFrame with one hot key, null keys, and null or duplicate timestamps."""
    rng = random.Random(0)
    records = [
        (
            row_id,
            rng.choice([1, 1, 1, 2, None]),
            rng.choice([None, *[time_at(rng.randrange(900))] * 30]),
        )
        for row_id in range(600)
    ]
    return make_df(spark, "id bigint, key bigint, time timestamp_ntz", records)


def day_bucket():
    return time_bucket(F.col("time"), DAY)


def test_rank(rows):
    window = Window.partitionBy("key")
    expected = rows.withColumn("group_size", F.count("*").over(window)).withColumn(
        "rank", F.rank().over(window.orderBy("time")).cast("long")
    )
    assert_same_rows(
        ordering.with_rank(rows, ["key"], ["time"], day_bucket()), expected
    )


def test_running_sums(rows):
    window = Window.partitionBy("key")
    expected = rows.withColumn(
        "running_id", F.sum("id").over(window.orderBy("time"))
    ).withColumn("total_id", F.sum("id").over(window))
    actual = ordering.with_running_sums(
        rows, ["key"], ["time"], day_bucket(), {"id": F.col("id")}
    )
    assert_same_rows(actual, expected)


def test_with_previous_matches_lag_across_empty_chunks(rows):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = rows.select("id", F.lag("id").over(window).alias("before"))
    actual = ordering.with_previous(rows, ["key"], ["time", "id"], day_bucket())
    assert_same_rows(actual.selectExpr("id", "previous.id AS before"), expected)


def test_with_previous_within_crosses_chunk_boundaries(rows):
    deduplicated_df = rows.groupBy("key", "time").agg(F.min("id").alias("id"))
    window = Window.partitionBy("key").orderBy("time")
    within_lookback = (
        seconds_between(F.lag("time").over(window), F.col("time")) < 3 * HOUR
    )
    previous_id = F.when(within_lookback & F.isnotnull("key"), F.lag("id").over(window))
    actual = ordering.with_previous_within(deduplicated_df, "key", "time", 3 * HOUR)
    expected = deduplicated_df.select("id", previous_id.alias("before"))
    assert_same_rows(actual.selectExpr("id", "previous.id AS before"), expected)


def test_value_ranges_are_ordered_and_balanced_despite_outliers(spark):
    values_df = spark.range(5000).selectExpr(
        "if(id < 5, id * 1e300, 0.5 + id * 1e-12) AS x"
    )
    ranges = (
        ordering.with_value_range(values_df, "x")
        .groupBy("value_range")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
        .orderBy("value_range")
        .collect()
    )
    assert all(
        previous.high < current.low for previous, current in zip(ranges, ranges[1:])
    )
    assert max(row.n for row in ranges) < 5000 / 8
