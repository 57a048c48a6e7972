"""Test the physical plan properties that determine whether jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import time_at, make_df
from wardflow.cli import discover_jobs
from wardflow.operators import coma, grid, series
from wardflow.operators.joins import skew_join
from wardflow.plans.study_data import open_study
from wardflow.session import temporary_settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def one_long_stay(spark):
    return spark.range(40_000).selectExpr(
        "1L AS subject_id",
        "id % 1 AS icustay_id",
        f"TIMESTAMP_NTZ '{time_at(0)}' + id * INTERVAL 1 HOUR AS charttime",
    )


@pytest.mark.parametrize(
    "name",
    [
        "labelled_sequences",
        "static_features",
        "roc_auc",
        "graph_edges",
        "jaccard_similar_pairs",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, name):
    plan = plan_of(discover_jobs()[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan)


def test_scans_use_item_filter_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(open_study(spark, small_dir).means, "formatted")
    assert len(re.findall(r"PushedFilters: .*In\(itemid", plan)) == 4
    assert plan.count("ReadSchema: struct<itemid:int,value:string>") == 3


def test_grid_scans_gcs_items_once(spark, small_dir, plan_of):
    grid_df = open_study(spark, small_dir).grid
    grid_df.collect()
    final_plan = plan_of(grid_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*valuenum", final_plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "hourly_grid",
        "grid_train_means",
        "events_by_subject",
        "extract_all",
        "study_dataset",
    ],
)
def test_each_event_table_is_scanned_once(spark, small_dir, monkeypatch, capsys, name):
    def wrap_with_explain(write):
        return lambda self, *args, **kwargs: self._df.explain() or write(
            self, *args, **kwargs
        )

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_with_explain(getattr(DataFrameWriter, file_format)),
        )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        discover_jobs()[name](spark, small_dir).explain()
    scanned_tables = re.findall(r"/(\w+events)\.parquet\]", capsys.readouterr().out)
    assert sorted(scanned_tables) == ["chartevents", "labevents", "outputevents"]


def test_exam_numbering_distributes_single_stay_across_partitions(spark, one_long_stay):
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                coma.with_exam_number(one_long_stay).where("rn > 0")
            )
            < 0.25
        )


def test_range_join_distributes_single_subject_across_partitions(spark, one_long_stay):
    anchors = make_df(
        spark, "subject_id bigint, anchor_time timestamp_ntz", [(1, time_at(0))]
    )
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                grid.range_join_anchors(one_long_stay, anchors, 0, 10**8)
            )
            < 0.25
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, _: skew_join(df, df.groupBy("subject_id").count(), "subject_id"),
        series.of_subjects,
    ],
    ids=["lookup", "of_subjects"],
)
def test_aqe_splits_skewed_join_partition(spark, plan_of, join):
    skewed_key_expr = "if(id % 9 > 0, 0, id) AS subject_id"
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        skewed_key_expr, "id"
    )
    settings = NO_BROADCAST_OR_COALESCE_CONF | {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, settings):
        joined_df = join(skewed_df, spark.range(60_000).toDF("subject_id"))
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)
