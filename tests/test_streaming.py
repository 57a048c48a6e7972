"""Streaming results must match batch results regardless of input splits, order or restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    time_at,
    rows_of,
    run_named_query,
    write_tables,
)
from wardflow.plans import feeds
from wardflow.sources.keyed_table import KeyedTable
from wardflow.streaming.feed import read_table_stream
from wardflow.streaming.measurements import build_lab_mean_stream

# (streaming job, source table, name of the query that gives the expected result)
FEEDS = [
    (feeds.stream_chart_extract, "chartevents", "chart_series_extract"),
    (feeds.stream_gcs_series, "chartevents", "gcs_series"),
    (feeds.stream_hourly_cells, "chartevents", "stream_hourly_cells"),
    (feeds.stream_lab_means, "labevents", "stream_lab_means"),
    (feeds.stream_latest_lab, "labevents", "stream_latest_lab"),
    (feeds.stream_learning_curve, "model_outputs", "learning_curve"),
]
PARAMETRIZE_FEEDS = pytest.mark.parametrize(
    ("job", "table", "expected"), FEEDS, ids=[job.__name__ for job, _, _ in FEEDS]
)


def create_input_dir(base_dir: Path, table: str) -> Path:
    input_dir = base_dir / f"{table}.parquet"
    input_dir.mkdir(parents=True)
    return input_dir


@PARAMETRIZE_FEEDS
def test_unordered_input_with_restarts(
    spark, messy_dir, tmp_path, job, table, expected
):
    data_dir = tmp_path / "data"
    input_dir = create_input_dir(data_dir, table)
    for static_file in ("patients.parquet", "icustays.parquet"):
        (data_dir / static_file).write_bytes(Path(messy_dir, static_file).read_bytes())
    rows = pq.read_table(f"{messy_dir}/{table}.parquet")
    permutation = random.Random(0).sample(range(rows.num_rows), rows.num_rows)

    for batch_id in range(3):
        pq.write_table(
            rows.take(permutation[batch_id::3]), input_dir / f"{batch_id}.parquet"
        )
        if batch_id == 2:
            os.utime(
                input_dir / f"{batch_id}.parquet", (1, 1)
            )  # Simulate a copy with an old mtime
        job(spark, str(data_dir), str(tmp_path / "feed"))
    rerun_df = job(spark, str(data_dir), str(tmp_path / "feed"))
    assert_same_rows(rerun_df, run_named_query(messy_dir, expected))


@PARAMETRIZE_FEEDS
@pytest.mark.parametrize("data", ["medium_dir", "empty_dir"])
def test_full_table_in_single_run(spark, request, data, job, table, expected):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), run_named_query(data_dir, expected))


@pytest.mark.parametrize(
    ("job", "table", "expected"), [FEEDS[1], FEEDS[3]], ids=["coma", "means"]
)
def test_replay_of_uncommitted_batch_is_idempotent(
    spark, messy_dir, tmp_path, monkeypatch, job, table, expected
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        job(spark, messy_dir, str(tmp_path)), run_named_query(messy_dir, expected)
    )


def test_late_gcs_exam_updates_only_next_score(spark, tmp_path):
    def make_event(hour, item_id, points):
        return {
            "icustay_id": 1,
            "charttime": time_at(hour),
            "itemid": item_id,
            "valuenum": points,
        }

    input_dir = create_input_dir(tmp_path, "chartevents")
    batches = [
        [make_event(0, 454, 1), make_event(5, 184, 4), make_event(9, 184, 4)],
        [make_event(2, 723, 3)],
    ]
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table("chartevents", rows), input_dir / f"{batch_id}.parquet"
        )
        scores = feeds.stream_gcs_series(spark, str(tmp_path), str(tmp_path / "feed"))

    assert dict(rows_of(scores, "charttime", "gcs")) == {
        time_at(0): 10,
        time_at(2): 8,
        time_at(5): 13,
        time_at(9): 15,
    }
    assert scores.count() == 4
    (changes_dir,) = tmp_path.glob("feed/table/*-changes")
    assert rows_of(pq.read_table(changes_dir), "charttime") == [
        (time_at(2),),
        (time_at(5),),
    ]


def test_hourly_cells_stream_keeps_initial_cohort_and_uses_rocksdb(spark, tmp_path):
    base_tables = {"patients": [(1, "F", time_at(-500_000), None, 0)]}
    data_dir = tmp_path / "data"
    input_dir = create_input_dir(data_dir, "chartevents")
    for run, intime in enumerate([time_at(0), time_at(10)]):
        tables_dir = write_tables(
            tmp_path / str(run),
            icustays=[(1, 1, None, intime, time_at(99))],
            **base_tables,
        )
        for name in ("patients.parquet", "icustays.parquet"):
            (data_dir / name).write_bytes(Path(tables_dir, name).read_bytes())
        row = {
            "row_id": run,
            "subject_id": 1,
            "itemid": 211,
            "charttime": time_at(20),
            "value": "80",
        }
        pq.write_table(
            make_arrow_table("chartevents", [row]), input_dir / f"{run}.parquet"
        )
        cells = feeds.stream_hourly_cells(spark, str(data_dir), str(tmp_path / "feed"))

    assert rows_of(cells, "step", "n_observations") == [(19, 2)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "feed/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_output_is_readable_while_stream_is_running(spark, tmp_path):
    input_dir = create_input_dir(tmp_path, "labevents")
    stream = build_lab_mean_stream(
        read_table_stream(spark, str(tmp_path), "labevents"), str(tmp_path / "feed")
    )
    query = stream.follow("100 milliseconds")
    try:
        for value, expected_mean in ((2, 2), (4, 3)):
            staging_path, row = input_dir / f".{value}", {
                "itemid": 50882,
                "value": str(value),
            }
            pq.write_table(make_arrow_table("labevents", [row]), staging_path)
            staging_path.rename(input_dir / f"{value}.parquet")
            query.processAllAvailable()
            assert rows_of(stream.read(), "feature", "mean") == [
                ("bicarbonate", expected_mean)
            ]
    finally:
        query.stop()
