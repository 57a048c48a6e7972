"""Tests for keyed tables, tensor storage and the shared workspace directory."""

from types import SimpleNamespace

import numpy as np
import pytest

from tests.helpers import make_df, rows_of
from wardflow.session import run_concurrently
from wardflow.sources import files, workspace
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.tensors import TensorError, load_tensors, save_tensors

SCHEMA = "id bigint, text string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_changes=2)


def test_upsert_keeps_latest_value_per_key_across_snapshots(spark, table, tmp_path):
    assert not table.exists() and table.read().isEmpty()
    expected = {}
    for version, keys in enumerate([(1, 2, None), (2, 3), (None, 3), (), (1, 4), (4,)]):
        changes = dict.fromkeys(keys, f"version {version}")
        table.upsert(make_df(spark, SCHEMA, changes.items()))
        expected |= changes
        rows = rows_of(table.read())
        assert dict(rows) == expected and len(rows) == len(expected)
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_replayed_version_overwrites_previous_attempt(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "a")]), 0)
    table.upsert(make_df(spark, SCHEMA, [(2, "first try")]), 1)
    table.upsert(make_df(spark, SCHEMA, [(3, "second try")]), 1)
    assert rows_of(table.read()) == [(1, "a"), (3, "second try")]
    assert rows_of(table.read(before=1)) == [(1, "a")]


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_changes=4)
    table.upsert(spark.range(20_000).selectExpr("id", "md5(string(id)) AS text"))
    for i in range(40):
        table.upsert(make_df(spark, SCHEMA, [(i % 30, str(i))]).coalesce(1))
        assert len(list(tmp_path.iterdir())) <= 10
    assert [path.name for path in tmp_path.glob("*-snapshot")] == [
        "0000000000-snapshot"
    ]
    assert dict(rows_of(table.read().filter("id < 30"))) == {
        n % 30: str(n) for n in range(40)
    }
    assert rows_of(table.read(before=40).filter("id = 9")) == [(9, "9")]
    assert table.read().count() == 20_000


def test_superseded_dirs_from_previous_run_are_reported_but_not_deleted(
    spark, table, tmp_path
):
    table.upsert(make_df(spark, SCHEMA, [(1, "a")]))
    reopened_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_changes=1)
    for i in range(6):
        reopened_table.upsert(make_df(spark, SCHEMA, [(i, "b")]))
    assert str(tmp_path / "0000000000-snapshot") in reopened_table.superseded()


def test_replace_overwrites_existing_rows(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "a")]))
    table.replace(make_df(spark, SCHEMA, [(2, "b")]))
    assert rows_of(table.read()) == [(2, "b")]


def test_tensors_round_trip_exactly(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(3, 2))
    tensors_df = save_tensors(spark, {"w": matrix, "other": np.ones(1)}, str(tmp_path))
    np.testing.assert_array_equal(load_tensors(tensors_df, {"w": (3, 2)})["w"], matrix)


@pytest.mark.parametrize(
    "rows",
    [
        [("v", [1, 2], [1.0, 2.0])],
        [("w", [2, 1], [1.0, 2.0])],
        [("w", [1, 2], [1.0])],
        [("w", [1, 2], [1.0, None])],
        [("w", [1, 2], [1.0, 2.0])] * 2,
    ],
    ids=["missing", "transposed", "short", "null", "twice"],
)
def test_invalid_tensors_are_rejected(spark, rows):
    with pytest.raises(TensorError):
        load_tensors(make_df(spark, "model_weights", rows), {"w": (1, 2)})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = workspace.materialize(spark.range(3), "numbers")
    assert scratch_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_df.inputFiles()
    )


def test_delete_scratch_tables_preserves_other_tables(spark, tmp_path):
    scratch_df = workspace.materialize(spark.range(3), "numbers")
    result_df = workspace.store(spark.range(3), str(tmp_path / "result"))
    paths = scratch_df.inputFiles()
    workspace.delete_scratch_tables(scratch_df, result_df, scratch_df)
    assert not any(files.exists(spark, path) for path in paths)
    assert result_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
