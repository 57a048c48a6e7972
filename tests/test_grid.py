"""Test resampling onto the time grid and incremental refresh of a stored grid."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    time_at,
    make_df,
    rows_of,
    run_named_query,
    write_tables,
)
from wardflow.operators import grid
from wardflow.operators.grid import GridSpec
from wardflow.plans import grids

SPEC = GridSpec(features=("hr",))
MEAN = 99

# Maps subject ID to (observations, 48 expected grid values).
CASES = {
    1: (
        [
            (time_at(0, 0, -1), 5),
            (time_at(1, 59), 20),
            (time_at(0, 30), 10),
            (time_at(2), 30),
            (time_at(48), 40),
            (time_at(48, 0, 1), 50),
        ],
        [20] + [30] * 46 + [40],
    ),
    2: ([(time_at(5, 10), 7)], [7] * 48),
    3: ([(None, 7)], [MEAN] * 48),
    4: ([(time_at(2, 10), 5), (time_at(4, 10), 8), (time_at(4, 20), None)], [5] * 48),
    5: ([(time_at(2, 10), 5), (time_at(4, 10), 0)], [5] * 48),
    6: ([(time_at(2, 10), 2), (time_at(4, 10), -2)], [2] * 3 + [-2] * 45),
    7: ([(time_at(3), 9), (time_at(3), 1)], [1] * 48),
}


def make_grid_inputs(spark, spec):
    observations = [
        ("hr", source_id, subject, time, value)
        for subject, (series, _) in CASES.items()
        for source_id, (time, value) in enumerate(series)
    ]
    schema = (
        "feature string, source_id bigint, subject_id bigint, charttime timestamp_ntz"
    )
    series = make_df(spark, f"{schema}, value double", observations)
    anchor_rows = [(subject, time_at(0)) for subject in CASES]
    anchors = make_df(
        spark, "subject_id bigint, anchor_time timestamp_ntz", anchor_rows
    )
    cells = grid.get_latest_per_cell(
        grid.filter_to_observation_window(series, anchors, spec)
    )
    return cells, anchors, make_df(spark, "feature string, mean double", [("hr", MEAN)])


def series_by_subject(grid_df):
    sorted_rows = rows_of(grid_df, "subject_id", "step", "hr")
    return {
        subject: [row[2] for row in sorted_rows if row[0] == subject]
        for subject in CASES
    }


def test_fill_grid_imputes_missing_values(spark):
    filled = series_by_subject(grid.fill_grid(*make_grid_inputs(spark, SPEC), SPEC))
    assert filled == {subject: expected for subject, (_, expected) in CASES.items()}


def test_final_step_matches_last_grid_row(spark):
    actual = rows_of(grid.compute_final_step(*make_grid_inputs(spark, SPEC), SPEC))
    assert actual == [
        (subject, expected[-1]) for subject, (_, expected) in CASES.items()
    ]


def test_unshifted_grid_preserves_zeros_when_configured(spark):
    spec = replace(SPEC, steps=6, shift=0, zero_is_missing=False)
    filled = series_by_subject(grid.fill_grid(*make_grid_inputs(spark, spec), spec))
    assert filled[1] == [10, 20, 30, 30, 30, 30]
    assert filled[5] == [5, 5, 5, 5, 0, 0]


def test_forward_fill_does_not_use_future_values(spark):
    cells, anchors, _ = make_grid_inputs(spark, SPEC)
    filled = series_by_subject(grid.forward_fill_grid(cells, anchors, SPEC))
    assert filled[2] == [None] * 4 + [7] * 44
    assert filled[3] == [None] * 48


def test_training_means_are_stored(run_job, messy_dir):
    stored = pq.read_table(
        run_job(grids.grid_train_means, messy_dir).output_dir / "train_means"
    )
    splits = run_named_query(messy_dir, "ordered_split").to_pandas()
    joined = run_named_query(messy_dir, "feature_series").to_pandas().merge(splits)
    expected = (
        joined[joined["split"] == "train"].groupby("feature")["value"].mean().to_dict()
    )
    assert dict(rows_of(stored, "feature", "mean")) == pytest.approx(
        expected | {"bilirubin": None}
    )


def test_refresh_rewrites_only_affected_subjects_and_is_idempotent(spark, tmp_path):
    def make_event(row_id, subject, item_id, time, value):
        keys = {
            "row_id": row_id,
            "subject_id": subject,
            "icustay_id": subject,
            "itemid": item_id,
        }
        return keys | {"charttime": time, "value": str(value), "valuenum": value}

    cohort_tables = {
        "patients": [
            (subject, "F", time_at(-500_000), None, 0) for subject in (1, 2, 3)
        ],
        "icustays": [
            (subject, subject, None, time_at(0), time_at(99)) for subject in (1, 2, 3)
        ],
    }
    initial_events = [
        make_event(1, 1, 211, time_at(0), 80),
        make_event(2, 2, 184, time_at(1), 4),
        make_event(3, 3, 211, time_at(0), 60),
    ]
    late_events = [
        make_event(4, 1, 211, time_at(47), 120),
        make_event(
            5, 2, 454, time_at(-4), 1
        ),  # Before the window, but carried forward into the GCS at hour 1
        make_event(6, 3, 211, time_at(49), 70),  # After the window
    ]
    store_dir = tmp_path / "store"
    late_path = str(tmp_path / "late.parquet")
    pq.write_table(make_arrow_table("chartevents", late_events), late_path)
    initial_dir = write_tables(
        tmp_path / "old", chartevents=initial_events, **cohort_tables
    )
    grids.grid_upkeep(spark, initial_dir, str(store_dir))
    current_dir = write_tables(
        tmp_path / "new", chartevents=initial_events + late_events, **cohort_tables
    )

    refreshed_df = grids.grid_upkeep(spark, current_dir, str(store_dir), late_path)
    assert rows_of(
        refreshed_df.where("revised"), "subject_id", "step", "hr", "gcs"
    ) == [
        *((1, step, 120, 15) for step in (46, 47)),
        *((2, step, 70, 10) for step in range(48)),
    ]
    (changes_dir,) = store_dir.glob("grid/*-changes")
    assert set(pq.read_table(changes_dir)["subject_id"].to_pylist()) == {1, 2}

    rerun_df = grids.grid_upkeep(spark, current_dir, str(store_dir), late_path)
    assert_same_rows(rerun_df, refreshed_df)
