"""Test feature extraction by item code and the per-subject time series store."""

import pyarrow.parquet as pq

from tests.helpers import make_df, rows_of, run_named_query
from wardflow.operators.series import extract_lab_entries
from wardflow.plans.measurements import events_by_subject


def test_item_codes_can_be_overridden(spark):
    labs_df = make_df(
        spark,
        "labevents",
        [(n, 1, None, item) for n, item in enumerate([50824, 50983])],
    )
    assert rows_of(extract_lab_entries(labs_df), "feature", "row_id") == [("sodium", 1)]
    any_sodium_df = extract_lab_entries(labs_df, {"any_sodium": (50824, 50983)})
    assert rows_of(any_sodium_df, "feature", "row_id") == [
        ("any_sodium", 0),
        ("any_sodium", 1),
    ]


def test_feature_partition_is_readable_and_sorted_by_subject(run_job, medium_dir):
    partition_dir = (
        run_job(events_by_subject, medium_dir).output_dir / "events" / "feature=hr"
    )
    subjects = pq.read_table(sorted(partition_dir.glob("*.parquet")))[
        "subject_id"
    ].to_pylist()
    assert subjects and subjects == sorted(subjects)


def test_all_subjects_option_retains_every_row(spark, messy_dir):
    summary_df = events_by_subject(spark, messy_dir, all_subjects=True)
    n_rows = sum(count for (count,) in rows_of(summary_df, "n_rows"))
    assert n_rows == run_named_query(messy_dir, "feature_series").num_rows
