"""Tests for dataset labels, splits and batching."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.helpers import make_df, rows_of, run_named_query
from wardflow.operators import datasets
from wardflow.plans.datasets import holdout_split


def make_subjects_df(spark, subject_ids):
    return make_df(spark, "subject_id bigint", [(subject,) for subject in subject_ids])


def test_missing_label_raises(spark):
    patients_df = make_df(spark, "patients", [{"subject_id": 1, "expire_flag": 0}])
    with pytest.raises(PySparkException, match="Subject 2 has no label"):
        datasets.with_label(make_subjects_df(spark, [1, 2]), patients_df).collect()


def test_ordered_split_assigns_splits_in_id_order(spark):
    subject_ids = [-(2**63), -1, 9, 10, 2**62, 2**62 + 1, 2**63 - 1]
    expected_splits = ["train"] * 4 + ["validation"] + ["test"] * 2
    result_df = datasets.ordered_split(make_subjects_df(spark, reversed(subject_ids)))
    assert rows_of(result_df) == list(zip(subject_ids, range(7), expected_splits))


@pytest.mark.parametrize(("n", "n_test"), [(1, 1), (10, 3), (11, 4)])
def test_holdout_size_is_exact(spark, n, n_test):
    assignments = rows_of(
        datasets.holdout_split(make_subjects_df(spark, range(n))), "split"
    )
    assert assignments == [("test",)] * n_test + [("train",)] * (n - n_test)


def test_holdout_is_random_but_reproducible(spark):
    subjects_df = make_subjects_df(spark, range(2000))
    assignments = rows_of(datasets.holdout_split(subjects_df))
    assert assignments == rows_of(datasets.holdout_split(subjects_df.repartition(3)))
    assert assignments != rows_of(datasets.holdout_split(subjects_df, seed=1))
    test_counts_by_half = Counter(
        subject // 1000 for subject, split in assignments if split == "test"
    )
    assert all(260 <= test_counts_by_half[half] <= 340 for half in (0, 1))


def test_holdout_job_includes_each_cohort_subject_once(spark, messy_dir):
    expected = rows_of(
        run_named_query(messy_dir, "cohort_subjects"), "subject_id", "label"
    )
    assert rows_of(holdout_split(spark, messy_dir), "subject_id", "label") == expected


def test_pads_sequences_to_max_length_in_batch(spark):
    lengths = {1: 1, 2: 3, 3: 2, 4: 2, 5: 1}
    sequences_df = make_df(
        spark,
        "subject_id bigint, seq array<array<float>>, length int, label int",
        [
            (subject, [[7, 8]] * length, length, 0)
            for subject, length in lengths.items()
        ],
    )
    batches_df = datasets.build_padded_batches(
        sequences_df, datasets.assign_positions_by_id(sequences_df), batch_size=2
    )
    assert rows_of(batches_df, "subject_id", "batch_no", "slot", "seq") == [
        (1, 0, 1, [[7, 8], [0, 0], [0, 0]]),
        (2, 0, 0, [[7, 8]] * 3),
        (3, 1, 0, [[7, 8]] * 2),
        (4, 1, 1, [[7, 8]] * 2),
        (5, 2, 0, [[7, 8]]),
    ]
