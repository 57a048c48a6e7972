"""Test evaluation metrics on hand-built predictions and the error bounds of approximations."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.helpers import make_df, rows_of, run_named_query
from wardflow.operators import metrics, roc
from wardflow.plans.evaluation import roc_auc_approx
from wardflow.plans.measurements import feature_quantiles_approx


@pytest.fixture(scope="module")
def predictions(spark):
    scores = {1: [0.9, 0.6, 0.4], 0: [0.7, 0.4, 0.3, 0.2, 0.1]}
    rows = [
        (label, score, int(score > 0.5)) for label in scores for score in scores[label]
    ]
    return make_df(spark, "label int, score double, prediction int", rows)


def test_binary_metrics(predictions):
    (row,) = rows_of(
        metrics.with_binary_metrics(metrics.compute_confusion_counts(predictions, []))
    )
    assert row == pytest.approx((2, 4, 1, 1, 2 / 3, 2 / 3, 2 / 3, 3 / 4))


def test_tied_scores_share_roc_point_and_get_half_weight_in_auc(predictions):
    thresholds = roc.count_by_threshold(predictions, [], "score")
    assert rows_of(roc.compute_auc(thresholds, [])) == [(3, 5, pytest.approx(5 / 6))]
    points = rows_of(roc.compute_roc_curve(thresholds, []), "tp", "fp")
    assert points == [(1, 0), (1, 1), (2, 1), (3, 2), (3, 3), (3, 4), (3, 5)]


def test_best_epoch_breaks_ties_by_earliest_epoch(spark):
    rows = [
        *(
            ("a", epoch, "validation", 10, accuracy)
            for epoch, accuracy in enumerate([60, 70, 70])
        ),
        ("a", 2, "train", 10, 100),
        ("never right", 0, "validation", 10, 0),
    ]
    curve_df = make_df(
        spark,
        "run string, epoch int, split string, n bigint, accuracy_pct double",
        rows,
    )
    assert rows_of(metrics.select_best_epochs(curve_df, ["run"])) == [("a", 1, 10, 70)]


@pytest.mark.parametrize(
    "score",
    [
        "randn(1) + label",
        "double(floor(randn(1) + label))",
        "1e3 + 1e-9 * (randn(1) - label)",
    ],
    ids=["smooth", "tied", "narrow"],
)
def test_exact_and_approx_auc_match_mllib_on_large_group(spark, score):
    labels_df = spark.range(60_000).selectExpr("int(id % 50 = 0) AS label")
    scored_df = labels_df.selectExpr("*", f"{score} AS s")
    expected = BinaryClassificationEvaluator(rawPredictionCol="s", numBins=0).evaluate(
        scored_df
    )
    exact_df = roc.compute_auc(roc.count_by_threshold(scored_df, [], "s"), [])
    assert rows_of(exact_df) == [(1200, 58_800, pytest.approx(expected))]
    approx_df = roc.compute_approx_auc(scored_df, [], "s")
    assert rows_of(approx_df) == [(1200, 58_800, pytest.approx(expected, abs=0.004))]


def test_approx_auc_of_prediction_log_is_within_tolerance(run_job, any_dir):
    exact = rows_of(run_named_query(any_dir, "roc_auc").drop_columns("auc_max_logit"))
    assert rows_of(run_job(roc_auc_approx, any_dir).rows) == [
        (*counts, pytest.approx(auc, abs=0.004)) for *counts, auc in exact
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(run_job, any_dir):
    series = (
        run_named_query(any_dir, "feature_series")
        .select(["feature", "value"])
        .drop_null()
    )
    values = {
        name: np.sort(rows["value"])
        for name, rows in series.to_pandas().groupby("feature")
    }
    estimates = rows_of(run_job(feature_quantiles_approx, any_dir).rows)
    assert [row[:2] for row in estimates] == [
        (f, p) for f in values for p in (1, 25, 50, 75, 99)
    ]
    for feature, percentile, n_values, value in estimates:
        ranks = 1 + np.flatnonzero(
            np.isclose(values[feature], value, rtol=1e-12, atol=0)
        )
        assert n_values == len(values[feature])
        assert np.abs(ranks - n_values * percentile / 100).min() <= 0.001 * n_values + 1
