"""Tests for the pairwise quality classifier."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import make_df, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from wardflow.llm import jobs
from wardflow.llm.corpus import SCHEMAS
from wardflow.llm.quality import classify_quality, fit_weights, strength_threshold


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.logistic(size=20_000) < differences @ true_weights
    fitted_weights = fit_weights(
        np.where(first_preferred[:, None], differences, -differences), ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_threshold_rejects_requested_fraction(spark):
    scored_df = spark.range(100).selectExpr(
        "id / 4 AS strength", "int(NULL) AS quality"
    )
    assert 29 / 4 < strength_threshold(scored_df, reject_share=0.3) < 30 / 4


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = rows_of(jobs.quality_scores(spark, medium_dir))
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    true_labels = dict(rows_of(labels, "doc_id", "quality"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scores
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        predictions = [
            predicted
            for n, is_held_out, _, predicted in scores
            if is_held_out and true_labels.get(n) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

    held_out_ids = {n for n, is_held_out, _, _ in scores if is_held_out}
    train_labels = labels.filter(
        [n not in held_out_ids for n in labels["doc_id"].to_pylist()]
    )
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert rows_of(jobs.quality_scores(spark, str(tmp_path))) == scores


def test_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(0)
    # Every second text is deliberately corrupted.
    texts = {
        n: random_text(rng, 80).replace(" ", " " if n % 2 else "$$$ ")
        for n in range(60)
    }
    texts |= {61: random_text(rng, 200_000)} | dict(enumerate(EDGE_CASE_TEXTS, 100))
    labels = [(n, n % 2) for n in range(40)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    result_df = classify_quality(
        make_documents_df(spark, texts), make_df(spark, SCHEMAS["labels"], labels)
    )
    scores = rows_of(result_df, "doc_id", "score")
    assert [n for n, _ in scores] == sorted(texts)
    assert all((score >= 0.5) == n % 2 for n, score in scores[:61])
    assert [score for _, score in scores[61:64]] == [0, 0, 0]
    assert all(0 <= score <= 1 for _, score in scores)


def test_accepts_any_text_with_words_when_labels_are_empty(spark):
    labels_df = make_df(spark, SCHEMAS["labels"], [])
    result_df = classify_quality(
        make_documents_df(spark, {1: "some words", 2: None}), labels_df
    )
    assert rows_of(result_df, "doc_id", "predicted") == [(1, 1), (2, 0)]
    assert rows_of(classify_quality(make_documents_df(spark, {}), labels_df)) == []
