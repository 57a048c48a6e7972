"""A text quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A text's strength is a linear function of its features, and the probability that one text is
preferred to another is the sigmoid of their strength difference. Preferences only define a ranking,
so a quantile of the strengths across the corpus is used as the classification threshold.
"""

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import (
    WORD,
    select_document_texts,
    null_to_empty,
    checkpoint_to_scratch,
)

_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (string.ascii_uppercase, string.digits, string.punctuation)
    ],
    np.float64,
)
# Smoothing term added to the denominator of each word ratio, so short texts are weak evidence.
_PRIOR_WORDS = 10
_BINS_PER_UNIT = 16
_MAX_STRENGTH = 64.0
_NEWTON_STEPS = 50


def text_features(text: bytes) -> np.ndarray:
    """Extract byte, character class and repetition features (roughly 0 to 1) from UTF-8 text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    words, lines = text.split(), text.split(b"\n")
    word_counts = Counter(words)
    n_words = len(words) + _PRIOR_WORDS
    text_stats = [
        (len(words) - len(word_counts)) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(map(bytes.isupper, words)) / n_words,
        1 - len(set(lines)) / len(lines),
        max(1 - len(zlib.compress(text, 1)) / max(len(text), 1), 0),
        np.log(n_words) / 10,
    ]
    return np.concatenate(
        [np.sqrt(byte_freqs), np.sqrt(_BYTE_CLASSES @ byte_freqs), text_stats]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_weights(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Fit ridge logistic regression to winner-minus-loser features using Newton's method."""
    n_pairs, n_features = feature_diffs.shape
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS if n_pairs else 0):
        error_probs = _sigmoid(-feature_diffs @ weights)
        gradient = feature_diffs.T @ error_probs / n_pairs - ridge * weights
        scaled_diffs = (
            feature_diffs * np.sqrt(error_probs * (1 - error_probs) / n_pairs)[:, None]
        )
        step = np.linalg.solve(
            scaled_diffs.T @ scaled_diffs + ridge * np.eye(n_features), gradient
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature from `text_features`."""

    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the text's Bradley-Terry strength, or null if it has no words."""
        weights = self.weights

        @F.arrow_udf("double")
        def strength_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [text_features(text.as_py()) @ weights for text in texts], pa.float64()
            )

        return F.when(
            null_to_empty(text).rlike(WORD),
            strength_udf(null_to_empty(text).cast("binary")),
        )


def _sample_by_hash(df: DataFrame, limit: int) -> pa.Table:
    """Collect a deterministic sample of up to `limit` rows, ordered by hash."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(limit).toArrow()


def preferences_from_labels(
    labels: DataFrame, max_per_class: int = 5_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs from rows of `doc_id` and a `quality` of 1 or 0.

    Up to `max_per_class` documents are sampled from each class, and each is paired with the other
    class at least `pairs_per_doc` times. The result is empty if either class is missing.
    """
    positive_ids, negative_ids = (
        _sample_by_hash(
            labels.filter(F.col("quality") == label).select("doc_id"), max_per_class
        )[0]
        for label in (1, 0)
    )
    n_docs = (
        max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    doc_idx, pair_offset = np.divmod(np.arange(n_docs * pairs_per_doc), pairs_per_doc)
    pairs = {
        "winner_id": positive_ids.take(doc_idx % len(positive_ids)),
        "loser_id": negative_ids.take((doc_idx + pair_offset) % len(negative_ids)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    texts: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    ridge: float = 1e-5,
) -> Ranker:
    """Fit a ranker on a sample of at most `max_pairs` (`winner_id`, `loser_id`) pairs.

    `texts` must have one row per `doc_id`. Pairs are ignored if either document is unknown or has
    no words. If no pairs remain, all texts get the same strength.
    """
    pairs = _sample_by_hash(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    )
    winner_ids, loser_ids = (column.to_numpy() for column in pairs.columns)
    sampled_ids = texts.sparkSession.createDataFrame(
        pa.table({"doc_id": np.union1d(winner_ids, loser_ids)})
    )

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_features(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    sample = (
        texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .filter(F.col("text").rlike(WORD))
        .select("doc_id", features_udf(F.col("text").cast("binary")).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = sample["doc_id"].to_numpy()
    flat_features = sample["features"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(len(doc_ids), len(text_features(b"")))
    is_valid_pair = np.isin(winner_ids, doc_ids) & np.isin(loser_ids, doc_ids)
    feature_diffs = features[np.searchsorted(doc_ids, winner_ids[is_valid_pair])]
    feature_diffs -= features[np.searchsorted(doc_ids, loser_ids[is_valid_pair])]
    return Ranker(fit_weights(feature_diffs, ridge))


def strength_threshold(
    scored_docs: DataFrame, reject_share: float | None = None
) -> float:
    """Return the `reject_share` quantile of `strength`, computed from an exact histogram.

    Strengths are binned to 1/16 of a unit, and a bin is never split by the threshold. If
    `reject_share` is None, the threshold with the lowest log loss on non-null `quality` is used.
    """
    clipped = F.greatest(
        F.least("strength", F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
    )
    histogram = (
        scored_docs.filter(F.isnotnull("strength"))
        .groupBy((F.round(clipped * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("level"))
        .agg(
            F.count("*"),
            F.count_if(F.col("quality") == 1),
            F.count_if(F.col("quality") == 0),
        )
        .toArrow()
        .sort_by("level")
    )
    if not histogram.num_rows:
        return 0.0
    bins, n_rows, n_positive, n_negative = (
        column.to_numpy() for column in histogram.columns
    )
    thresholds = np.r_[bins[0] - 1, (bins[:-1] + bins[1:]) / 2, bins[-1] + 1]
    if reject_share is not None:
        losses = np.abs(np.r_[0, np.cumsum(n_rows)] / n_rows.sum() - reject_share)
    else:
        losses = [
            n_positive @ np.logaddexp(0, threshold - bins)
            + n_negative @ np.logaddexp(0, bins - threshold)
            for threshold in thresholds
        ]
    return float(thresholds[np.argmin(losses)])


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_class: int = 5_000,
) -> DataFrame:
    """Return each distinct document's `doc_id`, `score` from 0 to 1, and `predicted` label.

    The ranker is fitted on at most `max_per_class` documents of each `quality` in `labels`. The
    threshold, where the score is 0.5, is a quantile over all documents (see `strength_threshold`).

    Features come only from the text, and a text without words scores 0. Labels other than 0 and 1
    are ignored, and conflicting labels resolve to 0. With no labels, every text with words passes.
    """
    texts = select_document_texts(docs)
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = checkpoint_to_scratch(
        labels_by_doc.agg(F.min("quality").alias("quality")).join(
            texts, "doc_id", "left_semi"
        ),
        "labels",
    )
    preferences = preferences_from_labels(valid_labels, max_per_class)
    ranker = fit_ranker(texts, preferences)
    scored_docs = checkpoint_to_scratch(
        texts.select("doc_id", ranker.strength("text").alias("strength")), "strengths"
    )
    threshold = strength_threshold(
        scored_docs.join(valid_labels, "doc_id", "left"), reject_share
    )
    score = F.coalesce(1 / (1 + F.exp(threshold - F.col("strength"))), F.lit(0.0))
    predicted = (score >= 0.5).cast("int")
    return scored_docs.select(
        "doc_id", score.alias("score"), predicted.alias("predicted")
    )
