"""Tests for content-defined chunking and fingerprint containment."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, rows_of
from tests.llm.corpora import random_text
from wardflow.llm import chunk_fingerprints
from wardflow.llm.chunk_fingerprints import (
    ChunkingConfig,
    chunk_fingerprint,
    containment,
    fingerprint_to_hex,
)


def reference_chunks(text: bytes, config: ChunkingConfig) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for stop, byte in enumerate(text, 1):
        rolling_hash = (
            2 * rolling_hash + int(chunk_fingerprints._GEAR_TABLE[byte])
        ) % 2**32
        length = stop - start
        boundary_prob = (
            config.strictness ** (-1 if length < config.normal else 1) / config.normal
        )
        is_boundary = length >= config.smallest and rolling_hash < boundary_prob * 2**32
        if is_boundary or length == config.largest or stop == len(text):
            chunks.append(text[start:stop])
            start = stop
    return chunks


@settings(deadline=None)
@given(
    st.binary(max_size=600),
    st.sampled_from([ChunkingConfig(), ChunkingConfig(2, 8, 12, 2)]),
)
def test_chunks_match_rolling_hash_reference(text, config):
    assert list(config.chunks(text * 3)) == reference_chunks(text * 3, config)


def test_normalisation_reduces_chunk_size_variance():
    text = random_text(random.Random(0), 20_000).encode()
    baseline, normalised = (
        [*map(len, ChunkingConfig(strictness=s).chunks(text))] for s in (1, 4)
    )
    assert np.std(normalised) < np.std(baseline) / 2


def test_containment_is_shift_resistant_and_weighted_by_length(spark):
    rng = random.Random(0)
    text = random_text(rng, 100_000)
    unrelated = random_text(rng, 300_000)
    cases = [
        (text, text, 1),
        (text, f"é {text}", 1),
        (text, f"{unrelated} {text}", 1),
        (f"{unrelated} {text}", text, 0.25),
        (text, unrelated, 0),
        ("short", "short", 1),
        ("short", None, 0),
        (None, "short", 0),
        (None, "", 1),
    ]
    df = make_df(
        spark, "n int, a string, b string", [(n, *c) for n, c in enumerate(cases)]
    )
    fingerprints_df = df.withColumns(
        {column: chunk_fingerprint(column) for column in "ab"}
    )
    metrics = [
        "n",
        containment("a", "b"),
        fingerprint_to_hex("a") == fingerprint_to_hex("b"),
    ]
    assert rows_of(fingerprints_df.select(metrics)) == [
        (n, pytest.approx(expected_containment, abs=0.002), (a or "") == (b or ""))
        for n, (a, b, expected_containment) in enumerate(cases)
    ]
    assert rows_of(fingerprints_df.filter("n < 0").select(metrics)) == []
