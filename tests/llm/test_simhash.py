"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
    extract_words,
)
from wardflow.llm import jobs
from wardflow.llm.simhash import (
    find_close_pairs,
    fingerprint_components,
    find_near_duplicates,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in extract_words(text)
    ]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {n: {n} for n in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            hamming_distance(fingerprints[a], fingerprints[b]) <= 4
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {n: min(members) for n, members in components.items()}


@pytest.fixture(scope="module")
def crowds() -> list[int]:
    """Return signed fingerprints: one dense cluster, plus chains with neighbours 3 to 5 bits apart."""
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [flip_random_bits(ALL_BITS, rng.randint(2, 7)) for _ in range(300)]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(5):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(3, 5)))
    rng.shuffle(fingerprints)
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("n_pivots", [1, 32])
def test_pivot_pruning_keeps_all_close_pairs(crowds, n_pivots):
    pivots = np.random.default_rng(0).integers(-(2**63), 2**63, n_pivots)
    batches = find_close_pairs(np.array(crowds), np.arange(len(crowds)) % 2, pivots, 4)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(crowds)), 2)
        if a % 2 == b % 2 and hamming_distance(crowds[a], crowds[b]) <= 4
    ]


def test_splitting_oversized_blocks_preserves_components(spark, crowds):
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(crowds)
    )
    actual = rows_of(
        fingerprint_components(fingerprints_df, block_size=48), "doc_id", "component_id"
    )
    assert actual == sorted(reference_components(dict(enumerate(crowds))).items())


def test_edge_case_texts_match_reference(spark):
    long_text = random_text(random.Random(0), 20_000)
    cases = [
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo",
        "a b c d e",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts = dict(enumerate(cases, -2))
    fingerprints = {n: reference_simhash(text) for n, text in texts.items()}
    actual = rows_of(find_near_duplicates(make_documents_df(spark, texts)))
    assert [
        (n, fingerprint & ALL_BITS, component) for n, fingerprint, component in actual
    ] == [
        (n, fingerprints[n], component)
        for n, component in reference_components(fingerprints).items()
    ]


def test_job_matches_brute_force(spark, small_dir):
    fingerprints = {
        n: reference_simhash(text) for n, text in read_texts(small_dir).items()
    }
    assert rows_of(jobs.near_duplicate_groups(spark, small_dir)) == sorted(
        (n, f"{fingerprints[n]:016x}", component)
        for n, component in reference_components(fingerprints).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_near_duplicates(make_documents_df(spark, {}))) == []
