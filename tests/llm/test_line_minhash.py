"""Tests for line MinHash buckets, similarity and sketches, checked against exact shingle sets.

All lines are synthetic.
"""

import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import rows_of
from tests.llm.corpora import random_text
from tests.llm.test_line_dedup import shingles, jaccard_similarity
from wardflow.llm.line_minhash import (
    band_buckets,
    parity_sketches,
    find_shared_bucket_members,
    similar_pairs,
)
from wardflow.llm.line_shingles import LineMatcher


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "id int, content string")


def collect_buckets(spark, lines, matcher=LineMatcher()) -> list[set[int]]:
    return [
        set(buckets)
        for _, buckets in sorted(
            band_buckets(make_lines_df(spark, lines), matcher).collect()
        )
    ]


def edge_case_pairs() -> list[tuple[str, str]]:
    rng = random.Random(0)

    def random_string(min_length, max_length):
        return "".join(rng.choices("ab🙂\0", k=rng.randint(min_length, max_length)))

    lines = [random_string(1, 60) * rng.randint(1, 2) for _ in range(500)]
    return [(line, line + random_string(0, 9)) for line in lines]


def test_recall_at_threshold_for_short_long_and_repetitive_lines(spark):
    rng, pairs = random.Random(0), []
    for n_shingles in (5, 20, 60, 300):
        originals = [random_text(rng, 60)[: n_shingles + 6] for _ in range(1000)]
        pairs += [(line, line[: -n_shingles // 5]) for line in originals]
    repetitive = [random_text(rng, 2)[:12] * 20 for _ in range(1000)]
    pairs += [(f"{line}日本🙂", line) for line in repetitive]
    assert {jaccard_similarity(*map(shingles, pair)) for pair in pairs[::1000]} == {0.8}
    buckets = collect_buckets(spark, [line for pair in pairs for line in pair])
    shares_bucket = [
        bool(left & right) for left, right in zip(buckets[::2], buckets[1::2])
    ]
    assert (
        min(sum(shares_bucket[start : start + 1000]) for start in range(0, 5000, 1000))
        >= 980
    )
    assert len(set().union(*buckets[::2])) == 5000 * LineMatcher().bands


@pytest.mark.parametrize(("bands", "band_hashes"), [(12, 5), (1, 1), (22, 3)])
def test_buckets_depend_only_on_shingle_set(spark, bands, band_hashes):
    periodic_text = "the tide 🙂 turns, é " * 9
    lines = [
        periodic_text[start : start + size]
        for start in range(20)
        for size in range(26, 60)
    ]
    assert len({frozenset(shingles(line)) for line in lines}) == 1
    first, *others = collect_buckets(
        spark, lines, LineMatcher(bands=bands, band_hashes=band_hashes)
    )
    assert len(first) == bands and others == [first] * (len(lines) - 1)


def test_bucket_groups_match_line_matcher(spark):
    def group_by_bucket(buckets):
        members = defaultdict(list)
        for line_id, line_buckets in enumerate(buckets):
            for bucket in line_buckets:
                members[bucket].append(line_id)
        return sorted(members.values())

    text = random_text(random.Random(0), 60) + "\r\u2028\ufeff日本語"
    lines = [line for pair in edge_case_pairs() for line in pair] + [
        text[n:] for n in range(len(text))
    ]
    assert group_by_bucket(collect_buckets(spark, lines)) == group_by_bucket(
        LineMatcher().buckets(lines)
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize("lines_per_probe", [1, 7, 1 << 40])
def test_bucket_members_are_independent_of_lines_per_probe(spark, lines_per_probe):
    rng = random.Random(0)
    buckets = [[*rng.sample(range(-3000, 0), 2), n if n % 3 else 0] for n in range(600)]
    lines = [
        (n // 4 - 9, n % 4, line_buckets) for n, line_buckets in enumerate(buckets)
    ]
    counts = Counter(bucket for line_buckets in buckets for bucket in line_buckets)
    expected = [
        (bucket, *line)
        for *line, line_buckets in lines
        for bucket in line_buckets
        if counts[bucket] > 1
    ]
    df = spark.createDataFrame(
        lines, "doc_id bigint, line_no int, buckets array<bigint>"
    )
    assert sorted(rows_of(find_shared_bucket_members(df, lines_per_probe))) == sorted(
        expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_pairs_filters_by_exact_jaccard(spark, threshold):
    pairs = [(n, *pair) for n, pair in enumerate(edge_case_pairs())]
    expected = [
        (n,)
        for n, *pair in pairs
        if jaccard_similarity(*map(shingles, pair)) >= threshold
    ]
    df = spark.createDataFrame(pairs, "id int, one string, other string")
    matches = similar_pairs(df, "one", "other", LineMatcher(threshold=threshold))
    assert 0 < len(expected) < len(pairs) and sorted(rows_of(matches)) == expected


def test_sketch_distance_is_a_lower_bound_on_symmetric_difference(spark):
    pairs = edge_case_pairs()
    lines = [line for pair in pairs for line in pair]
    rows = sorted(parity_sketches(make_lines_df(spark, lines), LineMatcher()).collect())
    assert [row["size"] for row in rows] == [len(shingles(line)) for line in lines]
    hamming_distances = [
        sum(
            ((a ^ b) % (1 << 64)).bit_count() for a, b in zip(left.sketch, right.sketch)
        )
        for left, right in zip(rows[::2], rows[1::2])
    ]
    diff_sizes = [len(shingles(left) ^ shingles(right)) for left, right in pairs]
    assert all(
        distance <= diff_size
        for distance, diff_size in zip(hamming_distances, diff_sizes)
    )
    assert sum(hamming_distances) > 0.9 * sum(diff_sizes)
