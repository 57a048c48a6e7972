"""Tests for compact windows and passage deduplication."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    random_text,
    read_texts,
    extract_words,
)
from wardflow.llm import jobs, passage_dedup, passage_tiles
from wardflow.llm.compact_windows import TokenizedTexts, shingle_tokens, split_words
from wardflow.llm.passage_dedup import PassageSearchConfig, remove_repeated_passages

WIDTH = 4
TOKENS = st.lists(st.integers(1, 9), min_size=WIDTH, max_size=60)


def cartesian_tree(ranks, left, right) -> list[tuple]:
    """Return the Cartesian tree nodes that span at least `WIDTH` tokens, in order."""
    if right - left < WIDTH:
        return []
    root = left + int(np.argmin(ranks[left:right]))
    left_nodes = cartesian_tree(ranks, left, root)
    right_nodes = cartesian_tree(ranks, root + 1, right)
    return [*left_nodes, (left, root, right), *right_nodes]


@settings(deadline=None)
@given(st.lists(TOKENS, min_size=1, max_size=4))
def test_windows_match_cartesian_tree_and_runs_match_passage_signatures(token_lists):
    texts = TokenizedTexts(
        [np.array(tokens, np.uint64) for tokens in token_lists], WIDTH
    )
    spans = list(zip(texts.starts, texts.stops))
    nodes = [node for span in spans for node in cartesian_tree(texts.ranks(0), *span)]
    assert list(zip(*texts.windows(0)[:3])) == nodes

    runs = texts.runs([0, 1])
    starts = [
        start
        for first, count in zip(*runs[:2])
        for start in range(first, first + count)
    ]
    assert starts == [
        start for left, right in spans for start in range(left, right - WIDTH + 1)
    ]
    minima = [
        tuple(texts.ranks(f)[s : s + WIDTH].min() >> 16 for f in (0, 1)) for s in starts
    ]
    signatures = np.repeat(runs.signature, runs.count)
    assert len(set(zip(minima, signatures))) == len(set(minima)) == len(set(signatures))


def reference_exact_duplicates(texts: dict, length: int) -> dict[int, set]:
    """Return each document's word positions within exact repeats of `length`-word passages."""
    first_seen = {}
    duplicates = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().lower().split()
        for start in range(len(words) - length + 1):
            source_id, source_start = first_seen.setdefault(
                tuple(words[start : start + length]), (doc_id, start)
            )
            if source_id != doc_id or source_start + length <= start:
                duplicates[doc_id].update(range(start, start + length))
    return duplicates


def removed_words(result, texts: dict) -> dict[int, set]:
    """Return each document's removed word positions, validated against its text and count."""
    removed = {}
    for row in result.toArrow().to_pylist():
        positions = {
            pos for span in row["spans"] for pos in range(span["start"], span["stop"])
        }
        text = texts[row["doc_id"]] or ""
        assert extract_words(row["text"]) == [
            w for pos, w in enumerate(extract_words(text)) if pos not in positions
        ]
        assert row["removed_words"] == len(positions) and (
            positions or row["text"] == text
        )
        assert all(span["source_id"] <= row["doc_id"] for span in row["spans"])
        assert removed.setdefault(row["doc_id"], positions) is positions
    assert removed.keys() == texts.keys()
    return removed


@pytest.mark.parametrize("segment_passages", [64, 4096])
def test_removes_all_exact_duplicates_without_false_positives(
    spark, monkeypatch, segment_passages
):
    monkeypatch.setattr(passage_dedup, "_HOT_SAMPLE_ONE_IN", 4)
    rng = random.Random(0)
    hot_text = random_text(rng, 50)
    short_text = random_text(rng, 49)
    long_text = random_text(rng, 9_000)
    samples = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{random_text(rng, 33)} {long_text.upper()}",
        f"{hot_text}\n{hot_text}",
        "again " * 300,
    ]
    for n in range(40):
        samples += [
            f"{random_text(rng, n)} {part}\t{random_text(rng, n)}"
            for part in (hot_text, short_text)
        ]
        # Most signatures first occur in a document with too little of the passage to match it.
        words = random_words(rng, 50)
        samples += [
            " ".join(part + random_words(rng, 30))
            for part in (words[:44], words, words)
        ]
    texts = dict(enumerate(samples, -3))
    config = PassageSearchConfig(segment_passages=segment_passages)
    result = remove_repeated_passages(make_documents_df(spark, texts), config)
    assert removed_words(result, texts) == reference_exact_duplicates(texts, 50)


def test_removes_near_duplicates_and_keeps_dissimilar_passages(spark):
    rng, texts = random.Random(1), {}
    for n in range(100):
        words = random_words(rng, 70)
        edit = [["changed"], [], [words[35], "inserted"]][n % 3]
        texts[n] = " ".join(words)
        texts[100 + n] = " ".join(
            [*random_words(rng, 9), *words[:35], *edit, *words[36:]]
        )
        texts[200 + n] = " ".join(
            w if pos % 20 else f"{w}!" for pos, w in enumerate(words)
        )
    removed = removed_words(
        remove_repeated_passages(make_documents_df(spark, texts)), texts
    )
    assert (
        sum(len(removed[n]) >= 50 and min(removed[n]) >= 9 for n in range(100, 200))
        >= 92
    )
    assert not any(removed[n] for n in [*range(100), *range(200, 300)])


def test_finds_near_duplicates_despite_earlier_partial_matches(spark):
    rng, pairs, partials = random.Random(2), {}, {}
    for n in range(60):
        # Synthetic data: a passage, a copy with one word changed, and two partial copies.
        words = random_words(rng, 50)
        partials[n] = " ".join(words[:44] + random_words(rng, 30))
        partials[100 + n] = " ".join(random_words(rng, 30) + words[6:])
        pairs[200 + n] = " ".join(words)
        pairs[300 + n] = " ".join([*words[:25], "changed", *words[26:]])
    baseline, with_partials = (
        removed_words(remove_repeated_passages(make_documents_df(spark, texts)), texts)
        for texts in (pairs, partials | pairs)
    )
    assert sum(len(baseline[300 + n]) == 50 for n in range(60)) >= 52
    assert with_partials == baseline | dict.fromkeys(partials, set())


def reference_near_duplicates(
    texts: dict, config: PassageSearchConfig
) -> list[dict[int, set]]:
    """Return lower and upper bounds on the word positions removed from each document.

    The lower bound compares passages that share a signature; the upper bound compares all passages.
    """
    first_seen = {}
    bounds = [{doc_id: set() for doc_id in texts} for _ in range(2)]
    bands = (
        np.arange(config.bands * config.band_hashes).reshape(config.bands, -1).tolist()
    )
    for doc_id in sorted(texts):
        tokens = shingle_tokens(texts[doc_id].encode().split(), config.shingle_words)
        runs = map(TokenizedTexts([tokens], config.width).runs, bands)
        for start, signatures in enumerate(
            zip(*(np.repeat(r.signature, r.count) for r in runs))
        ):
            passage = tokens[start : start + config.width].tolist()
            shingles = frozenset(passage)
            signatures = set(signatures)
            for source_shingles, (
                source_id,
                source_start,
                source_signatures,
            ) in first_seen.items():
                shared = shingles & source_shingles
                if (
                    len(shared) / (len(shingles) + len(source_shingles) - len(shared))
                    < config.threshold
                ):
                    continue
                if source_id != doc_id or source_start + config.min_words <= start:
                    matched = [
                        pos
                        for pos, token in enumerate(passage, start)
                        if token in shared
                    ]
                    for bound in bounds[signatures.isdisjoint(source_signatures) :]:
                        bound[doc_id].update(
                            range(matched[0], matched[-1] + config.shingle_words)
                        )
            first_seen.setdefault(shingles, (doc_id, start, signatures))

    def drop_short_spans(positions: set) -> set:
        groups = groupby(range(max(positions, default=0) + 1), positions.__contains__)
        spans = [list(group) for is_duplicate, group in groups if is_duplicate]
        return {pos for span in spans if len(span) >= config.min_words for pos in span}

    return [
        {doc_id: drop_short_spans(bound[doc_id]) for doc_id in texts}
        for bound in bounds
    ]


@pytest.mark.parametrize("segment_passages, runs_per_tile", [(32, 5), (4096, 2048)])
def test_removes_all_matches_within_a_bucket(
    spark, monkeypatch, segment_passages, runs_per_tile
):
    monkeypatch.setattr(passage_dedup, "_RUNS_PER_TILE", runs_per_tile)
    rng = random.Random(3)
    # Synthetic boilerplate, varied by substituting, inserting and deleting words.
    templates = [
        random_words(rng, 85),
        random_words(rng, 58),
        random_words(rng, 30) * 3,
    ]

    def make_variant() -> str:
        words = rng.choice(templates)[rng.randrange(8) :]
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices("ab", k=rng.randrange(2))
        return " ".join(
            random_words(rng, rng.randrange(5)) + words + random_words(rng, 3)
        )

    texts = {
        n: " ".join(make_variant() for _ in range(1 if n % 10 else 3))
        for n in range(50)
    }
    config = PassageSearchConfig(segment_passages=segment_passages)
    removed = removed_words(
        remove_repeated_passages(make_documents_df(spark, texts), config), texts
    )
    lower_bound, upper_bound = reference_near_duplicates(texts, config)
    assert sum(map(bool, lower_bound.values())) >= 20
    assert [
        n for n in texts if not lower_bound[n] <= removed[n] <= upper_bound[n]
    ] == []


def test_job_removes_all_exact_duplicates_and_preserves_unrelated_documents(
    spark, small_dir
):
    texts = read_texts(small_dir)
    removed = removed_words(jobs.without_repeated_passages(spark, small_dir), texts)
    duplicates = reference_exact_duplicates(texts, 50)
    overlaps = reference_exact_duplicates(texts, 10)
    assert any(duplicates.values())
    assert all(
        duplicates[n] <= removed[n] and (overlaps[n] or not removed[n]) for n in texts
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZÉ🙂\0 \t\n\v\f\r\x1c\x85\xa0", max_size=12).map(str.encode),
        min_size=1,
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = split_words(pa.array([b"sliced off", *texts], pa.binary())[1:])
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [text.lower().split() for text in texts]


def test_unmatched_passages_are_batched_and_compared_only_with_earlier_ones(
    monkeypatch,
):
    as_sets, calls = passage_tiles._as_sets, []
    monkeypatch.setattr(
        passage_tiles, "_as_sets", lambda rows: calls.append(1) or as_sets(rows)
    )

    def make_run(doc_id, tokens, wanted=None) -> dict:
        tokens, wanted = (
            values and np.array(values, "<u4").tobytes() for values in (tokens, wanted)
        )
        return {"doc_id": doc_id, "start": 7, "tokens": tokens, "wanted": wanted}

    tiles = []
    original = [*range(10)]
    edited = [*range(5), 99, *range(6, 10)]
    for n in range(200):
        source_id = n - 1000 if n % 2 else n + 1000
        tiles.append(
            [
                make_run(source_id, original),
                make_run(n, edited),
                make_run(n, edited, [12]),
            ]
        )
    spans = list(passage_tiles.tile_spans(pa.array(tiles), 10, 10, 0.8))
    assert spans == [(n, 7, 17, n - 1000) for n in range(1, 200, 2)]
    assert len(calls) < 10


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(make_documents_df(spark, {}))) == []
