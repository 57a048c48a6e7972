"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    random_text,
)
from wardflow.llm import corpus, line_dedup
from wardflow.llm.line_dedup import remove_repeated_lines
from wardflow.llm.line_shingles import LineMatcher, jaccard


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def shingles(line: str) -> set[str]:
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def reference_line_dedup(texts: dict) -> list[tuple]:
    lines = {doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)}
    contents = {
        (doc_id, i): line.strip(" \t\r")
        for doc_id in lines
        for i, line in enumerate(lines[doc_id])
    }
    shingle_sets = {
        key: shingles(content) for key, content in contents.items() if content
    }
    components = {key: {key} for key in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        sizes = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            sizes[0] >= 0.8 * sizes[1]
            and jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    rows = []
    for doc_id, doc_lines in lines.items():
        deduped = [
            line
            for i, line in enumerate(doc_lines)
            if min(components.get((doc_id, i), [(doc_id, i)])) == (doc_id, i)
        ]
        rows.append(
            (doc_id, "\n".join(deduped), len(doc_lines), len(doc_lines) - len(deduped))
        )
    return rows


def test_matches_reference_on_hot_buckets_transitive_matches_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE", 16)
    rng = random.Random(0)
    chain_words = random_words(rng, 90)
    prefix = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    lines = [" ".join(chain_words[start : start + 50]) for start in range(0, 40, 2)]
    for _ in range(60):
        # These lines share buckets through their common prefix, but match only their own variant.
        line = f"{prefix} {random_text(rng, 18)}"
        lines += [
            line,
            f"{line} again",
            f"{prefix} {random_text(rng, 1)}",
            "Subscribe now",
            random_text(rng, 9),
        ]
    lines += ["All rights reserved", "  All rights reserved.\r", "ab", "ac"]
    lines += ["🙂" * 30, "🙂" * 31]
    rng.shuffle(lines)
    samples = [
        "\n\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    ]
    texts = dict(
        enumerate(
            [*samples, *EDGE_CASE_TEXTS, "x\nx", long_text, f"{long_text} more"], -4
        )
    )
    assert rows_of(
        remove_repeated_lines(make_documents_df(spark, texts))
    ) == reference_line_dedup(texts)


@pytest.mark.parametrize("n_shingles", [5, 20, 60, 300])
def test_recall_at_threshold(n_shingles):
    rng = random.Random(n_shingles)
    matcher = LineMatcher()
    originals = [random_text(rng, 60)[: n_shingles + 6] for _ in range(1000)]
    truncated = [line[: -n_shingles // 5] for line in originals]
    assert jaccard_similarity(shingles(originals[0]), shingles(truncated[0])) == 0.8
    assert (
        np.equal(*np.split(matcher.buckets(originals + truncated), 2)).any(axis=1).sum()
        >= 980
    )
    assert len(np.unique(matcher.buckets(originals))) == 1000 * matcher.bands


@settings(deadline=None)
@given(st.text("ab🙂\0", min_size=1, max_size=60), st.text("ab🙂\0", max_size=9))
def test_jaccard_is_exact_and_sketch_distance_is_a_lower_bound(line, suffix):
    matcher, other = LineMatcher(), line + suffix
    shingle_sets = map(matcher.shingle_set, (line, other))
    assert jaccard(*shingle_sets) == jaccard_similarity(shingles(line), shingles(other))
    (size, sketch), (_, other_sketch) = matcher.sketch(line), matcher.sketch(other)
    hamming_distance = np.bitwise_count((sketch ^ other_sketch).view(np.uint64)).sum()
    assert size == len(shingles(line)) and hamming_distance <= len(
        shingles(line) ^ shingles(other)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_lines(make_documents_df(spark, {}))) == []


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch, capsys):
    materialize = corpus.materialize

    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    line = random_text(random.Random(0), 40)
    texts = {1: line, 2: f"{line} too\n \n\t{line}\nend"}
    result = remove_repeated_lines(make_documents_df(spark, texts))
    result.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.findall(
        "Python|InArrow|InPandas", plans
    )
    assert rows_of(result) == reference_line_dedup(texts)
