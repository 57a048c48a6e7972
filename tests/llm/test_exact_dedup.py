"""Tests for exact deduplication and the underlying quotient filter."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, extract_words
from wardflow.llm import jobs, statements
from wardflow.llm.exact_dedup import find_exact_duplicates
from wardflow.llm.quotient_filter import CountingQuotientFilter


@settings(deadline=None)
@given(st.data(), st.sampled_from([0, 1, 3, 8, 21, 56]))
def test_quotient_filter_merge_is_lossless_for_any_size(data, bits):
    keys = st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=300)
    parts = data.draw(st.lists(keys, min_size=1, max_size=4))
    filters = [
        CountingQuotientFilter.from_sorted(*np.unique_counts(part), bits)
        for part in parts
    ]
    merged = CountingQuotientFilter.merged(filters).items()
    assert list(zip(*merged)) == sorted(Counter(sum(parts, [])).items())


@pytest.mark.parametrize("fingerprint_bits", [2, 56])
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprint_bits):
    samples = [
        *EDGE_CASE_TEXTS,
        "ab c",
        "a b\vc",
        "abc",
        "a\tb\fc",
        "ABC",
        "a\u00a0bc",
        *["hot"] * 50,
    ]
    texts = dict(enumerate([*samples, "long " * 400_000, "long" * 400_000], -3))
    contents = {doc_id: "".join(extract_words(text)) for doc_id, text in texts.items()}
    expected = []
    for doc_id, content in contents.items():
        group = [other_id for other_id in texts if contents[other_id] == content]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                sha256(content.encode()).hexdigest(),
            )
        )
    assert (
        rows_of(
            find_exact_duplicates(make_documents_df(spark, texts), fingerprint_bits)
        )
        == expected
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, statements.DUPLICATE_GROUPS)
    assert_same_rows(jobs.duplicate_groups(spark, medium_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_exact_duplicates(make_documents_df(spark, {}))) == []
