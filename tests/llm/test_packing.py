"""Tests for tokenization and packing: exact round trips, and cuts checked by exhaustive search."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
)
from wardflow.llm import jobs, packing
from wardflow.llm.encoding import CachingEncoder, load_tokenizer
from wardflow.llm.packing import PackingConfig, find_optimal_cuts, pack_documents

FRAGMENTS = [
    *" \n\t.,'s1é日🙂\u00a0\u2003\x85",
    "  ",
    " the",
    "it",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer = load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    return CachingEncoder(tokenizer), tokenizer


def encode_text(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=6))
def test_caching_encoder_matches_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encode_text(tokenizer, text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cuts_have_minimum_total_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        windows = [(stop - start, penalties[stop]) for start, stop in pairwise(cuts)]
        return sum(
            10 - length + penalty if length <= 10 else np.inf
            for length, penalty in windows
        )

    candidates = (
        subset
        for n in range(len(positions))
        for subset in combinations(positions[1:-1], n)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert compute_cost(cuts) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidates
    )


def test_packs_every_row_exactly_once_in_order(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "_TOKENS_PER_STREAM", 3_000)
    monkeypatch.setattr(packing, "_TEXT_BYTES_PER_SLICE", 2_000)
    rng = random.Random(0)
    samples = [
        ". ".join(random_text(rng, 3) for _ in range(rng.randrange(30)))
        for _ in range(200)
    ]
    docs = make_documents_df(
        spark,
        dict(enumerate([*samples, *EDGE_CASE_TEXTS, random_text(rng, 50_000)], -5)),
    )
    packed = pack_documents(
        docs, tokenizer, PackingConfig(capacity=100, pad_id=7), documents_per_task=64
    )

    unpacked, lengths = defaultdict(list), {}
    for sequence in packed.toArrow().sort_by("sequence_id").to_pylist():
        ids, n_tokens = np.frombuffer(sequence["token_ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            key = piece["doc_id"], piece["copy"]
            assert (piece["offset"], piece["start"]) == (n_tokens, len(unpacked[key]))
            unpacked[key] += ids[n_tokens : n_tokens + piece["length"]]
            n_tokens, lengths[key] = n_tokens + piece["length"], piece["doc_tokens"]
        assert 0 < n_tokens == sequence["n_tokens"] <= 100
        assert ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )

    texts = dict(rows_of(docs, "doc_id", "text"))
    expected_keys = [(doc_id, 0) for doc_id in texts] + [(-5, 1)]
    assert unpacked == {
        key: [*encode_text(tokenizer, texts[key[0]]), 1] for key in expected_keys
    }
    assert lengths == {key: len(ids) for key, ids in unpacked.items()}
    assert [doc_id for doc_id, copy in unpacked if copy == 0] == [
        *range(-5, len(texts) - 6),
        None,
    ]


def test_cuts_align_with_sentence_boundaries(spark, tokenizer):
    docs = make_documents_df(
        spark, {1: "Pi is about 3.14 and not more. " * 900}
    ).filter("doc_id = 1")
    for sequence in pack_documents(docs, tokenizer).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")[: sequence.n_tokens].tolist()
        assert ids[-1] == 1 or tokenizer.decode(ids).endswith("more.")


def test_job_covers_every_token_with_low_padding(spark, tokenizer, small_dir):
    ids = {
        doc_id: [*encode_text(tokenizer, text), 1]
        for doc_id, text in read_texts(small_dir).items()
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        tokens = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens),
            len(ids[piece.doc_id]),
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, ids.values()))
    assert n_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert rows_of(pack_documents(make_documents_df(spark, {}), tokenizer)) == []
