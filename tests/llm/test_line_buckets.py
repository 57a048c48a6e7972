"""Tests for the shared bucket search, checked against in-memory bucket counts."""

from collections import Counter

import numpy as np
import pytest

from tests.helpers import rows_of
from wardflow.llm.line_buckets import ENTRY_DTYPE, pack_by_shard, find_shared_buckets
from wardflow.llm.line_shingles import BUCKET_BITS


@pytest.mark.parametrize("entries_per_task", [7, 1 << 19])
def test_bucket_members_are_independent_of_task_size(spark, entries_per_task):
    rng = np.random.default_rng(0)
    buckets = rng.choice(rng.integers(1 << BUCKET_BITS, size=3000), (600, 3))
    buckets[::3, 0], buckets[:2, 1] = 0, (1 << BUCKET_BITS) - 1
    lines = [
        (n // 4 - 9, n % 4, row.astype("<i8").tobytes())
        for n, row in enumerate(buckets)
    ]
    counts = Counter(buckets.flat)
    expected = [
        (bucket, doc_id, line_no)
        for (doc_id, line_no, _), line_buckets in zip(lines, buckets.tolist())
        for bucket in line_buckets
        if counts[bucket] > 1
    ]
    df = spark.createDataFrame(lines, "doc_id bigint, line_no int, buckets binary")
    assert sorted(rows_of(find_shared_buckets(df, 3, entries_per_task))) == sorted(
        expected
    )


def test_hot_bucket_sends_one_entry_per_chunk_to_its_shard():
    shard_counts = Counter()
    for first_id in range(0, 5000, 1000):
        chunk = np.zeros(1000, ENTRY_DTYPE)
        chunk["doc_id"] = np.arange(first_id, first_id + 1000)
        for shard, entries in pack_by_shard(chunk, shard_bits=4):
            shard_counts[shard] += len(entries) // ENTRY_DTYPE.itemsize
    assert shard_counts.pop(0) == 5 and list(shard_counts.values()) == [999] * 5


def test_pack_by_shard_breaks_ties_deterministically():
    rng = np.random.default_rng(0)
    chunk = np.zeros(1000, ENTRY_DTYPE)
    chunk["bucket"] = rng.choice(rng.integers(1 << BUCKET_BITS, size=400), len(chunk))
    chunk["doc_id"], chunk["line_no"] = np.divmod(np.arange(len(chunk)), 50)
    assert list(pack_by_shard(chunk, 4)) == list(
        pack_by_shard(rng.permutation(chunk), 4)
    )
