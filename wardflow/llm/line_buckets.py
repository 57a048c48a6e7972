"""Find the MinHash buckets that contain more than one line.

Nearly all buckets contain a single line, so shuffling one row per line and band would be mostly
overhead. Instead, entries are packed into one binary payload per chunk of lines and bucket shard.

Each chunk sends only a bucket's first entry to that bucket's shard. The remaining entries are
already known to be shared and are shuffled separately. This avoids skew: no single task receives
all of a hot bucket, however large it is.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from wardflow.llm.batches import arrow_schema
from wardflow.llm.line_shingles import BUCKET_BITS

ENTRY_DTYPE = np.dtype(
    [("bucket", "<i8"), ("doc_id", "<i8"), ("line_no", "<i4"), ("shared", "?")]
)
_SHARD_PAYLOAD_SCHEMA = "shard bigint, entries binary"
_MEMBER_SCHEMA = "bucket bigint, doc_id bigint, line_no int"
_MIN_SHARD_BITS = 4


def _entries(batch: pa.RecordBatch, n_bands: int) -> np.ndarray:
    entries = np.zeros(batch.num_rows * n_bands, ENTRY_DTYPE)
    entries["bucket"] = np.frombuffer(b"".join(batch["buckets"].to_pylist()), "<i8")
    for name in ("doc_id", "line_no"):
        entries[name] = np.repeat(batch[name].to_numpy(), n_bands)
    return entries


def _batch_entries(
    entry_arrays: Iterable[np.ndarray], min_entries: int
) -> Iterator[np.ndarray]:
    """Concatenate entry arrays into chunks of at least `min_entries`; the last may be smaller."""
    buffer = bytearray()
    for entries in entry_arrays:
        buffer += entries.tobytes()
        if len(buffer) >= min_entries * ENTRY_DTYPE.itemsize:
            yield np.frombuffer(buffer, ENTRY_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, ENTRY_DTYPE)


def _mark_shared_entries(entries: np.ndarray) -> np.ndarray:
    """Return the entries sorted by bucket, with `shared` set where a bucket has several entries."""
    entries = entries.take(np.argsort(entries["bucket"]))
    same_bucket = np.diff(entries["bucket"]) == 0
    entries["shared"][1:] |= same_bucket
    entries["shared"][:-1] |= same_bucket
    return entries


def pack_by_shard(chunk: np.ndarray, shard_bits: int) -> Iterator[tuple[int, bytes]]:
    """Yield `(shard, payload)` pairs. Entries after a bucket's first go to a negative shard id."""
    entries = _mark_shared_entries(chunk)
    # A retried task must emit identical payloads, but NumPy's tie order varies by CPU.
    shared_indices = np.flatnonzero(entries["shared"])
    tied = entries.take(shared_indices)
    entries[shared_indices] = tied.take(
        np.lexsort((tied["line_no"], tied["doc_id"], tied["bucket"]))
    )
    is_first = np.diff(entries["bucket"], prepend=-1) != 0
    if overflow_payload := entries.compress(~is_first).tobytes():
        yield ~xxh32_intdigest(overflow_payload), overflow_payload
    first_entries = entries.compress(is_first)
    shards = first_entries["bucket"] >> BUCKET_BITS - shard_bits
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    for shard, shard_entries in zip(
        shards[starts].tolist(), np.split(first_entries, starts[1:])
    ):
        yield shard, shard_entries.tobytes()


def find_shared_buckets(
    lines_df: DataFrame, n_bands: int, entries_per_task: int = 1 << 19
) -> DataFrame:
    """Return `bucket`, `doc_id` and `line_no` for each member of a bucket with multiple members.

    `lines_df` should be materialized, with columns `doc_id`, `line_no` and `buckets` (`n_bands`
    little-endian longs). `entries_per_task` is the approximate number of entries a task holds in
    memory at once; it does not affect the result.
    """
    n_shards = lines_df.count() * n_bands // entries_per_task
    shard_bits = max(n_shards.bit_length(), _MIN_SHARD_BITS)
    schema = arrow_schema(_SHARD_PAYLOAD_SCHEMA)

    def build_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_entries(
            (_entries(batch, n_bands) for batch in batches), entries_per_task
        ):
            yield pa.record_batch([*zip(*pack_by_shard(chunk, shard_bits))], schema)

    def extract_shared_entries(shard: pa.Table) -> pa.Table:
        entries = _mark_shared_entries(
            np.frombuffer(b"".join(shard["entries"].to_pylist()), ENTRY_DTYPE)
        )
        members = entries.compress(entries["shared"])
        return pa.table(
            {name: members[name].copy() for name in ("bucket", "doc_id", "line_no")}
        )

    payloads_df = lines_df.select("doc_id", "line_no", "buckets").mapInArrow(
        build_payloads, _SHARD_PAYLOAD_SCHEMA
    )
    return payloads_df.groupBy("shard").applyInArrow(
        extract_shared_entries, _MEMBER_SCHEMA
    )
