"""Helpers for processing Arrow batches and NumPy arrays in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires a SparkSession, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_size` bytes or list items in a non-null column.

    This limits a task's working memory to `target_size` plus its largest row.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_fn(values).to_numpy() + 1, dtype=np.int64) // target_size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.cumsum(np.fromiter((0, *lengths), np.int64))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into two arrays: each value's range index, and the values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )


def pack_lists(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode flattened number lists as binary, which Spark moves and compares faster than arrays."""
    byte_offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_lists(
    packed: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_lists` into flattened values and the length of each list."""
    lengths = pc.binary_length(packed).to_numpy().astype(np.int64) // dtype.itemsize
    return (
        np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype),
        lengths,
    )


def sorted_distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the arrays' sorted distinct values. Much faster than `np.unique` for integers."""
    values = np.sort(np.concatenate(arrays))
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 32


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values by repeatedly doubling the hashed span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = mix64(values[:-step] * _HASH_MULTIPLIER + values[step:])
        span += step
    return values
