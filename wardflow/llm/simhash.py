"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to fixed reference fingerprints. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their distance to each other. This prunes most pairs; the remaining ones are verified.

Pivot filtering alone would still examine a constant fraction of all pairs. Fingerprints are
therefore grouped into blocks that agree on a subset of bits, chosen so that every close pair shares
a block.
"""

import random
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardflow.llm.batches import slice_batches
from wardflow.llm.corpus import (
    select_document_texts,
    null_to_empty,
    checkpoint_to_scratch,
)
from wardflow.llm.union_find import find_connected_components, with_root
from wardflow.operators.joins import skew_join

_BITS = 64
_HASH_SEED = 42
_FINGERPRINTS_PER_SLICE = 1 << 16


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "big", signed=True
    )


def simhash(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles, after ASCII
    lowercasing. A text with fewer than `shingle_size` words is treated as one shingle, and a text
    with no words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def find_close_pairs(
    fingerprints: np.ndarray,
    block_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-block index pairs with a Hamming distance of at most `max_distance`.

    Each block is sorted by distance to the first pivot, so candidates come only from a sliding
    window of neighbours. Each remaining pivot prunes the candidates further.
    """
    first_distances, *other_distances = (
        _hamming_distance(fingerprints, pivot) for pivot in pivots
    )
    sort_key = block_ids.astype(np.int64) * (_BITS + max_distance + 1) + first_distances
    order = np.argsort(sort_key)
    window_end = np.searchsorted(
        sort_key[order], sort_key[order] + max_distance, side="right"
    )
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < window_end[rows]]
        if not len(rows):
            return
        left, right = order[rows], order[rows + offset]
        for distances in other_distances:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_close = (
            _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. `roots` maps each item to the root of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _bit_group_masks(n_groups: int, level: int) -> list[int]:
    """Return signed masks that randomly split the bits into balanced groups, seeded by `level`."""
    bits = random.Random(level).sample(range(_BITS), _BITS)
    masks = [
        sum(1 << bit for bit in bits[group::n_groups]) for group in range(n_groups)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_blocks(vertices: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Build blocks of at most `block_size` `members`, such that every close pair shares a block.

    By the pigeonhole principle, a close pair agrees on at least one of `max_distance + 1` bit
    groups. Oversized blocks are split recursively in the same way, so the size limit holds for any
    corpus or cluster of near-duplicates.
    """
    block_keys = ["fixed_bits", "value"]
    pending = vertices.withColumn("fixed_bits", F.lit(0).cast("bigint"))
    blocks_by_level = []
    for level in count():
        masks = map(
            F.col("fixed_bits").bitwiseOR, _bit_group_masks(max_distance + 1, level)
        )
        assignments = pending.withColumn(
            "fixed_bits", F.explode(F.array_distinct(F.array(*masks)))
        )
        assignments = assignments.withColumn(
            "value", F.expr("fingerprint & fixed_bits")
        )
        sizes = assignments.groupBy(*block_keys).count()
        oversized = checkpoint_to_scratch(
            sizes.filter(F.col("count") > block_size), "crowded-blocks"
        )
        blocks_by_level.append(
            assignments.join(oversized, block_keys, "left_anti")
            .groupBy(F.struct(*block_keys))
            .agg(F.collect_list(F.struct("fingerprint", "vertex")).alias("members"))
            .select("members")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, blocks_by_level).filter(
                F.size("members") > 1
            )
        pending = checkpoint_to_scratch(
            assignments.join(oversized, block_keys, "left_semi").distinct(), "crowded"
        )


def _spanning_edges(blocks: DataFrame, max_distance: int, n_pivots: int) -> DataFrame:
    """Return edges with the same connectivity as all close pairs, at most one per block member."""
    pivots = np.frombuffer(random.Random(0).randbytes(8 * n_pivots), np.int64)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "members", _FINGERPRINTS_PER_SLICE):
            block_ids = batch["members"].value_parent_indices().to_numpy()
            fingerprints, vertices = map(
                np.asarray, batch["members"].flatten().flatten()
            )
            roots = np.arange(len(vertices))
            for left, right in find_close_pairs(
                fingerprints, block_ids, pivots, max_distance
            ):
                _union_sets(roots, left, right)
            is_non_root = vertices != vertices[roots]
            yield pa.record_batch(
                {"a": vertices[is_non_root], "b": vertices[roots[is_non_root]]}
            )

    return blocks.mapInArrow(find_edges, "a bigint, b bigint")


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 4,
    n_pivots: int = 32,
    block_size: int = 1024,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`.

    The id is the smallest `doc_id` in the connected component, where edges join fingerprints within
    Hamming distance `max_distance`. `n_pivots` and `block_size` only affect performance.
    """
    min_doc_id = F.min("doc_id").cast("bigint").alias("vertex")
    vertices = checkpoint_to_scratch(
        fingerprints.groupBy("fingerprint").agg(min_doc_id), "vertices"
    )
    edges = _spanning_edges(
        _build_blocks(vertices, max_distance, block_size), max_distance, n_pivots
    )
    components = with_root(
        vertices, find_connected_components(edges), "vertex", "component_id"
    )
    return skew_join(fingerprints, components.drop("vertex"), "fingerprint")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each distinct document.

    Null texts and texts with no words have fingerprint 0 and are matched like any other text.
    """
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    fingerprints = checkpoint_to_scratch(
        select_document_texts(docs).select("doc_id", fingerprint), "fingerprints"
    )
    return fingerprint_components(fingerprints, max_distance)
