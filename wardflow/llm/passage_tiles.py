"""Compare a bucket's unresolved runs with all earlier source passages within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardflow.llm.batches import expand_ranges, rolling_hashes, unpack_lists

TOKEN_TYPE = np.dtype("<u4")
WORD_TYPE = np.dtype("<u4")
_PASSAGES_PER_BATCH = 128
_UNRESOLVED_RUNS_PER_BATCH = 64
_OPENS, _CLOSES = 1, 2


class _SourcePassages(NamedTuple):
    """Distinct passages sorted by tile and corpus position, with token sets from `_as_sets`."""

    doc_ids: np.ndarray
    starts: np.ndarray
    sets: np.ndarray
    sizes: np.ndarray


class _UnresolvedRuns(NamedTuple):
    """Runs to match, with token offsets in `places` and source index ranges [`heads`, `stops`)."""

    doc_ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    wanted: pa.BinaryArray
    heads: np.ndarray
    stops: np.ndarray


def _as_sets(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted rows of positive IDs with duplicates zeroed, and each row's distinct count."""
    sorted_rows = np.sort(passages)
    sorted_rows[:, 1:][sorted_rows[:, 1:] == sorted_rows[:, :-1]] = 0
    return sorted_rows, np.count_nonzero(sorted_rows, axis=1)


def _match_unresolved_runs(
    runs: _UnresolvedRuns,
    sources: _SourcePassages,
    token_ids: np.ndarray,
    min_words: int,
    threshold: float,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield matching spans for a batch of unresolved runs, scanning their sources in lockstep."""
    width = sources.sets.shape[1]
    shape = (len(runs.places), token_ids.max() + 1)
    word_offsets, n_words = unpack_lists(runs.wanted, WORD_TYPE)
    word_run_idx = np.repeat(np.arange(shape[0]), n_words)
    word_stops = np.cumsum(n_words)
    word_offsets = word_offsets - runs.starts[word_run_idx]
    word_keys = (word_run_idx << 32) + word_offsets
    is_uncovered = np.ones(len(word_offsets), bool)

    token_run_idx, token_idx = expand_ranges(runs.places, runs.lengths)
    run_tokens = token_ids[token_idx]
    positions = token_idx - runs.places[token_run_idx]
    local_ids = np.zeros(shape, np.min_scalar_type(runs.lengths.max()))
    local_ids[token_run_idx, run_tokens] = positions + 1
    passages = sliding_window_view(local_ids[token_run_idx, run_tokens], width)
    run_offsets = np.cumsum(runs.lengths) - runs.lengths
    n_passages = runs.lengths - width + 1
    # To cover a `wanted` word, a match must start at or before the last and end after the first.
    boundary_flags = np.zeros(shape, np.uint8)
    can_start = positions <= word_offsets[word_stops - 1][token_run_idx]
    can_end = (
        positions + min_words - width
        >= word_offsets[word_stops - n_words][token_run_idx]
    )
    boundary_flags[token_run_idx[can_start], run_tokens[can_start]] = _OPENS
    boundary_flags[token_run_idx[can_end], run_tokens[can_end]] |= _CLOSES

    n_sources = runs.stops - runs.heads
    for batch_start in range(0, n_sources.max(), _PASSAGES_PER_BATCH):
        is_unresolved = np.bincount(word_run_idx[is_uncovered], minlength=shape[0]) > 0
        batch_sizes = (n_sources - batch_start).clip(
            0, _PASSAGES_PER_BATCH
        ) * is_unresolved
        if not batch_sizes.any():
            break
        run_idx, source_idx = expand_ranges(runs.heads + batch_start, batch_sizes)
        lookup_idx = (
            sources.sets.take(source_idx, axis=0) + (run_idx * shape[1])[:, None]
        )
        can_cover = (
            np.bitwise_or.reduce(boundary_flags.take(lookup_idx), axis=1)
            == _OPENS | _CLOSES
        )
        # Within one document, a source must end before its duplicate begins.
        n_skipped = (
            sources.starts[source_idx] + min_words - runs.starts[run_idx]
        ).clip(0)
        n_skipped *= sources.doc_ids[source_idx] == runs.doc_ids[run_idx]
        candidates = np.flatnonzero(can_cover & (n_skipped < n_passages[run_idx]))
        # A run's overlap with a source is an upper bound on the overlap of any of its passages.
        hits = local_ids.take(lookup_idx[candidates])
        can_match = (
            np.count_nonzero(hits, axis=1) / sources.sizes[source_idx[candidates]]
            >= threshold
        )
        if not can_match.any():
            continue
        run_idx, source_idx, n_skipped = (
            column[candidates[can_match]] for column in (run_idx, source_idx, n_skipped)
        )
        in_source = np.zeros((len(source_idx), runs.lengths.max() + 1), bool)
        np.put_along_axis(in_source, hits[can_match], hits[can_match] > 0, axis=1)
        pair_idx, passage_idx = expand_ranges(
            run_offsets[run_idx] + n_skipped, n_passages[run_idx] - n_skipped
        )
        unique_idx, inverse_idx = np.unique(passage_idx, return_inverse=True)
        target_sets, target_sizes = _as_sets(passages[unique_idx].astype(np.int32))
        row_offsets = (pair_idx * in_source.shape[1])[:, None]
        n_intersection = np.count_nonzero(
            in_source.take(target_sets[inverse_idx] + row_offsets), axis=1
        )
        is_match = (
            n_intersection
            / (
                target_sizes[inverse_idx]
                + sources.sizes[source_idx[pair_idx]]
                - n_intersection
            )
            >= threshold
        )
        run_idx, source_idx, passage_idx = (
            run_idx[pair_idx[is_match]],
            source_idx[pair_idx[is_match]],
            passage_idx[is_match],
        )
        is_shared = in_source.take(passages[passage_idx] + row_offsets[is_match])
        match_starts = positions[passage_idx] + is_shared.argmax(axis=1)
        match_stops = (
            positions[passage_idx] + min_words - is_shared[:, ::-1].argmax(axis=1)
        )
        low, high = (
            word_keys.searchsorted((run_idx << 32) + edges)
            for edges in (match_starts, match_stops)
        )
        first_idx = np.sort(np.unique(low << 32 | high, return_index=True)[1])
        for i in first_idx[low[first_idx] < high[first_idx]]:
            if is_uncovered[low[i] : high[i]].any():
                is_uncovered[low[i] : high[i]] = False
                doc_id = runs.doc_ids[run_idx[i]]
                start = runs.starts[run_idx[i]]
                yield doc_id, start + match_starts[i], start + match_stops[
                    i
                ], sources.doc_ids[source_idx[i]]


def tile_spans(
    tiles: pa.ListArray, width: int, min_words: int, threshold: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the `doc_id`, `start`, `stop` and `source_id` of matches that cover a `wanted` word.

    A tile lists runs with their `doc_id`, `start` and packed `tokens`. Unresolved runs also have
    `wanted`, the packed, ascending offsets of words still to check; all other runs are sources.
    A match extends from the first to the last shingle that an unresolved passage shares with a
    similar, earlier one. A run's search stops early only when all its `wanted` words are covered.
    """
    runs = pa.RecordBatch.from_struct_array(tiles.flatten())
    tokens, lengths = unpack_lists(runs["tokens"], TOKEN_TYPE)
    token_ids = pa.array(tokens).dictionary_encode().indices.to_numpy() + 1
    doc_ids = runs["doc_id"].to_numpy()
    starts = runs["start"].to_numpy()
    run_offsets = np.cumsum(lengths) - lengths
    is_unresolved = runs["wanted"].is_valid().to_numpy(zero_copy_only=False)
    tile_idx = np.repeat(np.arange(len(tiles)), tiles.value_lengths().to_numpy())
    sort_keys = tile_idx << 32 | np.unique(doc_ids, return_inverse=True)[1]

    run_idx, word_offsets = expand_ranges(
        starts, (lengths - width + 1) * ~is_unresolved
    )
    positions = word_offsets + (run_offsets - starts)[run_idx]
    digests = (
        rolling_hashes(tokens.astype(np.uint64), width).view(np.int64)[positions]
        ^ tile_idx[run_idx]
    )
    order = np.lexsort((word_offsets, sort_keys[run_idx]))
    order = order[np.sort(np.unique(digests[order], return_index=True)[1])]
    run_idx = run_idx[order]
    passages = sliding_window_view(token_ids, width)[positions[order]]
    sources = _SourcePassages(
        doc_ids[run_idx], word_offsets[order], *_as_sets(passages)
    )

    source_starts = sort_keys[run_idx].searchsorted(tile_idx << 32)
    source_stops = sort_keys[run_idx].searchsorted(sort_keys, "right")
    unresolved_rows = np.flatnonzero(is_unresolved)
    for batch_start in range(0, len(unresolved_rows), _UNRESOLVED_RUNS_PER_BATCH):
        batch_rows = unresolved_rows[
            batch_start : batch_start + _UNRESOLVED_RUNS_PER_BATCH
        ]
        columns = (
            doc_ids,
            starts,
            run_offsets,
            lengths,
            runs["wanted"],
            source_starts,
            source_stops,
        )
        unresolved = _UnresolvedRuns(*(column.take(batch_rows) for column in columns))
        yield from _match_unresolved_runs(
            unresolved, sources, token_ids, min_words, threshold
        )
