"""Remove passages that are exact or near duplicates of an earlier passage in the corpus.

1. Compact windows assign each passage a few LSH signatures, each built from several MinHash values.
   Consecutive passages share signatures, so one row represents a whole run of passages.
2. Each run is joined to the earliest run with the same signature, and the pair is verified passage
   by passage. Work therefore grows linearly, not quadratically, with the number of duplicates.
3. A passage that differs from the earliest run may still duplicate another candidate. These
   passages are grouped by digest, so no exact duplicate is missed.
4. A run with remaining words may still match any other earlier run in its bucket (the runs sharing
   its signature). Unless a lossless bound rules out further removals, the run is unresolved and is
   compared, in tiles, with all distinct passages in the bucket. No match within a bucket is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    arrow_schema,
    offsets,
    pack_lists,
    expand_ranges,
    rolling_hashes,
    slice_batches,
    sorted_distinct,
)
from wardflow.llm.compact_windows import (
    MAX_TOKENS,
    TokenizedTexts,
    shingle_tokens,
    split_words,
)
from wardflow.llm.corpus import WORD, select_document_texts, checkpoint_to_scratch
from wardflow.llm.passage_tiles import TOKEN_TYPE, WORD_TYPE, tile_spans
from wardflow.operators.joins import skew_join
from wardflow.sources.workspace import delete_scratch_tables

_SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint, source_id bigint"
_VERIFICATION_SCHEMA = f"{_SPAN_SCHEMA}, digest bigint, source_run bigint"
_MEMBER_SCHEMA = "bucket bigint, doc_id bigint, start bigint, tokens binary"
_UNRESOLVED_RUN_SCHEMA = f"{_MEMBER_SCHEMA}, wanted binary, run bigint"
_REMOVAL_RESULT_SCHEMA = (
    "text string, removed_words bigint, "
    "spans array<struct<start: bigint, stop: bigint, source_id: bigint>>"
)
_NO_REMOVAL_RESULT = {"text": None, "removed_words": 0, "spans": []}
_SEGMENT_KEY = ["doc_id", "segment"]
_SIGNATURE_BATCH_BYTES = 1 << 20
_VERIFICATION_BATCH_BYTES = 1 << 18
_COMPARISON_BATCH_RUNS = 1024
_HOT_SAMPLE_ONE_IN = 256
_MAX_HOT_SIGNATURES = 100_000
_NUM_SALTS = 65_521
_RUNS_PER_TILE = 2048


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match criteria and LSH parameters for passage deduplication.

    Two passages of `min_words` words match if their shingle sets have a Jaccard similarity of at
    least `threshold`. At similarity s, they share one of `bands` signatures of `band_hashes`
    MinHash values with probability `1 - (1 - s ** band_hashes) ** bands` (0.94 at the threshold
    with the defaults). For a longer duplicate, that probability applies to each of its passages.

    Long texts are processed in overlapping segments of `segment_passages` passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 4
    band_hashes: int = 3
    segment_passages: int = 4096

    def __post_init__(self):
        if not 0 < self.width <= MAX_TOKENS - self.segment_passages:
            raise ValueError(
                f"A passage needs a shingle, and a segment at most {MAX_TOKENS}"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def _split_into_segments(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Split texts into `doc_id`, `segment`, binary `text` rows; each passage is in exactly one."""
    step = config.segment_passages
    length = config.segment_passages + config.min_words - 1
    # A word and its separator take at least two bytes, so shorter texts need no splitting.
    is_long = F.octet_length("text") > 2 * length
    words = F.when(is_long, F.regexp_extract_all("text", F.lit(WORD), 0))
    last_segment = F.greatest(
        F.floor((F.array_size("words") - config.min_words) / step), F.lit(0)
    )
    segment_text = F.array_join(
        F.slice("words", F.col("segment") * step + 1, length), " "
    )
    return (
        texts.withColumn("words", words)
        .withColumn(
            "segment", F.explode(F.sequence(F.lit(0), last_segment.cast("int")))
        )
        .select(
            "doc_id",
            "segment",
            F.coalesce(segment_text, "text").cast("binary").alias("text"),
        )
    )


def _salted_runs(
    segments: DataFrame, config: PassageSearchConfig, hot_signatures: np.ndarray
) -> DataFrame:
    """Return all passage runs, each with a `key` equal to its signature XOR a `salt`.

    The salt is zero unless the signature is in `hot_signatures`.

    To keep the shuffle small, `run` packs the run's starting word offset in the document, its
    passage count, and its centre's offset from the start into 32, 16 and 16 bits.
    """

    def compute_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_signatures)
        for batch in slice_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
            words, bounds = split_words(batch["text"])
            tokens = shingle_tokens(words, config.shingle_words)
            rows = np.flatnonzero(np.diff(bounds) >= config.min_words)
            if not len(rows):
                continue
            stops = bounds[1:] - config.shingle_words + 1
            texts = TokenizedTexts(
                [tokens[bounds[row] : stops[row]] for row in rows], config.width
            )
            doc_ids = batch["doc_id"].to_numpy()[rows].astype(np.int64)
            segment = batch["segment"].to_numpy()[rows].astype(np.int64)
            word_shifts = segment * config.segment_passages - texts.starts
            for band in np.arange(config.bands * config.band_hashes).reshape(
                config.bands, -1
            ):
                first, count, centre, signature = texts.runs(band.tolist())
                text_idx = texts.owners(first)
                is_hot = hot_index.get_indexer(signature) >= 0
                salt = np.where(is_hot, doc_ids[text_idx] % _NUM_SALTS + 1, 0)
                yield pa.record_batch(
                    {
                        "key": signature ^ salt,
                        "salt": salt,
                        "doc_id": doc_ids[text_idx],
                        "run": (first + word_shifts[text_idx]) << 32
                        | count << 16
                        | (centre - first),
                    }
                )

    return segments.mapInArrow(
        compute_runs, "key bigint, salt bigint, doc_id bigint, run bigint"
    )


def _shared_runs(segments: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the runs whose signature occurs more than once, using a single shuffle.

    Hot signatures are detected from a sample of the documents. They are already known to be
    shared, so their runs are salted across tasks to avoid skew.
    """
    sampled = segments.where(F.xxhash64("doc_id") % _HOT_SAMPLE_ONE_IN == 0)
    counts = _salted_runs(sampled, config, np.empty(0, np.int64)).groupBy("key").count()
    top_counts = (
        counts.where("count > 1").orderBy(F.desc("count")).limit(_MAX_HOT_SIGNATURES)
    )
    hot_signatures = top_counts.toArrow()["key"].to_numpy()
    key_count = F.count("*").over(Window.partitionBy("key"))
    counted_runs = _salted_runs(segments, config, hot_signatures).withColumn(
        "holders", key_count
    )
    shared_runs = counted_runs.where("salt > 0 OR holders > 1")
    return shared_runs.selectExpr("key ^ salt AS signature", "doc_id", "run")


def _segment_index(word: Column, config: PassageSearchConfig) -> Column:
    return F.floor(word / config.segment_passages).cast("int").alias("segment")


def _segment_pairs(shared_runs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Pair segments with their earlier source segments and collect the runs they share."""
    earliest = shared_runs.groupBy("signature").agg(
        F.min(F.struct("doc_id", "run")).alias("source")
    )
    return (
        skew_join(shared_runs, earliest, "signature")
        .where(F.struct("doc_id", "run") != F.col("source"))
        .groupBy(
            "doc_id",
            _segment_index(F.shiftright("run", 32), config),
            F.col("source.doc_id").alias("source_id"),
            _segment_index(F.shiftright("source.run", 32), config).alias(
                "source_segment"
            ),
        )
        .agg(
            F.collect_list(F.struct("run", F.col("source.run").alias("source"))).alias(
                "matches"
            )
        )
        .withColumns(
            {"runs": F.col("matches.run"), "source_runs": F.col("matches.source")}
        )
        .drop("matches")
    )


def _referenced_segments(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    both_sides = (
        "stack(2, doc_id, segment, source_id, source_segment) AS (doc_id, segment)"
    )
    return segments.join(
        pairs.selectExpr(both_sides).distinct(), _SEGMENT_KEY, "left_semi"
    )


def _with_texts(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    sources = segments.toDF("source_id", "source_segment", "source_text")
    return pairs.join(segments, _SEGMENT_KEY).join(
        sources, ["source_id", "source_segment"]
    )


class _Excerpts(NamedTuple):
    """Concatenated excerpts of several texts, each spanning that text's runs.

    Attributes:
        bounds: the start offset of each excerpt in `tokens`, followed by the end of the last.
        owners: the excerpt index of each token position.
        to_word: per-excerpt shift from a token position to a word offset in the document.
        first, count, centre: the runs, in token positions.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    to_word: np.ndarray
    first: np.ndarray
    count: np.ndarray
    centre: np.ndarray


def _build_excerpts(
    texts: pa.Array, runs: pa.ListArray, config: PassageSearchConfig
) -> _Excerpts:
    packed_runs = runs.flatten().to_numpy()
    n_runs = runs.value_lengths().to_numpy()
    first = packed_runs >> 32
    count = packed_runs >> 16 & 0xFFFF
    list_offsets = offsets(n_runs)[:-1]
    starts = np.minimum.reduceat(first, list_offsets)
    lengths = (
        np.maximum.reduceat(first + count, list_offsets) - starts + config.min_words - 1
    )
    words, text_bounds = split_words(texts)
    excerpt_idx, word_idx = expand_ranges(
        text_bounds[:-1] + starts % config.segment_passages, lengths
    )
    tokens = shingle_tokens(words.take(word_idx), config.shingle_words)
    bounds = offsets(lengths)
    word_shifts = starts - bounds[:-1]
    first = first - np.repeat(word_shifts, n_runs)
    return _Excerpts(
        tokens,
        bounds,
        excerpt_idx,
        word_shifts,
        first,
        count,
        first + (packed_runs & 0xFFFF),
    )


def _align_passages(
    target: _Excerpts, source: _Excerpts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source start of every passage in each run, aligned on run centres."""
    run_idx = np.repeat(np.arange(len(target.count)), target.count)
    starts = (
        np.arange(len(run_idx))
        + (target.first + target.count - np.cumsum(target.count))[run_idx]
    )
    return starts, starts + (source.centre - target.centre)[run_idx]


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows)
    return (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1, dtype=np.int32) + 1


def _matching_ranges(
    target: _Excerpts,
    source: _Excerpts,
    starts: np.ndarray,
    source_starts: np.ndarray,
    config: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-to-last shared token range of each passage matching its aligned source."""
    starts, source_starts = np.divmod(
        sorted_distinct(starts << 32 | source_starts), 1 << 32
    )
    passages = sliding_window_view(target.tokens.astype(np.uint32), config.width)[
        starts
    ]
    sources = sliding_window_view(source.tokens.astype(np.uint32), config.width)[
        source_starts
    ]
    n_union = _count_distinct_per_row(np.hstack([passages, sources]))
    n_intersection = (
        _count_distinct_per_row(passages) + _count_distinct_per_row(sources) - n_union
    )
    is_match = n_intersection / n_union >= config.threshold
    is_shared = (
        passages[is_match].T.copy()[:, None] == sources[is_match].T.copy()
    ).any(axis=1)
    starts = starts[is_match]
    return starts + is_shared.argmax(axis=0), starts + config.width - is_shared[
        ::-1
    ].argmax(axis=0)


def _merge_ranges(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return the union of half-open ranges below `size` as (start, stop) rows."""
    start_counts, stop_counts = (
        np.bincount(edges + 1, minlength=size + 2) for edges in (starts, stops)
    )
    is_covered = (start_counts - stop_counts).cumsum() > 0
    return np.flatnonzero(is_covered[1:] != is_covered[:-1]).reshape(-1, 2)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below `size` covered by any of the half-open ranges."""
    start_counts, stop_counts = (
        np.bincount(edges, minlength=size + 1) for edges in (starts, stops)
    )
    return (start_counts - stop_counts).cumsum()[:size] > 0


def _verify_pairs(
    pairs: pa.RecordBatch, config: PassageSearchConfig
) -> Iterator[dict[str, np.ndarray]]:
    """Yield verified duplicate spans, then candidate passages with no exact match in their source.

    Finally, yield the unresolved buckets (with a run no span covers), keyed by their earliest run.
    """
    doc_ids = pairs["doc_id"].to_numpy()
    source_ids = pairs["source_id"].to_numpy()
    target = _build_excerpts(pairs["text"], pairs["runs"], config)
    source = _build_excerpts(pairs["source_text"], pairs["source_runs"], config)
    max_source_start = source.bounds[1:] - config.min_words

    def source_precedes(source_starts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Check that a source in the same document ends before its duplicate begins."""
        pair_idx = target.owners[starts]
        distance = (
            starts + target.to_word[pair_idx] - source_starts - source.to_word[pair_idx]
        )
        return (doc_ids != source_ids)[pair_idx] | (distance >= config.min_words)

    starts, source_starts = _align_passages(target, source)
    candidates = np.flatnonzero(np.bincount(starts))
    pair_idx = target.owners[candidates]
    digests = rolling_hashes(target.tokens, config.width).view(np.int64)[candidates]
    source_digests = rolling_hashes(source.tokens, config.width).view(np.int64)
    keys, key_positions = np.unique(
        source_digests ^ source.owners[: len(source_digests)], return_index=True
    )
    match_pos = key_positions[np.searchsorted(keys, digests ^ pair_idx) % len(keys)]
    has_match = (source_digests[match_pos] == digests) & (
        source.owners[match_pos] == pair_idx
    )
    is_exact = np.zeros(len(target.tokens), bool)
    is_exact[candidates] = (
        has_match
        & (match_pos <= max_source_start[pair_idx])
        & source_precedes(match_pos, candidates)
    )

    starts, source_starts = starts[~is_exact[starts]], source_starts[~is_exact[starts]]
    source_starts = source_starts.clip(
        source.bounds[target.owners[starts]], max_source_start[target.owners[starts]]
    )
    is_eligible = source_precedes(source_starts, starts)
    exact_ranges = np.flatnonzero(is_exact), np.flatnonzero(is_exact) + config.width
    near_ranges = _matching_ranges(
        target, source, starts[is_eligible], source_starts[is_eligible], config
    )
    spans = _merge_ranges(
        *map(np.concatenate, zip(exact_ranges, near_ranges)), len(target.tokens)
    )
    span_starts, span_stops = spans[spans[:, 1] - spans[:, 0] >= config.width].T
    yield {
        "doc_id": doc_ids[target.owners[span_starts]],
        "start": span_starts + target.to_word[target.owners[span_starts]],
        "stop": span_stops
        + target.to_word[target.owners[span_starts]]
        + config.shingle_words
        - 1,
        "source_id": source_ids[target.owners[span_starts]],
    }
    is_unresolved = ~is_exact[candidates]
    yield {
        "doc_id": doc_ids[pair_idx][is_unresolved],
        "start": (candidates + target.to_word[pair_idx])[is_unresolved],
        "digest": digests[is_unresolved],
    }
    covered_until = np.append(0, span_stops)[
        np.searchsorted(span_starts, target.first, "right")
    ]
    is_unresolved = covered_until < target.first + target.count + config.width - 1
    yield {
        "doc_id": doc_ids[target.owners[target.first[is_unresolved]]],
        "source_id": source_ids[target.owners[target.first[is_unresolved]]],
        "source_run": pairs["source_runs"].flatten().to_numpy()[is_unresolved],
    }


def _duplicate_candidate_spans(pair_results: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of candidate passages that exactly duplicate an earlier candidate."""
    passages = pair_results.where("digest IS NOT NULL").select(
        "doc_id", "start", "digest"
    )
    earliest = (
        passages.groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("source"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    return (
        skew_join(passages, earliest, "digest")
        .where(f"doc_id != source.doc_id OR start >= source.start + {min_words}")
        .selectExpr(
            "doc_id",
            "start",
            f"start + {min_words} AS stop",
            "source.doc_id AS source_id",
        )
    )


def _unresolved_bucket_members(pairs: DataFrame, pair_results: DataFrame) -> DataFrame:
    """Return the `bucket`, `doc_id` and `run` of every member of the unresolved buckets."""
    bucket = F.xxhash64("source_id", "source_run").alias("bucket")
    earliest = (
        pair_results.where("source_run IS NOT NULL")
        .select(
            bucket, F.col("source_id").alias("doc_id"), F.col("source_run").alias("run")
        )
        .distinct()
    )
    matches = "inline(arrays_zip(runs, source_runs)) AS (run, source_run)"
    later_runs = pairs.selectExpr("doc_id", "source_id", matches).select(
        bucket, "doc_id", "run"
    )
    return skew_join(
        later_runs, earliest.select("bucket"), "bucket", "left_semi"
    ).unionByName(earliest)


def _group_by_segment(
    members: DataFrame, segments: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Collect the members' `runs` and `buckets` per segment and join in the segment text."""
    return (
        members.groupBy("doc_id", _segment_index(F.shiftright("run", 32), config))
        .agg(F.collect_list(F.struct("bucket", "run")).alias("held"))
        .selectExpr(*_SEGMENT_KEY, "held.bucket AS buckets", "held.run AS runs")
        .join(segments, _SEGMENT_KEY)
    )


def _novel_shingles(segment_runs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each segment's `novel` word offsets, where a shingle first occurs across all runs."""

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
            excerpts = _build_excerpts(batch["text"], batch["runs"], config)
            stops = excerpts.first + excerpts.count + config.width - 1
            positions = np.flatnonzero(
                _coverage_mask(excerpts.first, stops, len(excerpts.tokens))
            )
            yield pa.record_batch(
                {
                    "token": excerpts.tokens[positions].view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[excerpts.owners[positions]],
                    "word": positions + excerpts.to_word[excerpts.owners[positions]],
                }
            )

    return (
        segment_runs.select("doc_id", "text", "runs")
        .mapInArrow(extract_shingles, "token bigint, doc_id bigint, word bigint")
        .groupBy("token")
        .agg(F.min(F.struct("doc_id", "word")).alias("first"))
        .select("first.*")
        .groupBy("doc_id", _segment_index(F.col("word"), config))
        .agg(F.collect_list("word").alias("novel"))
    )


def _merged_range_lengths(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return each range's length after merging overlapping and adjacent ranges."""
    sorted_starts = np.sort(starts)
    sorted_stops = np.sort(stops)
    has_gap = sorted_starts[1:] > sorted_stops[:-1]
    merged_starts = sorted_starts[np.append(True, has_gap)]
    merged_stops = sorted_stops[np.append(has_gap, True)]
    return (merged_stops - merged_starts)[
        np.searchsorted(merged_starts, starts, "right") - 1
    ]


def _find_unresolved_in_batch(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> list:
    """Return columns for the parts of runs where a match could remove remaining (`wanted`) words.

    A novel shingle occurs in no earlier passage of a bucket. This bounds both a passage's
    similarity and the extent of its matches, so the edges of common boilerplate can be pruned.
    """
    excerpts = _build_excerpts(batch["text"], batch["runs"], config)
    rows = np.arange(batch.num_rows)
    size = excerpts.bounds[-1]

    def explode_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        lengths = batch[name].value_lengths().fill_null(0).to_numpy()
        return np.repeat(rows, lengths), batch[name].flatten().to_numpy()

    def mask_word_ranges(row_idx: np.ndarray, *edges: np.ndarray) -> np.ndarray:
        limits = excerpts.bounds[row_idx], excerpts.bounds[row_idx + 1]
        return _coverage_mask(
            *((words - excerpts.to_word[row_idx]).clip(*limits) for words in edges),
            size,
        )

    novel_rows, novel_offsets = explode_column("novel")
    seen = np.flatnonzero(
        ~mask_word_ranges(novel_rows, novel_offsets, novel_offsets + 1)
    )
    starts = _align_passages(excerpts, excerpts)[0]
    run_idx = np.repeat(np.arange(len(excerpts.count)), excerpts.count)
    low = np.searchsorted(seen, starts)
    high = np.searchsorted(seen, starts + config.width)
    can_match = (high - low) / config.width >= config.threshold
    starts = starts[can_match]
    run_idx = run_idx[can_match]
    match_starts = seen[low[can_match]]
    match_stops = seen[high[can_match] - 1] + config.shingle_words

    # A short match only counts if it adjoins other matches, removed spans, or words that a
    # neighbouring segment may remove.
    (span_rows, span_starts), (_, span_stops) = explode_column(
        "starts"
    ), explode_column("stops")
    row_idx = excerpts.owners[starts]
    segment_starts = batch["segment"].to_numpy() * config.segment_passages
    prev_starts = segment_starts[segment_starts > 0] - 1
    next_starts = segment_starts + config.segment_passages
    row_prefixes = (
        np.concatenate([row_idx, span_rows, rows[segment_starts > 0], rows]) << 32
    )
    boundaries = np.append(prev_starts, next_starts)
    word_shifts = excerpts.to_word[row_idx]
    max_lengths = _merged_range_lengths(
        row_prefixes
        + np.concatenate([match_starts + word_shifts, span_starts, boundaries]),
        row_prefixes
        + np.concatenate(
            [match_stops + word_shifts, span_stops, boundaries + config.min_words]
        ),
    )[: len(starts)]
    remaining = np.flatnonzero(~mask_word_ranges(span_rows, span_starts, span_stops))
    low = np.searchsorted(remaining, match_starts)
    high = np.searchsorted(remaining, match_stops)
    candidates = np.flatnonzero((max_lengths >= config.min_words) & (low < high))

    doc_ids = batch["doc_id"].to_numpy()
    buckets = explode_column("buckets")[1]
    runs = explode_column("runs")[1]
    first_idx = candidates[np.diff(run_idx[candidates], prepend=-1) != 0]
    last_idx = candidates[np.diff(run_idx[candidates], append=-1) != 0]
    n_tokens = starts[last_idx] - starts[first_idx] + config.width
    n_remaining = high[last_idx] - low[first_idx]
    unresolved_idx, remaining_idx = expand_ranges(low[first_idx], n_remaining)
    return [
        buckets[run_idx[first_idx]],
        doc_ids[row_idx[first_idx]],
        starts[first_idx] + word_shifts[first_idx],
        pack_lists(
            excerpts.tokens.astype(TOKEN_TYPE)[
                expand_ranges(starts[first_idx], n_tokens)[1]
            ],
            n_tokens,
        ),
        pack_lists(
            (remaining[remaining_idx] + word_shifts[first_idx][unresolved_idx]).astype(
                WORD_TYPE
            ),
            n_remaining,
        ),
        runs[run_idx[first_idx]],
    ]


def _unresolved_runs(
    segment_runs: DataFrame, spans: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return runs that may have duplicate words outside `spans`, except each bucket's earliest."""
    schema = arrow_schema(_UNRESOLVED_RUN_SCHEMA)

    def find_unresolved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _VERIFICATION_BATCH_BYTES):
            yield pa.record_batch(_find_unresolved_in_batch(batch, config), schema)

    segment_spans = (
        spans.groupBy("doc_id", _segment_index(F.col("start"), config))
        .agg(F.collect_set(F.struct("start", "stop")).alias("cut"))
        .selectExpr(*_SEGMENT_KEY, "cut.start AS starts", "cut.stop AS stops")
    )
    return (
        segment_runs.join(_novel_shingles(segment_runs, config), _SEGMENT_KEY, "left")
        .join(segment_spans, _SEGMENT_KEY, "left")
        .mapInArrow(find_unresolved, _UNRESOLVED_RUN_SCHEMA)
        .where("bucket != xxhash64(doc_id, run)")
        .drop("run")
    )


def _distinct_runs(segment_runs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Deduplicate runs by `bucket` and `tokens`, keeping the earliest `doc_id` and `start`."""
    schema = arrow_schema(_MEMBER_SCHEMA)

    def extract_run_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _VERIFICATION_BATCH_BYTES):
            excerpts = _build_excerpts(batch["text"], batch["runs"], config)
            row_idx = excerpts.owners[excerpts.first]
            lengths = excerpts.count + config.width - 1
            tokens = pack_lists(
                excerpts.tokens.astype(TOKEN_TYPE)[
                    expand_ranges(excerpts.first, lengths)[1]
                ],
                lengths,
            )
            doc_ids = batch["doc_id"].take(row_idx)
            starts = excerpts.first + excerpts.to_word[row_idx]
            yield pa.record_batch(
                [batch["buckets"].flatten(), doc_ids, starts, tokens], schema
            )

    return (
        segment_runs.mapInArrow(extract_run_tokens, _MEMBER_SCHEMA)
        .groupBy("bucket", "tokens")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("bucket", "first.*", "tokens")
    )


def _tiled_spans(
    unresolved: DataFrame, sources: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Match unresolved runs against their bucket's sources, tiling the work across tasks."""
    span_type = pa.struct(arrow_schema(_SPAN_SCHEMA))

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in slice_batches(batches, "runs", _COMPARISON_BATCH_RUNS):
            spans = tile_spans(
                tiles["runs"], config.width, config.min_words, config.threshold
            )
            yield pa.RecordBatch.from_struct_array(pa.array(list(spans), span_type))

    runs = unresolved.unionByName(sources, allowMissingColumns=True)
    is_unresolved = F.isnotnull("wanted")
    grids = runs.groupBy("bucket").agg(
        F.ceil(F.count_if(is_unresolved) / _RUNS_PER_TILE).alias("n_rows"),
        F.ceil(F.count_if(~is_unresolved) / _RUNS_PER_TILE).alias("n_columns"),
    )
    # Replicate each unresolved run across one row of its bucket's grid, each source down a column.
    salt = F.xxhash64("doc_id", "start")
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row_start = F.pmod(salt, n_rows) * n_columns
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    column_tiles = F.sequence(
        F.pmod(salt, n_columns), n_rows * n_columns - 1, n_columns
    )
    return (
        skew_join(runs, grids, "bucket")
        .select(
            *runs.columns,
            F.explode(F.when(is_unresolved, row_tiles).otherwise(column_tiles)).alias(
                "tile"
            ),
        )
        .groupBy("bucket", "tile")
        .agg(
            F.collect_list(F.struct("doc_id", "start", "tokens", "wanted")).alias(
                "runs"
            )
        )
        .mapInArrow(compare_tiles, _SPAN_SCHEMA)
    )


def _remaining_spans(
    members: DataFrame,
    segments: DataFrame,
    spans: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find duplicate spans missing from `spans` by comparing all members of each bucket."""
    segment_runs = checkpoint_to_scratch(
        _group_by_segment(members, segments, config), "open-segments"
    )
    unresolved = checkpoint_to_scratch(
        _unresolved_runs(segment_runs, spans, config), "stray-runs"
    )
    delete_scratch_tables(segment_runs)
    candidates = skew_join(
        members, unresolved.select("bucket").distinct(), "bucket", "left_semi"
    )
    sources = checkpoint_to_scratch(
        _distinct_runs(_group_by_segment(candidates, segments, config), config),
        "source-runs",
    )
    return _tiled_spans(unresolved, sources, config)


def _find_duplicate_spans(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return spans (`doc_id`, `start`, `stop`, `source_id`), which may overlap or be too short."""
    schema = arrow_schema(_VERIFICATION_SCHEMA)

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in slice_batches(batches, "text", _VERIFICATION_BATCH_BYTES):
            for columns in _verify_pairs(pairs, config):
                nulls = pa.nulls(len(columns["doc_id"]), pa.int64())
                yield pa.record_batch(
                    [columns.get(name, nulls) for name in schema.names], schema
                )

    segments = _split_into_segments(texts, config)
    shared_runs = checkpoint_to_scratch(_shared_runs(segments, config), "shared-runs")
    pairs = checkpoint_to_scratch(_segment_pairs(shared_runs, config), "segment-pairs")
    delete_scratch_tables(shared_runs)
    paired_segments = checkpoint_to_scratch(
        _referenced_segments(pairs, segments), "segments"
    )
    pair_results = checkpoint_to_scratch(
        _with_texts(pairs, paired_segments).mapInArrow(
            verify_batches, _VERIFICATION_SCHEMA
        ),
        "verdicts",
    )
    members = checkpoint_to_scratch(
        _unresolved_bucket_members(pairs, pair_results), "open-runs"
    )
    verified_spans = pair_results.where("stop IS NOT NULL").drop("digest", "source_run")
    spans = checkpoint_to_scratch(
        verified_spans.unionByName(
            _duplicate_candidate_spans(pair_results, config.min_words)
        ),
        "spans",
    )
    delete_scratch_tables(pairs, pair_results)
    remaining_spans = _remaining_spans(members, paired_segments, spans, config)
    delete_scratch_tables(members, paired_segments)
    return spans.unionByName(remaining_spans)


def _remove_spans(text: bytes, spans: list[dict], min_words: int) -> dict:
    """Merge sorted word spans; remove those of `min_words` or more, with trailing whitespace."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    merged = [span for span in merged if span["stop"] - span["start"] >= min_words]
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    byte_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    starts = [0, *(byte_offsets[span["stop"]] for span in merged)]
    stops = [*(byte_offsets[span["start"]] for span in merged), len(text)]
    return {
        "text": b"".join(text[start:stop] for start, stop in zip(starts, stops)),
        "removed_words": sum(span["stop"] - span["start"] for span in merged),
        "spans": merged,
    }


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each distinct document's `doc_id`, deduplicated `text`, `removed_words` and `spans`.

    The first occurrence of a passage is kept, ordered by `doc_id` and then position. Each removed
    span is a word range [`start`, `stop`) of at least `min_words`, with the `source_id` of a
    document where its beginning occurs earlier. Matching ignores whitespace and ASCII case.
    A near duplicate extends from the first to the last shingle it shares with its source.
    Overlapping or adjacent duplicates are merged into one span, regardless of source.

    Text with no duplicates, or too short to have any, is unchanged. Null text is returned as empty.
    """
    result_type = pa.struct(arrow_schema(_REMOVAL_RESULT_SCHEMA))

    @F.arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        results = [
            (
                _remove_spans(text, doc_spans, config.min_words)
                if doc_spans
                else _NO_REMOVAL_RESULT
            )
            for text, doc_spans in rows
        ]
        return pa.array(results, result_type)

    texts = select_document_texts(docs)
    span_list = F.sort_array(F.collect_set(F.struct("start", "stop", "source_id")))
    spans = (
        _find_duplicate_spans(texts, config)
        .groupBy("doc_id")
        .agg(span_list.alias("found"))
    )
    has_spans = F.isnotnull("found")
    return (
        texts.join(spans, "doc_id", "left")
        .withColumn(
            "cut",
            remove_spans_udf(F.when(has_spans, F.col("text").cast("binary")), "found"),
        )
        .withColumn(
            "text", F.when(has_spans, F.col("cut.text")).otherwise(F.col("text"))
        )
        .select("doc_id", "text", "cut.removed_words", "cut.spans")
    )
