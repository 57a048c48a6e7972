"""Order-preserving packing of documents into training sequences by dynamic programming.

The tokens of consecutive documents form a stream, which is split into windows, one per sequence. A
window's cost is its padding, plus a penalty if it ends inside a document. The minimum-cost cuts are
found in one pass, using a monotonic queue of the candidate cuts within one sequence length.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.batches import arrow_schema, slice_batches, sorted_distinct
from wardflow.llm.corpus import null_to_empty, with_id_range
from wardflow.llm.encoding import CachingEncoder

ID_BYTES = 4
SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, copy: int, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

_TEXT_BYTES_PER_SLICE = 1 << 22
_TOKENS_PER_STREAM = 1 << 21
_FALLBACK_CUTS_PER_SEQUENCE = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, special token ids, and cut penalties measured in padding tokens."""

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    between_sentences: int = 32
    inside_sentence: int = 128

    def padded_length(self, n_tokens: int) -> int:
        """Return `n_tokens` if it is already a power of two, otherwise `capacity`."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the cut positions that minimise padding plus penalties, including both endpoints.

    `positions` must increase in steps of at most `capacity`. A window from `i` to `j` is padded by
    `capacity - positions[j] + positions[i]`, so the best `i` for any `j` is the one within
    `capacity` tokens that minimises `cost + position`.
    """
    candidates = deque([(positions[0], positions[0], 0)])
    predecessors = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while candidates[0][1] < position - capacity:
            candidates.popleft()
        best_score, _, best_index = candidates[0]
        predecessors.append(best_index)
        cost_plus_position = best_score + capacity + penalties[index]
        while candidates and candidates[-1][0] >= cost_plus_position:
            candidates.pop()
        candidates.append((cost_plus_position, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


class _SentenceBoundaryDetector:
    """Finds sentence boundaries in token ids.

    A sentence ends at a line break, a CJK terminator, or terminal punctuation followed by a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokens = [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._breaks, self._stops, self._spaced = (
            np.array([bool(match) for match in map(re.compile(pattern).search, tokens)])
            for pattern in (r"[\n。！？]\Z", r"[.!?][\"')\]]*\Z", r"\A ")
        )

    def places(self, ids: np.ndarray) -> np.ndarray:
        prev_ids, next_ids = ids[:-1], ids[1:]
        return (
            np.flatnonzero(
                self._breaks[prev_ids] | self._stops[prev_ids] & self._spaced[next_ids]
            )
            + 1
        )


def _choose_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> np.ndarray:
    """Return a stream's minimum-cost cuts, with evenly spaced fallback cuts for long sentences."""
    spacing = max(config.capacity // _FALLBACK_CUTS_PER_SEQUENCE, 1)
    boundaries = sorted_distinct(doc_offsets, sentence_ends)
    grid = np.arange(0, doc_offsets[-1], spacing)
    sentence_lengths = np.diff(boundaries)[
        np.searchsorted(boundaries, grid, "right") - 1
    ]
    positions = sorted_distinct(boundaries, grid[sentence_lengths > spacing])
    penalties = np.full(len(positions), config.inside_sentence)
    penalties[np.searchsorted(positions, sentence_ends)] = config.between_sentences
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.capacity)
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with token `ids` and yield the documents in batches of a few million tokens."""
    buffered, n_tokens = [], 0
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_SLICE):
        ids, doc_offsets = encoder.encode(batch["text"])
        terminated_ids = pa.LargeListArray.from_arrays(
            doc_offsets + np.arange(len(doc_offsets)),
            np.insert(ids, doc_offsets[1:], end_id),
        )
        stream_idx = (
            n_tokens + terminated_ids.offsets.to_numpy()
        ) // _TOKENS_PER_STREAM
        n_tokens += len(terminated_ids.values)
        tokenized = batch.drop_columns("text").append_column("ids", terminated_ids)
        start = 0
        for stop in np.flatnonzero(np.diff(stream_idx)) + 1:
            yield pa.concat_batches([*buffered, tokenized[start:stop]])
            buffered, start = [], stop
        if start < tokenized.num_rows:
            buffered.append(tokenized[start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _build_window_pieces(
    docs: pa.RecordBatch, doc_offsets: np.ndarray, cuts: np.ndarray
) -> pa.Array:
    """Return the list of document pieces in each window between consecutive cuts."""
    piece_offsets = sorted_distinct(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    columns = {
        "doc_id": docs["doc_id"].take(doc_idx),
        "copy": docs["copy"].take(doc_idx),
        "start": starts - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "offset": starts - cuts[np.searchsorted(cuts, starts, "right") - 1],
    }
    pieces = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays(np.searchsorted(piece_offsets, cuts), pieces)


def _padded_windows(
    ids: np.ndarray, cuts: np.ndarray, config: PackingConfig
) -> list[bytes]:
    pad_bytes = config.pad_id.to_bytes(ID_BYTES, "little")
    return [
        ids[start:stop].astype("<u4").tobytes()
        + pad_bytes * (config.padded_length(stop - start) - (stop - start))
        for start, stop in pairwise(cuts.tolist())
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    config: PackingConfig = PackingConfig(),
    documents_per_task: int = 8192,
) -> DataFrame:
    """Tokenize every row, append `end_id`, and pack all tokens into sequences.

    Returns one row per sequence: `sequence_id`, `n_tokens` before padding, the padded `token_ids`
    as little-endian 32-bit integers, and its `pieces`. A piece spans `length` of a document's
    `doc_tokens` tokens, beginning at `start` in the document and at `offset` in the sequence.

    Sequences are ordered by `doc_id`, nulls last; their ids are increasing but not consecutive. Each
    task packs one id range, optimally within each batch of a few million tokens. The output is
    deterministic.

    Rows with duplicate ids are all packed and numbered by `copy`. Within a range, all first copies
    precede the second copies, to avoid placing duplicates next to each other. Null or empty text
    produces only `end_id`.
    """
    encoder = CachingEncoder(tokenizer)
    boundary_detector = _SentenceBoundaryDetector(tokenizer)
    schema = arrow_schema(SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for stream in _tokenize_batches(batches, encoder, config.end_id):
            ids = stream["ids"].values.to_numpy()
            doc_offsets = stream["ids"].offsets.to_numpy()
            cuts = _choose_cuts(doc_offsets, boundary_detector.places(ids), config)
            sequence_numbers = n_sequences + np.arange(len(cuts) - 1)
            n_sequences += len(sequence_numbers)
            columns = [
                stream["id_range"][0].as_py() << 32 | sequence_numbers,
                np.diff(cuts),
                _padded_windows(ids, cuts, config),
                _build_window_pieces(stream, doc_offsets, cuts),
            ]
            yield pa.record_batch(columns, schema)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    texts_with_range, n_ranges = with_id_range(texts, documents_per_task)
    doc_window = Window.partitionBy("id_range", "doc_id").orderBy("text")
    return (
        texts_with_range.repartitionById(n_ranges, "id_range")
        .withColumn("copy", F.row_number().over(doc_window) - 1)
        .sortWithinPartitions("copy", F.asc_nulls_last("doc_id"))
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and own `token_ids`."""
    ids = F.substring(
        "token_ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces.withColumn("token_ids", ids)
