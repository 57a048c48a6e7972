"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash of the last 32 bytes determines chunk boundaries, so an edit or a shift affects
only nearby chunks. A text's fingerprint is the set of its chunk digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardflow.llm.corpus import null_to_empty

_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 32 for byte in range(256)], np.uint32
)
# Each chunk is packed into a long: a 47-bit digest in the high bits, the length in the low 16.
_LENGTH_MASK = (1 << 16) - 1
_DIGEST_MASK = (1 << 63) - 1 - _LENGTH_MASK


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings, in UTF-8 bytes.

    The base boundary probability of `1 / normal` is divided by `strictness` until a chunk reaches
    `normal` bytes and multiplied by it afterwards, which biases chunk sizes towards `normal`.
    """

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    strictness: int = 4

    def __post_init__(self):
        if not 0 < self.smallest <= self.normal <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                f"Sizes must rise from smallest to largest, up to {_LENGTH_MASK}"
            )

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """Yield consecutive chunks of `text`. Only the last can be shorter than `smallest`."""
        # Five doubling steps compute `h = (h << 1) + gear[byte]` at every position.
        hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
        for shift in (1, 2, 4, 8, 16):
            hashes[shift:] += hashes[:-shift] << shift
        threshold = (1 << 32) // self.normal
        strict_boundaries = (hashes < threshold // self.strictness).tobytes()
        relaxed_boundaries = (hashes < threshold * self.strictness).tobytes()
        start = 0
        while start < len(text):
            stop = (
                strict_boundaries.find(
                    1, start + self.smallest - 1, start + self.normal - 1
                )
                + 1
                or relaxed_boundaries.find(
                    1, start + self.normal - 1, start + self.largest
                )
                + 1
                or start + self.largest
            )
            yield text[start:stop]
            start = stop


def chunk_fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the distinct chunk digests as a sorted array of longs; empty for null or empty text."""

    def hash_chunks(text: bytes) -> list[int]:
        chunks = config.chunks(text)
        return sorted(
            {xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk) for chunk in chunks}
        )

    @F.arrow_udf("array<bigint>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_chunks(text.as_py()) for text in texts), pa.list_(pa.int64())
        )

    return fingerprints(null_to_empty(text).cast("binary"))


def _total_length(chunks: Column | str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        chunks, zero, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the length-weighted fraction of chunks in `fingerprint` that also appear in `other`.

    An empty fingerprint scores 1 if `other` is also empty, and 0 otherwise.
    """
    shared_length = _total_length(F.array_intersect(fingerprint, other))
    empty_score = (F.size(other) == 0).cast("double")
    return F.coalesce(
        F.try_divide(shared_length, _total_length(fingerprint)), empty_score
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    hex_chunks = F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))
