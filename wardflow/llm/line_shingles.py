"""MinHash bands, exact similarity and parity sketches over the character shingles of lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardflow.llm.batches import mix64, offsets, rolling_hashes, sorted_distinct

BUCKET_BITS = 60
SKETCH_WORDS = 16
_LINES_PER_BATCH = 1024
_EMPTY_SENTINEL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class LineMatcher:
    """Matches lines whose shingle sets have a Jaccard similarity of at least `threshold`.

    At similarity s two lines share one of `bands` buckets with a probability of about
    `1 - (1 - s ** band_hashes) ** bands`: by default 0.99 at the threshold and 0.999 for s >= 0.85.
    A line shorter than `shingle_chars` is a single shingle.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    bands: int = 12
    band_hashes: int = 5

    def _hashes(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit rolling hashes over the concatenated lines, and the line offsets."""
        padded = [line.ljust(self.shingle_chars, "\n") for line in lines]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        return rolling_hashes(code_points, self.shingle_chars), offsets(
            map(len, padded)
        )

    def shingle_set(self, line: str) -> np.ndarray:
        """Return the sorted hashes of a line's distinct shingles."""
        return sorted_distinct(self._hashes([line])[0])

    def sketch(self, line: str) -> tuple[int, np.ndarray]:
        """Return a line's distinct shingle count and a bitmap in which each shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance between two bitmaps is at most the size
        of the shingle sets' symmetric difference.
        """
        bit_indices = (self.shingle_set(line) % (64 * SKETCH_WORDS)).view(np.int64)
        flip_counts = np.bincount(bit_indices, minlength=64 * SKETCH_WORDS)
        return len(bit_indices), np.packbits(flip_counts & 1).view(np.int64)

    @cached_property
    def _lenders(self) -> np.ndarray:
        """For each signature cell, a fixed random 1-based ranking of its densification donors."""
        n_cells = self.bands * self.band_hashes
        return (
            np.random.default_rng(0)
            .random((n_cells, n_cells))
            .argsort()
            .astype(np.uint16)
            + 1
        )

    @property
    def lending_orders(self) -> list[list[int]]:
        """For each signature cell, the cell itself followed by its donors in priority order."""
        donor_orders = self._lenders.argsort()[:, ::-1].tolist()
        return [
            list(dict.fromkeys([cell, *order]))
            for cell, order in enumerate(donor_orders)
        ]

    def signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Compute a row of `bands * band_hashes` MinHash values per line by one-permutation hashing.

        Each shingle is hashed once and assigned to one cell, which keeps its minimum hash. Empty
        cells are filled from non-empty donor cells (optimal densification; Shrivastava, 2017).
        """
        hashes, line_offsets = self._hashes(lines)
        cross_line_indices = line_offsets[1:-1, None] - np.arange(1, self.shingle_chars)
        hashes[cross_line_indices] = _EMPTY_SENTINEL
        n_cells = len(self._lenders)
        cells = np.repeat(np.arange(len(lines)) * n_cells, np.diff(line_offsets))[
            : len(hashes)
        ]
        cells += hashes.astype(np.uint16).astype(np.uint32) * n_cells >> 16
        minima = np.full((len(lines), n_cells), _EMPTY_SENTINEL)
        np.minimum.at(minima.ravel(), cells, hashes)

        is_filled = minima != _EMPTY_SENTINEL
        line_idx, cell_idx = np.nonzero(~is_filled)
        minima[line_idx, cell_idx] = minima[
            line_idx, (self._lenders[cell_idx] * is_filled[line_idx]).argmax(axis=1)
        ]
        return minima

    def buckets(self, lines: Sequence[str]) -> np.ndarray:
        """Return each line's LSH bucket keys: one hash below `2 ** BUCKET_BITS` per signature band."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(lines), 1))
        for start in range(0, len(lines), _LINES_PER_BATCH):
            batch = slice(start, start + _LINES_PER_BATCH)
            for minima in np.hsplit(self.signatures(lines[batch]), self.band_hashes):
                keys[batch] = mix64(keys[batch] + minima)
        return (keys >> 64 - BUCKET_BITS).view(np.int64)


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two non-empty sets, given as arrays of distinct values."""
    union_size = len(sorted_distinct(left, right))
    return (len(left) + len(right) - union_size) / union_size
