"""MinHash signatures for all passages of a text, using compact windows (Peng, Wang and Deng, 2023).

A text's tokens are its word shingles. For a given hash function, the Cartesian tree of the tokens
has the minimum hash at its root, with the tokens on either side forming its left and right
subtrees. A compact window is a node together with the span of its subtree: every passage within
the span that contains the node has that node as its min-hash. Only windows at least as wide as a
passage are needed, and a text has about two of those per passage length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardflow.llm.batches import mix64, rolling_hashes

# Hash ties are broken by permuted position, which keeps the tree shallow for repetitive text.
MAX_TOKENS = 1 << 16
_PERMUTATION_MULTIPLIER = 40503
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, MAX_TOKENS)


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split binary texts into ASCII-lowercased words; return a flat array and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string(), safe=False))
    )
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten().cast(pa.binary()), word_lists.offsets.to_numpy().astype(
        np.int64
    )


def shingle_tokens(
    words: pa.BinaryArray | Sequence[bytes], shingle_size: int
) -> np.ndarray:
    """Return a 64-bit hash of each word shingle. Each distinct word is hashed only once."""
    encoded_words = pa.array(words, pa.binary()).dictionary_encode()
    distinct_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return rolling_hashes(hashes.take(encoded_words.indices.to_numpy()), shingle_size)


class CompactWindows(NamedTuple):
    """Compact windows in text order. Token range `[left, right)` has its min-hash at `centre`."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray
    min_hash: np.ndarray


class SignatureRuns(NamedTuple):
    """Runs of `count` consecutive passages that share a `signature`, starting at token `first`.

    `centre` is the position of the token that produces the signature's first min-hash.
    """

    first: np.ndarray
    count: np.ndarray
    centre: np.ndarray
    signature: np.ndarray


class TokenizedTexts:
    """The concatenated tokens of one or more texts, each with `width` to `MAX_TOKENS` tokens."""

    def __init__(self, tokens: Sequence[np.ndarray], width: int):
        lengths = np.array([*map(len, tokens)])
        self.width = width
        self.stops = np.cumsum(lengths)
        self.starts = self.stops - lengths
        # Append a sentinel token so that the last span's exclusive end is a valid index.
        self._tokens = np.concatenate([*tokens, np.zeros(1, np.uint64)])
        positions = np.arange(self.stops[-1]) - np.repeat(self.starts, lengths)
        self._tie_breaks = np.append(
            positions * _PERMUTATION_MULTIPLIER & MAX_TOKENS - 1, 0
        ).astype(np.uint64)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.stops, positions, "right")

    def ranks(self, seed: int) -> np.ndarray:
        """Return each token's hash for the given seed, with its tie-breaker in the low bits."""
        multiplier = np.uint64(xxh3_64_intdigest(str(seed).encode()) | 1)
        return self._tokens * multiplier & ~np.uint64(MAX_TOKENS - 1) | self._tie_breaks

    def windows(self, seed: int) -> CompactWindows:
        """Find the windows of at least `width` tokens, breadth-first across all trees at once."""
        ranks, levels = self.ranks(seed), []
        spans = np.column_stack([self.starts, self.stops])
        text_starts = self.starts
        while len(spans):
            min_ranks = np.minimum.reduceat(ranks, spans.ravel())[::2]
            centre = text_starts + (
                min_ranks * _INVERSE_MULTIPLIER & MAX_TOKENS - 1
            ).view(np.int64)
            levels.append((spans, centre, min_ranks))
            children = spans.repeat(2, axis=0)
            children[::2, 1], children[1::2, 0] = centre, centre + 1
            (wide_indices,) = (children[:, 1] - children[:, 0] >= self.width).nonzero()
            spans = children.take(wide_indices, axis=0)
            text_starts = text_starts[wide_indices >> 1]
        spans, centre, min_ranks = map(np.concatenate, zip(*levels))
        order = centre.argsort(kind="stable")
        return CompactWindows(
            spans[order, 0],
            centre[order],
            spans[order, 1],
            min_ranks[order] // MAX_TOKENS,
        )

    def runs(self, seeds: Sequence[int]) -> SignatureRuns:
        """Compute signature runs by intersecting the windows of one hash function per seed.

        Each hash function's windows partition a text's passages into intervals. Within an
        intersection of these intervals, all min-hashes are constant and combine into the signature.
        """
        windows = [self.windows(seed) for seed in seeds]
        interval_starts = [
            np.maximum(w.left, w.centre - self.width + 1) for w in windows
        ]
        is_run_start = np.zeros(self.stops[-1], bool)
        is_run_start[np.concatenate(interval_starts)] = True
        run_starts = np.flatnonzero(is_run_start)
        window_indices = [
            np.searchsorted(starts, run_starts, "right") - 1
            for starts in interval_starts
        ]
        signature = np.zeros(len(run_starts), np.uint64)
        run_ends = self.stops[-1]
        for w, index in zip(windows, window_indices):
            signature = mix64(signature + w.min_hash[index])
            run_ends = np.minimum(
                run_ends, np.minimum(w.centre, w.right - self.width)[index]
            )
        centre = windows[0].centre[window_indices[0]]
        return SignatureRuns(
            run_starts, run_ends - run_starts + 1, centre, signature.view(np.int64)
        )
