"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

A fingerprint is split into a quotient, which identifies its canonical slot, and a remainder, which
is stored. Remainders with the same quotient form a sorted run that starts at or after the canonical
slot, and two bitmaps map runs to quotients. Fingerprints are stored losslessly, so filters of
different sizes can be merged exactly.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

FILTER_SCHEMA = (
    "key_bits int, quotient_bits int, n_slots int, "
    "occupied binary, run_ends binary, remainders binary, counts binary"
)


def _pack(values: np.ndarray) -> bytes:
    """Pack non-negative integers using the smallest byte width that fits the largest value."""
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, n_values: int) -> np.ndarray:
    width = len(data) // n_values
    padded = np.zeros((n_values, 8), np.uint8)
    padded[:, :width] = np.frombuffer(data, np.uint8).reshape(n_values, width)
    return padded.view("<i8").ravel()


def _scatter(values: np.ndarray | int, positions: np.ndarray, size: int) -> np.ndarray:
    table = np.zeros(size, np.int64)
    table[positions] = values
    return table


def _set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


class CountingQuotientFilter(NamedTuple):
    """A non-empty multiset of integers below `2 ** key_bits`, as a row of `FILTER_SCHEMA`."""

    key_bits: int
    quotient_bits: int
    n_slots: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def from_sorted(cls, keys: np.ndarray, counts: np.ndarray, key_bits: int) -> Self:
        """Build a filter from distinct keys in ascending order and their counts."""
        quotient_bits = min(len(keys).bit_length(), key_bits)
        quotients, remainders = np.divmod(keys, 1 << (key_bits - quotient_bits))
        rank = np.arange(len(keys))
        slots = np.maximum.accumulate(quotients - rank) + rank
        n_slots = int(slots[-1]) + 1
        is_run_end = np.diff(quotients, append=-1) != 0
        return cls(
            key_bits,
            quotient_bits,
            n_slots,
            occupied=np.packbits(_scatter(1, quotients, n_slots)).tobytes(),
            run_ends=np.packbits(_scatter(1, slots[is_run_end], n_slots)).tobytes(),
            remainders=_pack(_scatter(remainders, slots, n_slots)),
            counts=_pack(_scatter(counts, slots, n_slots)),
        )

    @classmethod
    def merged(cls, filters: Sequence[Self]) -> Self:
        """Merge filters over the same key space, summing their counts without rehashing."""
        keys, counts = map(np.concatenate, zip(*(cqf.items() for cqf in filters)))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        totals = np.add.reduceat(counts[order], starts)
        return cls.from_sorted(keys[order[starts]], totals, filters[0].key_bits)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order and their counts."""
        counts = _unpack(self.counts, self.n_slots)
        slots = np.flatnonzero(counts)
        # The n-th run belongs to the n-th occupied quotient.
        quotients = _set_bits(self.occupied)[
            np.searchsorted(_set_bits(self.run_ends), slots)
        ]
        remainders = _unpack(self.remainders, self.n_slots)[slots]
        return (
            quotients << (self.key_bits - self.quotient_bits) | remainders,
            counts[slots],
        )
