"""Ragged arrays: variable-length sequences in one flat NumPy array, for vectorised processing of text batches."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position where any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in runs longer than one, given the output of ``run_starts``."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where ``mask`` is true."""
        return Ragged(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def sets(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = run_starts(values)
        is_run_start[self.offsets[self.offsets < len(values)]] = True
        return Ragged(values, self.offsets).where(is_run_start)

    def ngrams(self, n: int, keep_short: bool = False) -> "Ragged":
        """Return a 64-bit hash of every n-gram in each row.

        With ``keep_short``, a row shorter than ``n`` produces one hash of all its values. Empty rows produce no hashes.
        """
        size, lengths = len(self.values), self.lengths
        padded = np.zeros(size + n, np.uint64)
        padded[:size] = self.values
        hashes = padded[:size].copy()
        for shift in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + size]
        counts = np.maximum(lengths - n + 1, 0)
        if keep_short:
            short_rows = np.flatnonzero((lengths > 0) & (lengths < n))
            row_hashes = lengths[short_rows].astype(np.uint64)
            for shift in range(n):
                row_hashes = row_hashes * GOLDEN_GAMMA + padded[
                    self.offsets[short_rows] + shift
                ] * (shift < lengths[short_rows])
            hashes[self.offsets[short_rows]] = row_hashes
            counts[short_rows] = 1
        in_bounds = np.repeat(
            np.tile([True, False], len(counts)),
            np.column_stack([counts, lengths - counts]).ravel(),
        )
        return Ragged(mix64(hashes[in_bounds]), lengths_to_offsets(counts))
