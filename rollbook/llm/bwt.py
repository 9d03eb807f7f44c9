"""Build Burrows-Wheeler transforms (BWT) of string collections and merge them without re-sorting their suffixes.

Every string ends in a unique terminator, which sorts before all bytes and after the terminators of earlier strings. The
merge uses the interleave refinement of Holt and McMillan (2014). As in the Gap algorithm of Egidi and Manzini (2017),
it also computes the longest common prefix (LCP) array and skips rows whose position is final.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rollbook.llm.ragged import (
    Ragged,
    duplicate_run_mask,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# Pruning resolved rows costs an extra pass, so only prune when the unresolved fraction falls below this threshold.
_SKIP_THRESHOLD = 0.85


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each suffix in sorted order, and the rows that have none because they are whole strings."""

    preceding: np.ndarray
    whole_rows: np.ndarray


class MergedSuffixArray(NamedTuple):
    """The combined suffix array and LCP array of several shards.

    ``suffixes`` holds positions in the concatenation of all strings and their terminators, in shard order. ``common``
    holds the LCP length of each suffix and its predecessor.
    """

    suffixes: np.ndarray
    common: np.ndarray


def transform(strings: Ragged) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its suffixes by generalised prefix doubling."""
    num_strings = len(strings.lengths)
    terminator_positions = strings.offsets[1:] + np.arange(num_strings)
    text = np.insert(strings.values, strings.offsets[1:], 0)
    rank = text.astype(np.int64) + num_strings
    rank[terminator_positions] = np.arange(num_strings)
    prefix_length, num_ranks = 1, num_strings + 256
    while True:
        rank_bits = num_ranks.bit_length()
        keys = rank.copy()
        for offset in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= rank[offset:]
        order = keys.argsort()
        is_run_start = run_starts(keys[order])
        num_ranks = int(np.count_nonzero(is_run_start))
        if num_ranks == len(text):
            break
        rank[order] = is_run_start.cumsum() - 1
        prefix_length *= 63 // rank_bits
    is_terminator = np.zeros(len(text), bool)
    is_terminator[terminator_positions] = True
    return BurrowsWheelerTransform(
        text[order - 1], np.flatnonzero(is_terminator[order - 1])
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixArray:
    """Merge the shards' rows, ordered by their first ``depth`` bytes. LCP lengths are capped at ``depth``."""
    preceding = np.concatenate([shard.preceding for shard in shards])
    shard_offsets = lengths_to_offsets([len(shard.preceding) for shard in shards])[:-1]
    lf_mapping, first_bytes = map(
        np.concatenate, zip(*map(_compute_lf_mapping, shards, shard_offsets))
    )
    terminator_rows = concat_ranges(
        shard_offsets, np.array([len(shard.whole_rows) for shard in shards])
    )

    # Give whole-string rows a sentinel larger than every byte, so they sort last and can be sliced off.
    sentinel = int(preceding.max()) + 1
    preceding = preceding.astype(np.min_scalar_type(sentinel))
    preceding[lf_mapping < 0] = sentinel

    # The interleave is initially sorted by first byte. A block is a run of rows that share the prefix sorted so far.
    interleave = np.argsort(first_bytes, kind="stable")
    lcp = np.full(len(interleave), depth, np.min_scalar_type(depth))
    lcp[run_starts(first_bytes[interleave])] = 0
    lcp[: len(terminator_rows)] = 0
    read_indices = np.arange(len(interleave))
    write_indices = np.arange(len(terminator_rows), len(interleave))
    for prefix_length in range(1, depth):
        # A stable counting sort on each row's preceding byte extends the sorted prefix by one byte.
        is_block_start = lcp.take(read_indices) < prefix_length
        rows = interleave.take(read_indices)
        order = preceding.take(rows).argsort(kind="stable")[: len(write_indices)]
        interleave[write_indices] = lf_mapping.take(rows.take(order))
        boundaries = write_indices.compress(
            run_starts(is_block_start.cumsum(dtype=np.int32).take(order))
        )
        lcp[boundaries] = np.minimum(lcp.take(boundaries), prefix_length)
        # A row in a singleton block is resolved: it would write to the same index in every later iteration.
        unresolved = duplicate_run_mask(is_block_start)
        if np.count_nonzero(unresolved) < _SKIP_THRESHOLD * len(read_indices):
            read_indices = read_indices.compress(unresolved)
            write_indices = write_indices.compress(unresolved.take(order))
    return MergedSuffixArray(
        _recover_suffix_positions(lf_mapping, terminator_rows)[interleave], lcp
    )


def _compute_lf_mapping(
    shard: BurrowsWheelerTransform, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's LF mapping (the row of the suffix one byte longer) and first byte, or -1 where undefined."""
    num_rows = len(shard.preceding)
    num_strings = len(shard.whole_rows)
    proper_suffix_rows = np.delete(np.arange(num_rows), shard.whole_rows)
    proper_suffix_rows = proper_suffix_rows[
        np.argsort(shard.preceding[proper_suffix_rows], kind="stable")
    ]
    lf_mapping = np.full(num_rows, -1, np.int32)
    lf_mapping[proper_suffix_rows] = np.arange(base + num_strings, base + num_rows)
    return lf_mapping, np.concatenate(
        [np.full(num_strings, -1, np.int16), shard.preceding[proper_suffix_rows]]
    )


def _recover_suffix_positions(
    lf_mapping: np.ndarray, terminator_rows: np.ndarray
) -> np.ndarray:
    """Recover each row's suffix position by traversing all strings backwards from their terminators."""
    visited = []
    lengths = np.zeros(len(terminator_rows), np.int64)
    rows = terminator_rows
    string_ids = np.arange(len(terminator_rows))
    while len(rows):
        visited.append((rows, string_ids))
        rows = lf_mapping[rows]
        if (finished := rows < 0).any():
            lengths[string_ids[finished]] = len(visited)
            rows = rows[~finished]
            string_ids = string_ids[~finished]
    terminator_positions = lengths.cumsum() - 1
    positions = np.empty(len(lf_mapping), np.int32)
    for suffix_length, (rows, string_ids) in enumerate(visited):
        positions[rows] = terminator_positions[string_ids] - suffix_length
    return positions
