"""An index for approximate substring matching in long texts under a small edit distance.

The random walk of Chakraborty, Goldenberg and Koucký (2016) emits a character at each step and uses a random hash of
the step and the character to decide whether to advance. Walks over two similar strings resynchronise after an edit, so
a small edit distance becomes a small Hamming distance, which bit-sampling locality-sensitive hashing (LSH) can detect.

Distortion grows quadratically with the number of edits, so an item-sized window is not embedded in a single walk. A new
walk starts every few characters of a text and at every character of an item. When two collide, the text window aligned
with the item becomes a candidate. An exact match is always a candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from rollbook.llm.tokens import code_points

_TABLES_PER_WALK = 2
_MAX_WALKS = 64
_TRIALS, _TRIAL_CHARS = 1000, 2_000_000


class EmbeddingConfig(NamedTuple):
    """The steps per walk, the stride between walks in a text, and the number of coordinates sampled per LSH table.

    ``shortest_item`` is at least ``steps + stride - 1``, so any occurrence of an item in a text contains a full walk.
    """

    shortest_item: int
    steps: int
    stride: int
    samples: int


# Each item uses the first config whose minimum length it meets.
EMBEDDING_CONFIGS = (
    EmbeddingConfig(72, 48, 8, 20),
    EmbeddingConfig(36, 28, 4, 20),
    EmbeddingConfig(17, 16, 2, 16),
)


class _LshTable(NamedTuple):
    coordinates: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    occupied: np.ndarray


class _Walk(NamedTuple):
    coins: np.ndarray
    tables: list[_LshTable]


class WindowIndex:
    """A bit-sampling LSH index over the CGK embeddings of a set of items.

    Independent walks are added until the recall measured on up to a thousand trials is two standard errors above
    ``recall``. Each trial is an item with as many random edits as ``edit_rate`` allows, which is the worst case.
    """

    def __init__(
        self,
        items: list[str],
        config: EmbeddingConfig,
        edit_rate: float,
        recall: float,
        seed: int = 0,
    ):
        self.geometry = config
        self.walks: list[_Walk] = []
        encoded_items = _encode_single_byte(items)
        self._item_offsets = encoded_items.offsets
        rng = np.random.default_rng(seed)
        source_ids = rng.integers(len(items), size=_TRIALS)
        source_ids = source_ids[
            lengths_to_offsets(encoded_items.lengths[source_ids])[:-1] < _TRIAL_CHARS
        ]
        trials = _generate_edited_copies(encoded_items, source_ids, edit_rate, rng)
        found = np.zeros(len(source_ids), bool)
        while (
            not self.walks
            or found.mean() - 2 * found.std() / np.sqrt(len(found)) < recall
        ):
            if len(self.walks) == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks reach a recall of only {found.mean():.2f} at this edit rate"
                )
            self.walks.append(self._new_walk(encoded_items, rng))
            for trial_ids, item_ids, _ in self._collisions(trials, self.walks[-1:]):
                found[trial_ids[source_ids[trial_ids] == item_ids]] = True
        self.recall = float(found.mean())

    def windows(self, texts: list[str]) -> list[list[int]]:
        """Return the sorted candidate windows, each as [text index, item index, start offset in the text]."""
        collisions = np.concatenate(
            list(self._collisions(_encode_single_byte(texts), self.walks)), axis=1
        )
        collisions = collisions[:, np.lexsort(collisions[::-1])]
        return collisions.T[run_starts(*collisions)].tolist()

    def _new_walk(self, items: Ragged, rng: np.random.Generator) -> _Walk:
        hash_params = rng.integers(
            256, size=(self.geometry.steps, 2), dtype=np.uint8
        ) | np.array([1, 0], np.uint8)
        embeddings, last_read = embed(
            items.values, np.arange(len(items.values)), hash_params
        )
        valid_starts = np.flatnonzero(
            last_read < np.repeat(items.offsets[1:], items.lengths)
        )
        tables = []
        for _ in range(_TABLES_PER_WALK):
            coordinates = rng.choice(
                self.geometry.steps, self.geometry.samples, replace=False
            )
            keys = _compute_lsh_keys(embeddings, coordinates)[valid_starts]
            occupied = np.zeros(16 << len(keys).bit_length(), bool)
            occupied[_bucket_indices(keys, occupied)] = True
            # A periodic item repeats a key at many positions. Keep the first and last, whose windows cover the rest.
            order = keys.argsort(kind="stable")
            is_run_start = run_starts(keys[order], items.owners[valid_starts[order]])
            order = order[is_run_start | np.roll(is_run_start, -1)]
            tables.append(
                _LshTable(
                    coordinates,
                    keys[order],
                    valid_starts[order].astype(np.int32),
                    occupied,
                )
            )
        return _Walk(hash_params, tables)

    def _collisions(self, texts: Ragged, walks: list[_Walk]) -> Iterator[np.ndarray]:
        stride = self.geometry.stride
        counts = -(-texts.lengths // stride)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        local_starts = concat_ranges(0, counts) * stride
        starts = texts.offsets[text_ids] + local_starts
        for hash_params, tables in walks:
            embeddings, last_read = embed(texts.values, starts, hash_params)
            for table in tables:
                keys = _compute_lsh_keys(embeddings, table.coordinates)
                probes = np.flatnonzero(
                    table.occupied[_bucket_indices(keys, table.occupied)]
                )
                probes = probes[last_read[probes] < texts.offsets[text_ids[probes] + 1]]
                match_starts = table.keys.searchsorted(keys[probes])
                match_counts = (
                    table.keys.searchsorted(keys[probes], "right") - match_starts
                )
                probes = np.repeat(probes, match_counts)
                positions = table.places[concat_ranges(match_starts, match_counts)]
                item_ids = self._item_offsets.searchsorted(positions, "right") - 1
                yield np.array(
                    [
                        text_ids[probes],
                        item_ids,
                        local_starts[probes]
                        - (positions - self._item_offsets[item_ids]),
                    ]
                )


def embed(
    characters: np.ndarray, starts: np.ndarray, hash_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute CGK embeddings for all starts. Returns a row of characters per step and each walk's last read position."""
    embeddings = np.empty((len(hash_params), len(starts)), np.uint8)
    positions, advance = starts.copy(), 0
    for row, (multiplier, offset) in zip(embeddings, hash_params):
        positions += advance
        characters.take(positions, out=row, mode="clip")
        advance = row * multiplier + offset >= 128
    return embeddings, positions


def may_be_within_distance(item: str, text: str, max_edits: int) -> bool:
    """Prefilter a candidate, returning False only if ``substring_edit_distance`` exceeds ``max_edits``.

    The item is split greedily into the shortest segments absent from the text, each of which requires its own edit.
    This is much faster than computing the distance when the item and the text share only a phrase.
    """
    segment = ""
    for character in item:
        segment += character
        if segment not in text:
            if not max_edits:
                return False
            segment, max_edits = "", max_edits - 1
    return True


def substring_edit_distance(item: str, text: str) -> int:
    """Return the minimum edit distance from the item to any substring of the text (Myers' bit-vector algorithm)."""
    match_masks: dict[str, int] = {}
    for position, character in enumerate(item):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for character in text:
        match_mask = match_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def _encode_single_byte(texts: list[str]) -> Ragged:
    """Hash each character to one byte. Collisions only produce extra candidates to verify."""
    characters = code_points(texts)
    return Ragged(
        (characters.values ^ characters.values >> 8).astype(np.uint8),
        characters.offsets,
    )


def _compute_lsh_keys(embeddings: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    keys = np.zeros(embeddings.shape[1], np.uint64)
    for coordinate_group in coordinates.reshape(-1, 4):
        packed = embeddings[coordinate_group[0]].astype(np.uint32)
        for coordinate in coordinate_group[1:]:
            packed <<= 8
            packed |= embeddings[coordinate]
        keys += packed
        keys *= GOLDEN_GAMMA
    return keys


def _bucket_indices(keys: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(occupied).bit_length())).view(np.int64)


def _generate_edited_copies(
    items: Ragged, source_ids: np.ndarray, edit_rate: float, rng: np.random.Generator
) -> Ragged:
    """Generate a randomly edited copy of each selected item, left-padded by a small random number of characters."""
    texts = []
    for source_id in source_ids:
        item = items.values[items.offsets[source_id] : items.offsets[source_id + 1]]
        edit_positions = rng.choice(
            len(item), int(edit_rate * len(item)), replace=False
        )
        # An edit yields 0 (deletion), 1 (substitution) or 2 (insertion) characters, the last of which is new.
        widths = np.ones(len(item), np.int64)
        widths[edit_positions] = rng.integers(3, size=len(edit_positions))
        edited = item.repeat(widths)
        new_positions = widths.cumsum()[edit_positions[widths[edit_positions] > 0]] - 1
        edited[new_positions] = rng.choice(item, len(new_positions))
        texts.append(np.concatenate([np.zeros(rng.integers(8), np.uint8), edited]))
    return Ragged(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
