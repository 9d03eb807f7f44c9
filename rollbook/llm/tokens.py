"""Tokenise Arrow batches of text into bytes, characters and words. Null text is treated as empty throughout."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. This bounds memory use and keeps the working arrays in the CPU cache.
SLICE_BYTES = 128 * 1024

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split at row boundaries so that each slice has at most ``target_bytes`` bytes, excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_starts(starts // target_bytes)).tolist() or [0]
    return [slice(start, end) for start, end in pairwise([*boundaries, len(texts)])]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to row-aligned slices of a text column and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[row_slice] for column in columns))
                for row_slice in slice_by_bytes(columns[0])
            ]
        )

    # The kernels are deterministic. The flag only stops Spark from evaluating one twice, in a filter and a projection.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Convert string or binary values to a ragged array of bytes."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(rows: Ragged) -> pa.Array:
    """Pack each row into a single Arrow binary value."""
    offsets = pa.array(rows.offsets * rows.values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets.buffers()[1], pa.py_buffer(rows.values)],
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(texts: list[str]) -> Ragged:
    """Return the Unicode code points of each text."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged(
        values, lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    )


def in_range(values: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return values - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        texts.values + in_range(texts.values, "A", "Z") * np.uint8(32), texts.offsets
    )


def is_whitespace(values: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (values == 32) | in_range(values, "\t", "\r")


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_marked_spans(texts: Ragged, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes within each text where ``mask`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def find_word_spans(texts: Ragged) -> Spans:
    """Return the spans that match ``WORD_PATTERN``."""
    return find_marked_spans(texts, ~is_whitespace(texts.values))


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(values),
        "<u8",
        np.concatenate([values, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(texts: Ragged, spans: Spans) -> Ragged:
    """Compute a 64-bit hash over all the bytes of each span."""
    blocks = sliding_uint64(texts.values)
    lengths = spans.ends - spans.starts
    hashes = (
        mix64(blocks[spans.starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_tail_blocks)
    byte_offsets = concat_ranges(1, num_tail_blocks) * 8
    tail_blocks = blocks[
        spans.starts[span_idx] + byte_offsets
    ] & _BYTE_PREFIX_MASKS.take(lengths[span_idx] - byte_offsets, mode="clip")
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64)),
        lengths_to_offsets(num_tail_blocks)[:-1],
    )
    return Ragged(mix64(hashes), spans.offsets)
