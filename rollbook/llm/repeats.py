"""Exact substring deduplication across documents using merged Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum match length. Identical windows have the same *anchor* (minimizer), the minimum
hash of their shorter substrings, so suffixes only need to be merged with those that share an anchor. This splits the
corpus-wide suffix array into any number of independent merges:

1. Split texts into *chunks* (the ``piece`` column), each a run of overlapping windows with the same anchor. Drop chunks
   whose anchor occurs in no other text, since they cannot match, and deduplicate the rest, keeping the earliest document.
2. Partition the chunks into groups by anchor, and each group into shards. One task builds the BWT of each shard.
3. Merge the BWTs of each group in one task. Rows that share a full window form an interval, and each window is assigned
   the earliest document in its interval.
4. Remove the window wherever its chunk occurs in a later document.

The result is exact. To avoid skew, chunks with a hot anchor are split into single windows and partitioned by content.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bwt import BurrowsWheelerTransform, merge, transform
from rollbook.llm.frames import digest, doc_id_sort_key, join_aggregate
from rollbook.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    isin_sorted,
    duplicate_run_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from rollbook.llm.shared_keys import clear_flag_bit, find_shared_keys
from rollbook.llm.steps import IntermediateStore, save_result
from rollbook.llm.tokens import (
    Spans,
    sliding_uint64,
    hash_spans,
    rebatch_by_bytes,
    make_text_udf,
    find_marked_spans,
    to_binary,
    to_utf8_bytes,
)

_WINDOWS_PER_CHUNK = 64
_SPANS_DDL = "array<struct<start: long, end: long>>"
_CHUNK_COLUMNS = ("route", "content", "owner", "length")


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing options. These do not affect the result."""

    pieces_per_group: int = 2048
    shards_per_group: int = 2
    texts_per_anchor: int = 50_000


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ranges as ``spans`` of ``start`` and exclusive
    ``end``, and the ``remaining`` bytes. ``remaining`` is binary because a span can end inside a multibyte character.

    Matching uses the UTF-8 bytes of the original input, and null text is treated as empty. Repeats within a single text
    are kept, and rows with the same id are not deduplicated against each other. Null ids sort last.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", doc_id_sort_key().alias("order"), text.alias("text"))
    df = df.withColumn("n_bytes", F.octet_length("text").cast("long"))
    joined = df.withColumn("digest", digest("text")).join(
        _find_duplicate_windows(df, window, config), "digest", "left"
    )
    full_span = F.array(F.struct(F.lit(0), "n_bytes")).cast(_SPANS_DDL)
    windows = F.when(F.col("owner") < F.col("order"), full_span).otherwise(
        F.col("windows")
    )
    result = make_text_udf(
        _remove_windows, f"struct<spans: {_SPANS_DDL}, remaining: binary>"
    )("text", windows)
    return joined.select("doc_id", "n_bytes", result.alias("cut")).select(
        "doc_id", "n_bytes", "cut.*"
    )


def _find_duplicate_windows(
    df: DataFrame, window: int, config: PartitionConfig
) -> DataFrame:
    """Return each distinct text's ``digest``, earliest document (``owner``) and that document's duplicate ``windows``."""
    with IntermediateStore(df.sparkSession, "repeats") as store:
        distinct_texts = (
            df.where(F.col("n_bytes") >= window)
            .groupBy("text", "n_bytes")
            .agg(F.min("order").alias("owner"))
        )
        texts = store.save(
            distinct_texts.withColumns(
                {"id": F.monotonically_increasing_id(), "digest": digest("text")}
            )
        )
        chunks = _build_candidate_chunks(texts, window, config, store)
        text_metadata = store.save(
            texts.select("id", "digest", "owner"), about=texts.count()
        )
        store.discard(texts)
        earliest_docs = store.save(_find_earliest_documents(chunks, window, config))

        duplicates = chunks.join(earliest_docs, ["route", "content"]).where(
            F.col("earliest") < F.col("owner")
        )
        span = F.struct(
            F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
        )
        windows = duplicates.groupBy("id").agg(
            F.collect_list(span).cast(_SPANS_DDL).alias("windows")
        )
        return save_result(
            text_metadata.join(windows, "id", "left").drop("id"), "repeated-windows"
        )


def _build_candidate_chunks(
    texts: DataFrame, window: int, config: PartitionConfig, store: IntermediateStore
) -> DataFrame:
    """Return the chunks that have a shared anchor, with their location, ``content`` hash and partition key (``route``)."""
    expected_keys = (
        2
        * (texts.agg(F.sum("n_bytes")).first()[0] or 0)
        // (window - _anchor_bytes(window) + 2)
    )
    shared_anchors = store.save(
        find_shared_keys(texts, partial(_distinct_anchors, window), expected_keys)
    )
    hot_anchors = (
        shared_anchors.groupBy("key")
        .count()
        .where(F.col("count") > config.texts_per_anchor)
    )
    # Flag hot anchors in the key's lowest bit, which is otherwise zero.
    flagged_key = F.col("key") + F.col("count").isNotNull().cast("long")
    anchors = (
        join_aggregate(shared_anchors, hot_anchors, "key", "left")
        .groupBy("id")
        .agg(F.collect_list(flagged_key).alias("anchors"))
    )
    texts_with_anchors = texts.select("id", "owner", "text").join(anchors, "id")
    schema = "id long, owner long, offset long, route long, content long, piece binary"
    chunks = store.save(
        texts_with_anchors.mapInArrow(partial(_split_into_chunks, window), schema)
    )
    store.discard(shared_anchors)
    return chunks


def _find_earliest_documents(
    pieces: DataFrame, window: int, config: PartitionConfig
) -> DataFrame:
    """For each distinct chunk, return the ``start`` to ``end`` ranges whose windows share an ``earliest`` document."""
    num_chunks = pieces.agg(F.approx_count_distinct("content")).first()[0]
    group = F.pmod(
        F.xxhash64("route"), max(1, math.ceil(num_chunks / config.pieces_per_group))
    )
    distinct_chunks = pieces.groupBy("route", "piece").agg(
        F.min("owner").alias("owner")
    )
    sharded = distinct_chunks.withColumns(
        {"group": group, "shard": F.pmod(F.xxhash64("piece"), config.shards_per_group)}
    )
    packed_ddl = ", ".join(
        f"{name} binary" for name in (*BurrowsWheelerTransform._fields, *_CHUNK_COLUMNS)
    )
    transforms = sharded.groupBy("group", "shard").applyInArrow(
        _build_shard_bwt, f"group long, {packed_ddl}"
    )

    def merge_group(shards: pa.Table) -> pa.Table:
        return _merge_shard_group(shards, window)

    schema = "route long, content long, start long, end long, earliest long"
    return transforms.groupBy("group").applyInArrow(merge_group, schema)


def _anchor_bytes(window: int) -> int:
    return window // 16 * 8


def _find_anchor_runs(texts: Ragged, window: int) -> tuple[Spans, np.ndarray]:
    """Return the runs of consecutive positions whose windows share an anchor, and the anchor of each run."""
    block_hashes = np.concatenate(
        [sliding_uint64(texts.values), np.zeros(window, np.uint64)]
    )
    block_hashes *= GOLDEN_GAMMA
    block_hashes ^= block_hashes >> np.uint64(29)
    num_bytes = len(texts.values)
    num_candidates = window - _anchor_bytes(window) + 1
    min_hashes = np.zeros(num_bytes + num_candidates - 1, np.uint64)
    for offset in range(0, _anchor_bytes(window), 8):
        min_hashes += block_hashes[offset : offset + len(min_hashes)]
        min_hashes *= GOLDEN_GAMMA
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step

    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_boundary = np.append(run_starts(min_hashes), True)
    is_boundary[texts.offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    is_valid = boundaries[:-1] < np.repeat(
        start_limits, np.diff(np.searchsorted(boundaries, texts.offsets))
    )
    starts = boundaries[:-1][is_valid]
    return Spans(
        starts, boundaries[1:][is_valid], np.searchsorted(starts, texts.offsets)
    ), clear_flag_bit(mix64(min_hashes[starts]))


def _distinct_anchors(window: int, texts: pa.Array) -> Ragged:
    runs, anchors = _find_anchor_runs(to_utf8_bytes(texts), window)
    return Ragged(anchors, runs.offsets).sets()


def _split_into_chunks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = to_utf8_bytes(batch["text"])
        runs, anchors = _find_anchor_runs(texts, window)
        shared_anchors = np.sort(batch["anchors"].flatten().to_numpy().view(np.uint64))
        is_shared = isin_sorted(anchors, clear_flag_bit(shared_anchors))
        starts = runs.starts[is_shared]
        ends = runs.ends[is_shared]
        anchors = anchors[is_shared]

        is_hot = isin_sorted(anchors + np.uint64(1), shared_anchors)
        stride = np.where(is_hot, 1, _WINDOWS_PER_CHUNK)
        chunks_per_run = -((starts - ends) // stride)
        run_idx = np.repeat(np.arange(len(chunks_per_run)), chunks_per_run)
        starts = starts[run_idx] + concat_ranges(0, chunks_per_run) * stride[run_idx]
        ends = np.minimum(starts + stride[run_idx], ends[run_idx]) + window - 1

        content_hashes = hash_spans(
            texts, Spans(starts, ends, np.searchsorted(starts, texts.offsets))
        )
        row_idx = content_hashes.owners
        lengths = ends - starts
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_idx),
                "owner": batch["owner"].take(row_idx),
                "offset": starts - texts.offsets[row_idx],
                "route": np.where(
                    is_hot[run_idx], content_hashes.values, anchors[run_idx]
                ).view(np.int64),
                "content": content_hashes.values.view(np.int64),
                "piece": to_binary(
                    Ragged(
                        texts.values[concat_ranges(starts, lengths)],
                        lengths_to_offsets(lengths),
                    )
                ),
            }
        )


def _build_shard_bwt(pieces: pa.Table) -> pa.Table:
    strings = to_utf8_bytes(pieces["piece"].combine_chunks())
    content_hashes = hash_spans(
        strings,
        Spans(
            strings.offsets[:-1], strings.offsets[1:], np.arange(len(strings.offsets))
        ),
    )
    chunk_metadata = (
        pieces["route"].to_numpy(),
        content_hashes.values,
        pieces["owner"].to_numpy(),
        strings.lengths,
    )
    arrays = transform(strings)._asdict() | dict(zip(_CHUNK_COLUMNS, chunk_metadata))
    return pa.table(
        {"group": pieces["group"][:1]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _merge_shard_group(shards: pa.Table, window: int) -> pa.Table:
    transforms = [
        BurrowsWheelerTransform(
            np.frombuffer(preceding, np.uint8), np.frombuffer(whole_rows, np.int64)
        )
        for preceding, whole_rows in zip(
            shards["preceding"].to_pylist(), shards["whole_rows"].to_pylist()
        )
    ]
    route, content, owner, length = (
        np.frombuffer(b"".join(shards[name].to_pylist()), "i8")
        for name in _CHUNK_COLUMNS
    )
    merged = merge(transforms, window)

    is_interval_start = merged.common < window
    is_duplicate = duplicate_run_mask(is_interval_start)
    suffixes = merged.suffixes[is_duplicate]
    is_interval_start = is_interval_start[is_duplicate]
    earliest = np.repeat(owner, length + 1)
    earliest[suffixes] = np.minimum.reduceat(
        earliest[suffixes], np.flatnonzero(is_interval_start)
    )[is_interval_start.cumsum() - 1]

    window_counts = length - window + 1
    chunk_idx = np.repeat(np.arange(len(length)), window_counts)
    start = concat_ranges(0, window_counts)
    earliest = earliest[lengths_to_offsets(length + 1)[chunk_idx] + start]
    first_idx = np.flatnonzero(run_starts(chunk_idx, earliest))
    last_idx = np.append(first_idx[1:], len(chunk_idx)) - 1
    return pa.table(
        {
            "route": route[chunk_idx[first_idx]],
            "content": content[chunk_idx[first_idx]],
            "start": start[first_idx],
            "end": start[last_idx] + window,
            "earliest": earliest[first_idx],
        }
    )


def _remove_windows(batch: pa.Array, windows: pa.Array) -> pa.Array:
    texts = to_utf8_bytes(batch)
    base_offsets = np.repeat(
        texts.offsets[:-1], pc.list_value_length(windows).fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(
        coverage_deltas, base_offsets + windows.flatten().field("start").to_numpy(), 1
    )
    np.add.at(
        coverage_deltas, base_offsets + windows.flatten().field("end").to_numpy(), -1
    )
    is_removed = coverage_deltas.cumsum(dtype=np.int32)[:-1] > 0
    runs = find_marked_spans(texts, is_removed)
    base_offsets = np.repeat(texts.offsets[:-1], np.diff(runs.offsets))
    spans = pa.StructArray.from_arrays(
        [runs.starts - base_offsets, runs.ends - base_offsets], ["start", "end"]
    )
    columns = [
        pa.ListArray.from_arrays(runs.offsets.astype(np.int32), spans),
        to_binary(texts.where(~is_removed)),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "remaining"])
