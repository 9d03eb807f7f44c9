"""Cluster similar texts using locality-sensitive hashing (LSH) and exact Jaccard verification.

Any two similar texts that share a band end up in the same cluster. Bucket sizes are not capped, and candidate pairs are
never materialized: full shingle sets are compared within *tiles* of bounded size, and each tile emits a spanning forest.

1. Each text is assigned to one tile with its representative (``leader``), the text with the smallest id that it shares
   a band with. This clusters a group of near-duplicates of any size at linear cost.
2. A bucket is *unresolved* if its texts span several clusters and have not all been compared. Its texts are split into
   blocks that are compared pairwise, skipping pairs of blocks within its largest cluster, which is already connected.
3. Oversized buckets that would need too many tiles, such as pages generated from one template, are first rebucketed by
   their rarest shingles. This exact prefix filter leaves few candidates, which then go through both steps again.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.components import EDGE_SCHEMA, connected_components, union_find
from rollbook.llm.frames import join_aggregate
from rollbook.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    duplicate_run_mask,
    mix64,
    lengths_to_offsets,
    run_starts,
)
from rollbook.llm.shared_keys import clear_flag_bit, find_shared_keys
from rollbook.llm.steps import IntermediateStore
from rollbook.llm.tokens import rebatch_by_bytes

# A text's weight is its size in bytes, with this minimum so that a block's weight also bounds its number of texts.
_MIN_WEIGHT = 4096

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for LSH candidate generation and Jaccard verification.

    ``shingles`` returns the shingle hashes of each text, and ``signatures`` returns ``bands * rows`` values per text.
    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent`` percent. Two texts with
    similarity ``s`` share no band with probability about ``(1 - s ** rows) ** bands``. ``block_weight`` and
    ``tiles_per_bucket`` only control how the work is partitioned.
    """

    shingles: Callable[[pa.Array], Ragged]
    signatures: Callable[[Ragged, int], np.ndarray]
    percent: int
    bands: int
    rows: int
    block_weight: int = 256 * _MIN_WEIGHT
    tiles_per_bucket: int = 64

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.bands, self.rows) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and bands and rows at least 1"
            )

    def band_keys(self, texts: pa.Array) -> Ragged:
        shingles = self.shingles(texts)
        has_shingles = shingles.lengths > 0
        non_empty = Ragged(
            shingles.values, lengths_to_offsets(shingles.lengths[has_shingles])
        )
        signatures = self.signatures(non_empty, self.bands * self.rows)
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), len(signatures))
        for row in signatures.reshape(-1, self.rows).T:
            keys = keys * GOLDEN_GAMMA + row
        return Ragged(
            clear_flag_bit(mix64(keys)), lengths_to_offsets(has_shingles * self.bands)
        )


def cluster_similar_texts(
    texts: DataFrame, similarity: SimilarityConfig, store: IntermediateStore
) -> DataFrame:
    """Map each text's ``id`` to the smallest id in its cluster (``root``), omitting the roots themselves.

    ``texts`` must be a materialized table of distinct ``text`` values, each with a unique ``id``.
    """
    count = texts.count()
    members = store.save(
        find_shared_keys(texts, similarity.band_keys, count * similarity.bands),
        about=count,
    )
    leaders = join_aggregate(
        members, members.groupBy("key").agg(F.min("id").alias("leader")), "key"
    )
    candidates = texts.select("id", "text").join(
        leaders.groupBy("id").agg(F.min("leader").alias("leader")), "id"
    )
    candidates = store.save(
        candidates.withColumn(
            "weight", F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT))
        )
    )

    clusters, unresolved = _compare_with_representatives(
        members, candidates, None, candidates, similarity, store
    )
    other_blocks = F.col("other_blocks")
    core_blocks = F.col("core_blocks")
    is_oversized = (
        other_blocks * (other_blocks - 1) / 2 + other_blocks * core_blocks
        > similarity.tiles_per_bucket
    )
    if not unresolved.where(is_oversized).isEmpty():
        rebucketed = _rebucket_by_prefix_filter(
            unresolved.where(is_oversized), candidates, similarity, store
        )
        assignments = rebucketed.groupBy("id").agg(
            F.max_by("leader", "rest").alias("leader")
        )
        assignments = assignments.join(candidates.select("id", "weight"), "id")
        clusters, remaining = _compare_with_representatives(
            rebucketed.select("key", "id"),
            assignments,
            clusters,
            candidates,
            similarity,
            store,
        )
        unresolved = unresolved.where(~is_oversized).unionByName(remaining)
    additional_edges = store.save(
        _verify(_assign_bucket_tiles(unresolved), candidates, similarity), about=count
    )
    store.discard(members, candidates)
    return connected_components(clusters.unionByName(additional_edges), store)


def _compare_with_representatives(
    members: DataFrame,
    assignments: DataFrame,
    clusters: DataFrame | None,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: IntermediateStore,
) -> tuple[DataFrame, DataFrame]:
    """Compare each text in ``assignments`` with its representative in a shared tile (``home``).

    Returns the updated clusters and the members of unresolved buckets.
    """
    block_counts = assignments.groupBy("leader").agg(
        _block_count(F.sum("weight"), similarity).alias("blocks")
    )
    home_tile = F.xxhash64("leader", F.pmod(F.xxhash64("id"), F.col("blocks"))).alias(
        "home"
    )
    count = candidates.count()
    tiled = store.save(
        join_aggregate(assignments, block_counts, "leader").select(
            "id", "leader", "weight", home_tile
        ),
        count,
    )
    tile_members = tiled.select(
        F.col("home").alias("tile"), F.explode(F.array("id", "leader")).alias("id")
    )
    edges = store.save(_verify(tile_members, candidates, similarity), count)
    clusters = connected_components(
        edges if clusters is None else edges.unionByName(clusters), store
    )
    labeled = tiled.join(clusters, "id", "left").select(
        "id", "weight", "home", F.coalesce("root", "id").alias("root")
    )
    return clusters, store.save(
        _get_unresolved_bucket_members(members.join(labeled, "id"), similarity), count
    )


def _block_count(weight: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(weight / similarity.block_weight)


def _get_unresolved_bucket_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of unresolved buckets, with each bucket's largest cluster (``core``) and block counts.

    ``cast`` is a hash of the member ids, so that buckets with the same texts in different bands share their tiles.
    """
    cluster_stats = members.groupBy("key", "root").agg(
        F.sum("weight").alias("weight"),
        F.min("home").alias("least_home"),
        F.max("home").alias("greatest_home"),
        F.bit_xor(F.xxhash64("id")).alias("cast"),
    )
    bucket_stats = cluster_stats.groupBy("key").agg(
        F.max(F.struct("weight", "root")).root.alias("core"),
        _block_count(F.max("weight"), similarity).alias("core_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), similarity).alias(
            "other_blocks"
        ),
        (F.min("least_home") == F.max("greatest_home")).alias("all_met"),
        F.bit_xor("cast").alias("cast"),
    )
    return join_aggregate(
        members,
        bucket_stats.where((F.col("other_blocks") > 0) & ~F.col("all_met")).drop(
            "all_met"
        ),
        "key",
    )


def _assign_bucket_tiles(members: DataFrame) -> DataFrame:
    in_core = F.col("root") == F.col("core")
    other_blocks = F.col("other_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(
        in_core, other_blocks + F.pmod(F.xxhash64("id"), core_blocks)
    ).otherwise(F.pmod(F.xxhash64("id"), other_blocks))
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
        ),
        block,
    )
    block_pairs = members.select(
        "id", "cast", block.alias("block"), F.explode(paired_blocks).alias("partner")
    )
    tile = F.xxhash64(
        "cast", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.select(tile.alias("tile"), "id")


def _rebucket_by_prefix_filter(
    oversized: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: IntermediateStore,
) -> DataFrame:
    """Assign new bucket keys so that any two similar members of an oversized bucket share a ``key``.

    Uses prefix filtering (Xiao et al., 2008). With shingles ordered by ascending frequency, the overlap of two texts is
    bounded by the length of the suffix (``rest``) starting at their first common shingle. A text is added to a
    shingle's bucket only if that suffix is long enough to match the smallest text in the bucket. A bucket's
    representative (``leader``) is the member with the most frequent shingles and the fewest rare ones, since the other
    members are most likely to match it.
    """
    texts = candidates.join(_group_overlapping_buckets(oversized, store), "id").select(
        "id", "crowd", "text"
    )
    shingles = store.save(
        texts.mapInArrow(partial(_explode_shingles, similarity), "id long, key long")
    )
    text_window = Window.partitionBy("id")
    size = F.count("*").over(text_window)
    ranked = join_aggregate(
        shingles, shingles.groupBy("key").count(), "key"
    ).withColumns(
        {
            "size": size,
            "rest": size + 1 - F.row_number().over(text_window.orderBy("count", "key")),
            "typical": 2
            * F.sum("count").over(text_window)
            / F.max("count").over(text_window)
            - size,
        }
    )
    percent = similarity.percent
    suffix_length = F.col("rest")
    size = F.col("size")
    prefixes = store.save(
        ranked.where((F.col("count") > 1) & (100 * suffix_length >= percent * size))
    )
    leader = F.max(F.struct("typical", "id")).id.alias("leader")
    with_stats = join_aggregate(
        prefixes,
        prefixes.groupBy("key").agg(F.min("size").alias("least_size"), leader),
        "key",
    )
    can_match = (100 + percent) * suffix_length >= percent * (
        size + F.col("least_size")
    )
    buckets = store.save(
        with_stats.where(can_match).select("key", "id", "rest", "leader")
    )
    store.discard(shingles, prefixes)
    return buckets


def _group_overlapping_buckets(
    oversized: DataFrame, store: IntermediateStore
) -> DataFrame:
    """Label each text with its group (``crowd``) of buckets connected by shared members, typically one per band."""
    min_keys = oversized.groupBy("id").agg(F.min("key").alias("first"))
    overlaps = (
        oversized.join(min_keys, "id")
        .where("key > first")
        .select("key", "first")
        .distinct()
        .toDF("id", "root")
    )
    components = connected_components(store.save(overlaps), store).toDF(
        "first", "crowd"
    )
    return min_keys.join(components, "first", "left").select(
        "id", F.coalesce("crowd", "first").alias("crowd")
    )


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        sets = similarity.shingles(batch["text"]).sets()
        ids, group_ids = (
            batch[name].to_numpy().repeat(sets.lengths) for name in ("id", "crowd")
        )
        yield pa.record_batch(
            {"id": ids, "key": sets.values.view(np.int64) ^ group_ids}
        )


def _verify(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all similar texts in each tile, given the ``(tile, id)`` assignments in ``seats``."""
    tiled_texts = (
        seats.distinct().join(candidates.select("id", "text"), "id").repartition("tile")
    )
    # A total ordering ensures that a retried task returns the same edges.
    return tiled_texts.sortWithinPartitions("tile", "id").mapInArrow(
        partial(_find_edges_in_tiles, similarity), EDGE_SCHEMA
    )


def _find_edges_in_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        sets = similarity.shingles(batch["text"]).sets()
        ids = batch["id"].to_numpy()
        sizes, pairs = sets.lengths, []
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(batch["tile"].to_numpy())).tolist(), len(ids)]
        ):
            shingles = sets.values[sets.offsets[start] : sets.offsets[end]]
            pairs.append(
                start
                + _find_similar_pairs(shingles, sizes[start:end], similarity.percent)
            )
        yield union_find(*ids[np.concatenate(pairs, axis=1)])


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting a tile across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in rebatch_by_bytes(batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (buffered and buffered[0]["tile"][0].as_py() != tiles[0]):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the similar pairs as two rows of indices, given concatenated shingle sets and their sizes.

    Intersection sizes come from multiplying the incidence matrix by its transpose, omitting shingles unique to one set.
    """
    order = shingles.argsort()
    is_run_start = run_starts(shingles[order])
    is_shared = duplicate_run_mask(is_run_start)
    rows = np.arange(len(sizes)).repeat(sizes)[order[is_shared]]
    columns = is_run_start[is_shared].cumsum() - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    start = 0
    while start < len(columns):
        end = columns.searchsorted(columns[start] + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
        start = end
    pairs = np.array(
        (
            100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
        ).nonzero()
    )
    return pairs[:, pairs[0] < pairs[1]]
