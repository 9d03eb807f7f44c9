"""Near-duplicate detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Each document is represented as a set of five-word shingles after ASCII lowercasing; a shorter document has one shingle
of all its words. LSH banding of the sketches generates candidate pairs, which are verified against their full sets of
64-bit shingle hashes. With 32 bands of 4 rows, the false negative rate is about five in a million at 75% Jaccard
similarity and negligible at 85%.

A document with no words, including null text, forms a singleton cluster. Rows are compared by text only, so a duplicate
id does not merge clusters. Null ids sort last, so a cluster's id is null only if none of its members has an id.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    digest,
    doc_id_sort_key,
    join_aggregate,
    unique_column_name,
)
from rollbook.llm.ragged import GOLDEN_GAMMA, Ragged, mix64
from rollbook.llm.similarity import SimilarityConfig, cluster_similar_texts
from rollbook.llm.steps import IntermediateStore, save_result
from rollbook.llm.tokens import (
    WORD_PATTERN,
    hash_spans,
    lower_ascii,
    make_text_udf,
    to_utf8_bytes,
    find_word_spans,
)

_EMPTY_SENTINEL = np.iinfo(np.uint64).max


def word_shingles(texts: pa.Array, words: int = 5) -> Ragged:
    lowercased = lower_ascii(to_utf8_bytes(texts))
    return hash_spans(lowercased, find_word_spans(lowercased)).ngrams(
        words, keep_short=True
    )


def fast_sketches(shingles: Ragged, bins: int) -> np.ndarray:
    """Sketch each non-empty row so that two rows match in a bin with probability equal to their Jaccard similarity.

    The first ``bins`` rounds hash each element to a random bin. Each of the next ``bins`` rounds assigns all elements
    to one fixed bin, which guarantees that every bin is filled. A bin keeps the minimum hash from the earliest round
    that hit it. Rows are skipped once their sketch is full, which takes one or two rounds except for short rows.
    """
    sketches = np.full((len(shingles.lengths), bins), _EMPTY_SENTINEL)
    elements = shingles.values
    row_indices = shingles.owners
    round_bits = np.uint64((2 * bins).bit_length())
    next_round = 0
    while len(elements):
        # Later rounds cannot overwrite earlier ones, so run increasingly large batches of rounds on the few rows left.
        rounds = np.arange(
            next_round, min(max(1, 2 * next_round), 2 * bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_GAMMA)
        random_bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(
            32
        )
        bin_indices = np.where(
            rounds < bins, random_bins, rounds - np.uint64(bins)
        ).astype(np.int64)
        values = rounds << (np.uint64(64) - round_bits) | hashes >> round_bits
        np.minimum.at(
            sketches.ravel(), (row_indices * bins + bin_indices).ravel(), values.ravel()
        )
        has_empty_bins = (sketches == _EMPTY_SENTINEL).any(axis=1)[row_indices]
        elements = elements[has_empty_bins]
        row_indices = row_indices[has_empty_bins]
        next_round += len(rounds)
    return sketches


def _sketch_sets(shingles: Ragged, bins: int) -> np.ndarray:
    # Deduplicate first, because a long text with few distinct shingles needs many rounds.
    return fast_sketches(shingles.sets(), bins)


DOCUMENT_SIMILARITY = SimilarityConfig(
    word_shingles, _sketch_sets, percent=75, bands=32, rows=4
)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's minimum id) and ``kept`` flag."""
    count_shingles = make_text_udf(
        partial(_count_distinct_shingles, similarity), "long"
    )
    rows = docs.select(
        "doc_id",
        count_shingles("text").alias("n_shingles"),
        digest("text").alias("digest"),
    )
    clustered = rows.join(_cluster_texts(docs, similarity), "digest", "left")
    clustered = clustered.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return clustered.withColumn("kept", F.equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Return one unchanged row per cluster, choosing the minimum id and breaking ties deterministically."""
    key_col, rank_col, keep_col = (
        unique_column_name(docs, prefix) for prefix in ("row", "rank", "leads")
    )
    canonical = (
        _cluster_texts(docs, similarity)
        .where("leads")
        .withColumnRenamed("component_id", "doc_id")
    )
    canonical = canonical.select(
        F.concat_ws(":", doc_id_sort_key(), F.hex("digest")).alias(key_col),
        F.col("leads").alias(keep_col),
    )
    keyed = docs.withColumn(
        key_col, F.concat_ws(":", doc_id_sort_key(), F.hex(digest("text")))
    )
    tiebreaker = F.to_json(
        F.struct(
            *(f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text")
        )
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    deduped = ranked.where(F.col(rank_col) == 1).join(canonical, key_col, "left")
    return deduped.where(
        F.col(keep_col) | ~F.coalesce("text", F.lit("")).rlike(WORD_PATTERN)
    ).drop(key_col, rank_col, keep_col)


def _count_distinct_shingles(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    return pa.array(similarity.shingles(texts).sets().lengths)


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map the ``digest`` of each distinct text with words to its ``component_id``; ``leads`` flags canonical texts."""
    with IntermediateStore(docs.sparkSession, "near-duplicates") as store:
        deduped = (
            docs.where(F.col("text").rlike(WORD_PATTERN))
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        texts = store.save(
            deduped.withColumns(
                {"id": F.monotonically_increasing_id(), "digest": digest("text")}
            )
        )
        with_roots = texts.drop("text").join(
            cluster_similar_texts(texts, similarity, store), "id", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "id"))
        canonical = with_roots.groupBy("root").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
        )
        is_canonical = F.col("digest") == F.col("first.digest")
        clusters = join_aggregate(with_roots, canonical, "root")
        clusters = clusters.select(
            "digest",
            F.col("first.doc_id").alias("component_id"),
            is_canonical.alias("leads"),
        )
        return save_result(clusters, "near-duplicate-classes", about=texts.count())
