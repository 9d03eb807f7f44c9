"""Remove exact and near-duplicate lines across a corpus.

Each line is trimmed, lowercased and represented as a set of five-character shingles; a shorter line is a single
shingle. MinHash LSH banding generates candidate pairs, which are verified on their full sets of 64-bit shingle hashes
and clustered with union-find. With 21 bands of 7 rows, recall is 99.3% for pairs at exactly 80% similarity and 99.97%
at 85%. Exact duplicates are always found.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import doc_id_sort_key
from rollbook.llm.ragged import Ragged, mix64
from rollbook.llm.similarity import SimilarityConfig, cluster_similar_texts
from rollbook.llm.steps import IntermediateStore, save_result
from rollbook.llm.tokens import WORD_PATTERN, code_points, decode_strings


def character_shingles(lines: pa.Array, characters: int = 5) -> Ragged:
    return code_points([line.strip().lower() for line in decode_strings(lines)]).ngrams(
        characters, keep_short=True
    )


def min_hashes(shingles: Ragged, count: int) -> np.ndarray:
    """Compute a MinHash signature for each non-empty row, using ``count`` permutations of the 32-bit integers."""
    values = shingles.values.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((count, len(shingles.lengths)), np.uint32)
    odd_multipliers = mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for multiplier, min_values in zip(odd_multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted),
            shingles.offsets[:-1],
            out=min_values,
        )
    return signatures.T


LINE_SIMILARITY = SimilarityConfig(
    character_shingles, min_hashes, percent=80, bands=21, rows=7
)


def dedupe_lines(
    docs: DataFrame, similarity: SimilarityConfig = LINE_SIMILARITY
) -> DataFrame:
    """Deduplicate lines, keeping the first in each cluster by ``doc_id`` and then by position.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text`` for each input row. Lines are split on
    ``\\n``, and blank lines are always kept. Null text stays null and has no lines. Null ids sort last. Rows with the
    same id and text are treated as one document and get the same result; different texts with the same id are ordered
    by hash.
    """
    keyed_docs = docs.select(
        "doc_id",
        doc_id_sort_key().alias("order"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    joined = keyed_docs.join(
        _find_first_occurrences(keyed_docs, similarity), ["order", "version"], "left"
    )

    blank_indices = F.transform(
        "lines", lambda line, idx: F.when(~_has_word(line), idx)
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("numbers", F.array()), F.array_compact(blank_indices))
    )
    doc_lines = joined.withColumn("lines", F.split("text", "\n")).select(
        "doc_id", "lines", retained_indices.alias("kept")
    )
    return doc_lines.select(
        "doc_id",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
        .cast("long")
        .alias("n_removed"),
        F.array_join(F.transform("kept", lambda idx: F.get("lines", idx)), "\n").alias(
            "text"
        ),
    )


def _has_word(line: Column) -> Column:
    # Fast path: the comparison short-circuits on the first byte of unindented lines, without decoding them.
    return (line >= "!") | line.rlike(WORD_PATTERN)


def _find_first_occurrences(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per document, the indices (``numbers``) of the lines that occur first in their cluster."""
    with IntermediateStore(keyed_docs.sparkSession, "line-dedup") as store:
        occurrences = keyed_docs.select(
            "order",
            "version",
            F.posexplode(F.split("text", "\n")).alias("number", "text"),
        )
        distinct_lines = occurrences.where(_has_word(F.col("text"))).groupBy("text")
        distinct_lines = distinct_lines.agg(
            F.min(F.struct("order", "version", "number")).alias("first")
        )
        lines = store.save(
            distinct_lines.withColumn("id", F.monotonically_increasing_id())
        )
        clusters = lines.join(
            cluster_similar_texts(lines, similarity, store), "id", "left"
        ).groupBy(F.coalesce("root", "id"))
        first_lines = clusters.agg(F.min("first").alias("first")).groupBy(
            "first.order", "first.version"
        )
        return save_result(
            first_lines.agg(F.collect_list("first.number").alias("numbers")),
            "first-lines",
            lines.count(),
        )
