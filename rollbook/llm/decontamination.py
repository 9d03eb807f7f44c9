"""Detect exact and approximate benchmark contamination in documents.

An item has leaked into a document if some substring of the document is within ``edit_rate`` edits per character of the
full item, after case folding and whitespace normalisation. ``cgk.WindowIndex`` generates item-sized candidate windows
across each document, and candidates are verified by exact edit distance, so there are no false positives.

Null and empty documents are never contaminated. Items that are null or shorter than ``min_item_chars`` are ignored, as
short items would match by chance. Duplicate items count once, and items without an id are reported with a null id. Each
document row is checked by its own text, including duplicate rows and rows with a null id.
"""

import math
import pickle
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.cgk import (
    EMBEDDING_CONFIGS,
    WindowIndex,
    substring_edit_distance,
    may_be_within_distance,
)
from rollbook.llm.frames import digest, join_aggregate, unique_column_name
from rollbook.llm.steps import save_result
from rollbook.llm.tokens import make_text_udf, decode_strings

BenchmarkItem = tuple[int | None, str]

_LEAK_TYPE = pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and target recall for the leak search.

    ``recall`` is the target detection rate for matches at the maximum allowed edit distance. The benchmark is indexed
    and broadcast in blocks of about ``block_chars`` characters (roughly 300 bytes per character), with one pass over
    the documents per block.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    min_item_chars: int = 20
    block_chars: int = 250_000

    def __post_init__(self):
        if self.min_item_chars < EMBEDDING_CONFIGS[-1].shortest_item:
            raise ValueError(
                f"min_item_chars must be at least {EMBEDDING_CONFIGS[-1].shortest_item}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` (``item_id``, ``edits``) for each input row."""
    leaks = (
        _find_leaks_by_digest(docs, benchmark, search)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    joined = join_aggregate(
        docs.select("doc_id", digest("text").alias("digest")), leaks, "digest", "left"
    )
    contaminated = F.col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", contaminated, F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    digest_col = unique_column_name(docs, "digest")
    digests = (
        _find_leaks_by_digest(docs, benchmark, search)
        .select(F.col("digest").alias(digest_col))
        .distinct()
    )
    return join_aggregate(
        docs.withColumn(digest_col, digest("text")), digests, digest_col, "left_anti"
    ).drop(digest_col)


def _find_leaks_by_digest(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return one row per match, with the ``digest`` of the contaminated text and a ``leak`` struct."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0) / search.block_chars
        ),
    )
    block_results = []
    for block in range(n_blocks):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).collect()
        indexes = docs.sparkSession.sparkContext.broadcast(
            _PickleByValue(_build_indexes(rows, search))
        )
        search_udf = make_text_udf(
            partial(_search_texts, indexes, search),
            "array<struct<item_id: long, edits: int>>",
        )
        doc_leaks = docs.select(
            digest("text").alias("digest"), search_udf("text").alias("leaks")
        )
        block_results.append(
            save_result(
                doc_leaks.select("digest", F.explode("leaks").alias("leak")),
                "benchmark-leaks",
            )
        )
        indexes.destroy()
    return reduce(DataFrame.unionByName, block_results)


@dataclass
class _PickleByValue:
    """Wrapper that serialises a value together with its classes and unpickles to the value itself.

    A plain broadcast would need to import those classes on the executors.
    """

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _normalise_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _build_indexes(
    rows: list[BenchmarkItem], search: LeakSearchConfig
) -> list[tuple[list[BenchmarkItem], WindowIndex]]:
    """Assign items to embedding configs by length and return an ``(items, index)`` pair for each config used."""
    remaining = sorted(
        ((item_id, _normalise_text(text)) for item_id, text in rows),
        key=lambda item: item[1],
    )
    indexes = []
    for embedding_config in EMBEDDING_CONFIGS:
        min_length = max(embedding_config.shortest_item, search.min_item_chars)
        if items := [item for item in remaining if len(item[1]) >= min_length]:
            indexes.append(
                (
                    items,
                    WindowIndex(
                        [text for _, text in items],
                        embedding_config,
                        search.edit_rate,
                        search.recall,
                    ),
                )
            )
        remaining = [item for item in remaining if len(item[1]) < min_length]
    return indexes


def _search_texts(
    indexes: Broadcast, search: LeakSearchConfig, batch: pa.Array
) -> pa.Array:
    texts = [_normalise_text(text) for text in decode_strings(batch)]
    leaks: list[list[tuple]] = [[] for _ in texts]
    for items, index in indexes.value:
        for (row_idx, item_idx), windows in groupby(
            index.windows(texts), key=lambda window: window[:2]
        ):
            item_id, item_text = items[item_idx]
            max_edits = int(search.edit_rate * len(item_text))
            starts = [start for _, _, start in windows]
            passages = _extract_passages(
                texts[row_idx],
                starts,
                len(item_text),
                max_edits + index.geometry.stride,
            )
            if (
                edits := _min_edit_distance(item_text, passages, max_edits)
            ) <= max_edits:
                leaks[row_idx].append((item_id, edits))
    return pa.array(leaks, pa.list_(_LEAK_TYPE))


def _extract_passages(
    text: str, starts: list[int], length: int, padding: int
) -> list[str]:
    """Pad each window on both sides, merge overlaps and return the substrings. ``starts`` must be ascending."""
    spans: list[list[int]] = []
    for start in starts:
        if not spans or start - padding > spans[-1][1]:
            spans.append([max(0, start - padding), 0])
        spans[-1][1] = start + length + padding
    return [text[start:end] for start, end in spans]


def _min_edit_distance(item_text: str, passages: list[str], max_edits: int) -> int:
    """Return the minimum substring edit distance over all passages. Results above ``max_edits`` may be inexact."""
    if any(item_text in passage for passage in passages):
        return 0
    candidates = (
        passage
        for passage in set(passages)
        if may_be_within_distance(item_text, passage, max_edits)
    )
    return min(
        (substring_edit_distance(item_text, passage) for passage in candidates),
        default=max_edits + 1,
    )
