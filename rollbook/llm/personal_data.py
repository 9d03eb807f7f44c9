"""Personal data (PII) detection using bootstrapped contextual extraction.

Email addresses, IP addresses, card numbers and international phone numbers have strict formats. They are always
reported and serve as seeds: their surrounding words become context patterns, such as ``call me on <number>``. Patterns
and identifiers form a corpus-wide graph. Each round scores patterns by the identifiers they match, then propagates the
kind of each trusted pattern to its unlabelled identifiers, which become evidence for further patterns. Once discovered,
an identifier is reported everywhere it occurs.

Every input row produces a result, including duplicates and rows with a null id. Null or empty text has no spans. The
graph counts distinct identifiers, so duplicate documents add no evidence. Intermediate results store identifiers only
as hashes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    digest,
    join_aggregate,
    create_literal_df,
    unique_column_name,
)
from rollbook.llm.identifiers import (
    STRICT_KINDS,
    PREFILTER_PATTERN,
    hash_identifier,
    mentions_in,
)
from rollbook.llm.steps import IntermediateStore, save_result
from rollbook.llm.tokens import make_text_udf, decode_strings

_MENTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "seed": pa.string(),
        "strict": pa.bool_(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS_DDL = "array<struct<start long, end long, seed string, strict boolean, instance long, patterns array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a context pattern is trusted.

    A pattern's confidence is its support divided by the sum of its identifier count and the smoothing term ``doubt``.
    Support is the total confidence of the identifiers of its most common kind. Each unlabelled identifier contributes
    only ``unknown_weight`` to the count. With the defaults, a pattern needs eight identifiers of one kind. ``seeds``
    maps additional known addresses, codes or numbers to user-defined kinds.
    """

    min_confidence: float = 0.8
    doubt: float = 2.0
    unknown_weight: float = 0.25
    rounds: int = 3
    seeds: Mapping[str, str] = field(default_factory=dict)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``, sorted by start offset and then by kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``strict`` format flag.
    Non-strict spans also include the ``pattern`` that discovered them and that pattern's ``confidence``.
    """
    return _detect_spans(docs, F.col("doc_id"), config).withColumnRenamed(
        "key", "doc_id"
    )


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each detected span in ``text`` with its kind, such as ``<EMAIL>``, leaving everything else unchanged.

    Overlapping spans are merged and use the kind of the first. In texts that contain a span, invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    key_col = unique_column_name(docs, "digest")
    spans_col = unique_column_name(docs, "spans")
    detections = (
        _detect_spans(docs, digest("text"), config)
        .where(F.size("spans") > 0)
        .distinct()
        .toDF(key_col, spans_col)
    )
    rows = join_aggregate(
        docs.withColumn(key_col, digest("text")), detections, key_col, "left"
    )
    redacted = make_text_udf(_redact_texts, "string")("text", spans_col)
    return rows.withColumn(
        "text", F.when(F.isnull(spans_col), F.col("text")).otherwise(redacted)
    ).drop(key_col, spans_col)


def _detect_spans(docs: DataFrame, key: Column, config: BootstrapConfig) -> DataFrame:
    """Return the ``key`` and detected ``spans`` for each row."""
    with IntermediateStore(docs.sparkSession, "personal-data") as store:
        mentions_col = make_text_udf(_extract_mentions, _MENTIONS_DDL)("text").alias(
            "mentions"
        )
        rows = store.save(
            docs.select(key.alias("key"), mentions_col).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        mentions = rows.select("row", F.inline("mentions"))
        strict = mentions.where("strict").withColumns(
            {"kind": F.col("seed"), "confidence": F.lit(1.0)}
        )
        discovered = mentions.where(~F.col("strict")).join(
            _bootstrap_identifiers(mentions, config, store), "instance"
        )

        span = F.struct(
            "kind", "start", "end", "strict", "pattern", "confidence"
        ).alias("span")
        sortable_span = F.struct(
            "start", F.array_position(F.lit(list(STRICT_KINDS)), F.col("kind")), span
        )
        spans = strict.unionByName(discovered, allowMissingColumns=True).groupBy("row")
        spans = spans.agg(
            F.sort_array(F.collect_list(sortable_span)).span.alias("spans")
        )
        result = rows.join(spans, "row", "left").select(
            "key", F.coalesce("spans", F.array()).alias("spans")
        )
        return save_result(result, "personal-data-spans")


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(decode_strings(texts), spans.to_pylist())
    return pa.array(
        [
            "".join(_iter_redacted_segments(text, row_spans)) if row_spans else None
            for text, row_spans in rows
        ],
        pa.string(),
    )


def _iter_redacted_segments(text: str, spans: list[dict]) -> Iterator[str]:
    offset = 0
    for span in spans:
        if span["start"] >= offset:
            yield text[offset : span["start"]]
            yield f"<{span['kind'].upper()}>"
        offset = max(offset, span["end"])
    yield text[offset:]


def _extract_mentions(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(
        texts.cast(pa.large_binary()), PREFILTER_PATTERN
    ).fill_null(False)
    mentions = map(mentions_in, decode_strings(texts.filter(candidate_mask)))
    return pa.array(
        [
            list(next(mentions)) if is_candidate else []
            for is_candidate in candidate_mask.to_pylist()
        ],
        pa.list_(_MENTION_TYPE),
    )


def _bootstrap_identifiers(
    mentions: DataFrame, config: BootstrapConfig, store: IntermediateStore
) -> DataFrame:
    """Return each ``instance`` matched by a trusted pattern, with the best ``pattern`` and its kind and confidence."""
    seed_rows = (
        {"instance": hash_identifier(text), "given": kind}
        for text, kind in config.seeds.items()
    )
    edges = mentions.select("instance", "seed", F.explode("patterns").alias("pattern"))
    edges = edges.join(
        create_literal_df(
            mentions.sparkSession, seed_rows, "instance long, given string"
        ),
        "instance",
        "left",
    )
    edges = store.save(
        edges.groupBy("instance", "pattern").agg(
            F.min(F.coalesce("given", "seed")).alias("seed")
        )
    )

    labelled_edges = edges.withColumns(
        {"kind": F.col("seed"), "confidence": F.lit(1.0)}
    )
    count = 0
    for _ in range(max(1, config.rounds)):
        candidates = join_aggregate(
            edges, _select_trusted_patterns(labelled_edges, config), "pattern"
        )
        best = candidates.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind", "pattern")).alias("best")
        )
        discovered = store.save(best.select("instance", "best.*"))
        count, previous_count = discovered.count(), count
        if count == previous_count:
            break
        confidence = F.when(F.col("seed").isNotNull(), 1.0).otherwise(
            F.col("confidence")
        )
        labelled_edges = edges.join(discovered.drop("pattern"), "instance", "left")
        labelled_edges = labelled_edges.withColumns(
            {"kind": F.coalesce("seed", "kind"), "confidence": confidence}
        )
    return discovered


def _select_trusted_patterns(
    labelled_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    has_kind = F.col("kind").isNotNull()
    # Decimal sums are order-independent, which keeps the result deterministic for patterns at the threshold.
    support = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
    kind_stats = labelled_edges.groupBy("pattern", "kind").agg(
        support.alias("support"), F.count("*").alias("instances")
    )
    patterns = kind_stats.groupBy("pattern").agg(
        F.max(F.when(has_kind, F.struct("support", "kind"))).alias("best"),
        F.sum(
            F.col("instances") * F.when(has_kind, 1.0).otherwise(config.unknown_weight)
        ).alias("instances"),
    )
    confidence = F.col("best.support") / (F.col("instances") + config.doubt)
    scored = patterns.select("pattern", "best.kind", confidence.alias("confidence"))
    return scored.where(F.col("confidence") >= config.min_confidence)
