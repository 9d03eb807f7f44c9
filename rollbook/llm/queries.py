"""Queries that run each corpus operator with default settings on ``documents`` in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    decontamination,
    licences,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
)
from rollbook.llm.frames import read_table
from rollbook.llm.identifiers import STRICT_KINDS
from rollbook.llm.steps import with_position
from rollbook.sources.scratch import new_scratch_folder

SHARDS = 16
QUALITY_THRESHOLD = 0.3


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or declares."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return line_dedup.dedupe_lines(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document to keep."""
    return near_dedup.cluster_near_duplicates(
        read_table(spark, tables_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching ``benchmark`` items and their edit distances."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        F.array_join(
            F.transform(
                "leaks", lambda leak: F.concat_ws(":", leak.item_id, leak.edits)
            ),
            ",",
        ).alias("leaks"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 50-byte substrings of earlier documents, and hash the rest."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of roughly equal byte size."""
    return shard_manifest(read_table(spark, tables_dir, "documents"))


def shard_manifest(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return each document's shard and its zero-based position within the shard (``slot``).

    If ``output_dir`` is set, write the slot map to its ``maps`` subdirectory and the documents to ``shards``.
    """
    spark = docs.sparkSession
    maps_dir = f"{output_dir or new_scratch_folder(spark, 'sharding')}/maps"
    assignments = sharding.assign_shards(docs, SHARDS, maps_dir)
    if output_dir:
        sharding.write_shards(
            docs, sharding.load_slot_map(spark, maps_dir), f"{output_dir}/shards"
        )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strict-format spans, plus all spans as ``kind:start:end``."""
    detections = personal_data.find_personal_data(
        read_table(spark, tables_dir, "documents")
    )
    strict_spans = F.filter("spans", lambda span: span.strict)
    counts = (
        F.size(strict_spans) - F.size(F.array_remove(strict_spans.kind, kind))
        for kind in STRICT_KINDS
    )
    return detections.select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(STRICT_KINDS, counts)
        ),
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size(detections.spans) - F.size(strict_spans))
        .cast("long")
        .alias("n_discovered"),
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails the base policy and whether it passes the standard one."""
    results = quality_rules.apply_policy(
        quality_rules.build_quality_metrics(read_table(spark, tables_dir, "documents"))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the labels of the 20% ``held_out`` split.

    Documents with a null id cannot be labelled, so they count as held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )
    labels = (
        read_table(spark, tables_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    score = quality_classifier.train(docs, labels).score(spark, "text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) for a corpus-sized mix, capped at three copies each."""
    counts = mixing.compute_mix_counts(
        read_table(spark, tables_dir, "documents"), rotating_weights
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2 and 3 round-robin to the sources in code point order, with nulls last."""
    return with_position(sources, F.col("source").asc_nulls_last()).withColumn(
        "weight", F.col("position") % 3 + 1
    )
