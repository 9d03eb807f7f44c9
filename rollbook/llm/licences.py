"""Detect licences by matching digests of canonicalised text.

Canonicalisation removes differences with no legal significance: case, punctuation, layout, list markers, copyright
lines, the holder's name in a non-endorsement clause and spelling variants. The SHA-256 of the result is joined to the
digests of known licences. Any other change of wording changes the digest, so a modified licence does not match the
original. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.frames import create_literal_df
from rollbook.llm.licence_catalogue import LONG_LICENCE_DIGESTS, iter_licence_texts

# Catalogues with up to this many digests (about 10 MB) are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_DIGESTS = 100_000

# Maps variant spellings of word stems to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}

# A line starting with a copyright notice (not just the word), plus an optional "all rights reserved" on the next line.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{]y)|©|c\)[ \t]*+[0-9]{4})[^\n]*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved)?"
)
_LIST_MARKER = r"(?:[0-9]{1,2}[.)]|[a-z]\))(?=[ \t])"
_IGNORED_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n©]*+(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
_PUNCTUATION = r"[^a-z\n&\p{L}\p{N}]++"

# The canonical text on either side of the copyright holder's name in the BSD non-endorsement clause.
_BEFORE_HOLDER = "neitherthenameof"
_AFTER_HOLDER = "northenamesof"


def canonicalise_lines(text: Column) -> Column:
    """Reduce text to its canonical letters and digits, preserving line breaks."""
    lowered = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    stripped = F.regexp_replace(
        F.regexp_replace(lowered, _IGNORED_LINE_PREFIX, "\n"), _PUNCTUATION, ""
    )
    spellings = EQUIVALENT_SPELLINGS.items()
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        spellings,
        stripped,
    )


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue. Each row has either a ``text`` or a ``canonical_sha256``."""
    rows = [
        {"licence": licence, "text": text} for licence, text in iter_licence_texts()
    ]
    for licence, digests in LONG_LICENCE_DIGESTS.items():
        rows += ({"licence": licence, "canonical_sha256": digest} for digest in digests)
    return create_literal_df(
        spark, rows, "licence string, text string, canonical_sha256 string"
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<licence>.txt`` files, the layout used by the SPDX licence list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return files.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("licence", "text")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and individual lines against a catalogue of ``licence`` and ``text``.

    The catalogue may also have a ``canonical_sha256`` column for digest-only entries.

    Returns one row per input row, including duplicates and rows with a null id:

    - ``doc_id`` and ``canonical_sha256``, the digest of the full text;
    - ``whole_text_licence``, the licence matching the full text, or null;
    - ``licences``, the sorted licences matching the full text or any line, and their count
      ``n_licences``.

    Null text is treated as empty, and text with no letters or digits matches nothing. If catalogue entries share a
    digest, the licence name that sorts first is used.
    """
    lookup = _build_digest_lookup(
        default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lookup = lookup.hint(
        "broadcast" if lookup.count() <= MAX_BROADCAST_DIGESTS else "rebalance"
    )

    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        canonicalise_lines(F.col("text")).alias("lines"),
    )
    full_text_and_lines = F.array_prepend(
        F.array_remove(F.split("lines", "\n"), ""),
        _canonicalise_full_text(F.col("lines")),
    )
    parts = texts.select(
        "doc_id", "version", F.posexplode(full_text_and_lines).alias("part", "wording")
    )
    joined = (
        parts.withColumn("digest", F.sha2("wording", 256))
        .drop("wording")
        .join(lookup, "digest", "left")
    )

    is_full_text = F.col("part") == 0
    doc_licences = joined.where(is_full_text | F.col("licence").isNotNull()).groupBy(
        "doc_id", "version"
    )
    doc_licences = doc_licences.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
        F.max(F.when(is_full_text, F.col("licence"))).alias("whole_text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.count_if(is_full_text).alias("copies"),
    )
    with_duplicates = doc_licences.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.drop("version", "copies", "copy").withColumn(
        "n_licences", F.size("licences")
    )


def _canonicalise_full_text(lines: Column) -> Column:
    full_text = F.replace(lines, F.lit("\n"), F.lit(""))
    return F.regexp_replace(
        full_text,
        f"{_BEFORE_HOLDER}.{{1,80}}?{_AFTER_HOLDER}",
        _BEFORE_HOLDER + _AFTER_HOLDER,
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    digest = F.sha2(
        F.nullif(_canonicalise_full_text(canonicalise_lines(F.col("text"))), F.lit("")),
        256,
    )
    if "canonical_sha256" in catalogue.columns:
        digest = F.coalesce(digest, F.lower("canonical_sha256"))
    return (
        catalogue.groupBy(digest.alias("digest"))
        .agg(F.min("licence").alias("licence"))
        .dropna()
    )
