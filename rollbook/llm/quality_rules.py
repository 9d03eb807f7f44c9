"""Rule-based quality filtering with a per-document failure bitmask.

Texts are scanned once. The metrics table stores each document's measurements and one bit per failed rule, so switching
policies or measuring a rule's impact needs only bitwise operations on a narrow table.

Every input row produces a metrics row, including duplicates and rows with a null id. Null or empty text has all-zero
metrics and fails ``too_few_words``. Lines and word windows are compared by 64-bit hashes.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import unique_column_name
from rollbook.llm.ragged import Ragged, isin_sorted
from rollbook.llm.steps import save_result
from rollbook.llm.tokens import (
    hash_spans,
    in_range,
    is_whitespace,
    lower_ascii,
    make_text_udf,
    find_marked_spans,
    to_utf8_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Common English insults. Pass a custom list for other languages or stricter filtering.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_exclamations",
    "n_abusive_words",
)

# Failure predicate for each rule. Order determines the bit positions in stored metrics, so add new rules at the end.
RULES = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 20 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "echoed_words": lambda m: 100 * m.n_echo_words > 30 * m.n_words,
    "capitals": lambda m: m.n_upper > m.n_lower,
    "digits": lambda m: 100 * m.n_digits > 50 * m.word_chars,
    "exclamations": lambda m: 100 * m.n_exclamations > 30 * m.n_words,
    "abuse": lambda m: (m.n_abusive_words >= 2) & (500 * m.n_abusive_words > m.n_words),
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules used to reject documents. Published versions must not change."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
WELL_FORMED_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbols",
        "repeated_lines",
        "echoed_words",
        "capitals",
        "digits",
        "exclamations",
    ),
)
STANDARD_POLICY = QualityPolicy(3, (*WELL_FORMED_POLICY.rules, "abuse"))


def build_quality_metrics(
    docs: DataFrame,
    path: str | None = None,
    abusive_words: Collection[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Write ``doc_id``, the metrics and ``failure_bits`` to ``path`` (default: scratch space) and return them."""
    measured = docs.select(
        "doc_id", _measurements_column(abusive_words).alias("measured")
    )
    metrics = measured.select(
        "doc_id", "measured.*", _failure_bits(F.col("measured")).alias("failure_bits")
    )
    if path is None:
        return save_result(metrics, "quality-ledger")
    metrics.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the metrics table."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words whose outcome depends on it alone.

    The latter would be retained by disabling an ``enforced`` rule, or dropped by enabling an unenforced one.
    ``fails_with`` is a bitmask of the other rules that fail alongside this one on any document. Empty input returns
    no rows.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    other_failures = F.col("failure_bits").bitwiseAND(F.bitwise_not("bit"))
    is_sole_failure = fails_rule & policy.keeps(other_failures)
    return (
        bitmask_counts.select("*", F.inline(rules))
        .groupBy("rule", (~policy.keeps(F.col("bit"))).alias("enforced"))
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(F.when(is_sole_failure, F.col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(F.when(is_sole_failure, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            F.bit_or(F.when(fails_rule, other_failures).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )


def drop_rejected(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    abusive_words: Collection[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Failure bits are computed inline, which avoids a shuffle."""
    metrics_col = unique_column_name(docs, "measured")
    with_metrics = docs.withColumn(metrics_col, _measurements_column(abusive_words))
    return with_metrics.where(policy.keeps(_failure_bits(F.col(metrics_col)))).drop(
        metrics_col
    )


def _failure_bits(metrics: Column) -> Column:
    bits = (
        F.when(predicate(metrics), RULE_BITS[name]).otherwise(0).cast("long")
        for name, predicate in RULES.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _measurements_column(abusive_words: Collection[str]) -> Column:
    abusive = np.sort(
        _hash_normalised_words(
            to_utf8_bytes(pa.array(list(abusive_words), pa.string()))
        ).values
    )
    fields = ", ".join(f"{name} long" for name in MEASUREMENTS)
    return make_text_udf(partial(_measure_batch, abusive), f"struct<{fields}>")("text")


def _measure_batch(abusive: np.ndarray, batch: pa.Array) -> pa.Array:
    texts = to_utf8_bytes(batch)
    data = texts.values
    whitespace = is_whitespace(data)
    word_spans = find_marked_spans(texts, ~whitespace)
    line_spans = find_marked_spans(texts, data != ord("\n"))
    words = hash_spans(texts, word_spans)
    words_before = partial(np.searchsorted, word_spans.starts)
    lines = hash_spans(texts, line_spans).where(
        words_before(line_spans.ends) > words_before(line_spans.starts)
    )
    normalised_words = _hash_normalised_words(texts)
    columns = {
        "n_words": words.lengths,
        "word_chars": texts.lengths - texts.count(whitespace | (data & 0xC0 == 0x80)),
        "n_symbols": texts.count(
            np.any([data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": lines.lengths - lines.sets().lengths,
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": lines.lengths,
        "n_echo_words": words.count(np.diff(_salt_hashes_by_text(words)) == 0),
        "n_upper": texts.count(in_range(data, "A", "Z")),
        "n_lower": texts.lengths - texts.count(~in_range(data, "a", "z")),
        "n_digits": texts.count(in_range(data, "0", "9")),
        "n_exclamations": texts.count(data == ord("!")),
        "n_abusive_words": normalised_words.count(
            np.isin(normalised_words.values, abusive)
        ),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in MEASUREMENTS], MEASUREMENTS
    )


def _hash_normalised_words(texts: Ragged) -> Ragged:
    """Hash each word, ignoring ASCII case and punctuation."""
    lowercased = lower_ascii(texts)
    return hash_spans(
        lowercased,
        find_marked_spans(
            lowercased,
            in_range(lowercased.values, "a", "z") | (lowercased.values > 127),
        ),
    )


def _salt_hashes_by_text(hashes: Ragged) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same text."""
    return hashes.values + hashes.owners.astype(np.uint64)


def _count_words_in_repeated_windows(words: Ragged) -> np.ndarray:
    windows = words.ngrams(REPEAT_WINDOW)
    keys = _salt_hashes_by_text(windows)
    sorted_keys = np.sort(keys)
    duplicates = np.flatnonzero(
        isin_sorted(
            keys, np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        )
    )
    window_starts = (
        duplicates + (words.offsets - windows.offsets)[windows.owners[duplicates]]
    )
    covered = np.zeros(len(words.values), bool)
    for shift in range(REPEAT_WINDOW):
        covered[window_starts + shift] = True
    return words.count(covered)
