"""Builders for small test corpora. All text is synthetic, including the PII and corrupted bytes."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import create_small_df

Doc = tuple[int | None, str | None]

_SYLLABLES = "an ber cho da el fin gu ha ist jo ké lam mü nor ov pe qui ras sel tü ul ven wo xa yel zo".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from random pseudo-words. Different seeds produce no long common substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(1, rng.getrandbits(32))
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string").repartition(2)


def create_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def items(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    return create_small_df(spark, rows, "item_id long, text string")


PASSAGE = generate_text(60, 1)

# Covers nulls, blanks, ties, duplicate rows and IDs, every UTF-8 character width, and texts longer than a task's slice.
EDGE_CASE_ROWS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE\n"),
    (6, PASSAGE),
    (6, PASSAGE),
    (6, generate_text(40, 2)),
    (None, PASSAGE),
    (None, generate_text(30, 3)),
    (None, None),
    (-7, f"{generate_text(25, 4)}\n\n{PASSAGE}\n{PASSAGE}\n"),
    (2**62, "É é 李 😀   \x00 a\x1cb " * 9),
    (8, "x" * 300_000),
    (9, "ha " * 40_000),
    (10, f"{generate_text(45_000, 5)} {PASSAGE}"),
    (11, "x" * 120),
]


def write_corpus(
    output_dir: Path,
    docs: list[Doc],
    benchmark: list[Doc] = (),
    labels: list[tuple] = (),
) -> str:
    """Write the three corpus tables as Parquet. Each document's source is derived from its length and may be null."""
    sources = ("web", None, "books")
    tables = {
        "documents": (
            pa.schema(
                {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
            ),
            [(doc_id, text, sources[len(text or "") % 3]) for doc_id, text in docs],
        ),
        "benchmark": (
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
            benchmark,
        ),
        "labels": (pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}), labels),
    }
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
