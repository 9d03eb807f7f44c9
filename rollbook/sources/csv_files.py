"""Readers for a CSV file, or a directory of CSV files, with a header row.

Lines that are empty or contain only spaces are not rows. Only Spark's CSV reader can drop each file's header while
keeping files splittable, but it also skips lines containing only tabs or other control characters. Those rows are
recovered with a text scan.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.csv_text import is_blank
from rollbook.operators.cleaning import cast_to_schema, to_string_schema


class CsvFiles:
    """Reader for the CSV files under ``path`` selected by ``options``, mapping fields to ``schema`` by position.

    ``group`` is an expression over ``_metadata`` used to group row counts. By default all files form a single group.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: Mapping[str, object] | None = None,
        group: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = to_string_schema(schema)
        self._options = {"recursiveFileLookup": True, **(options or {})}
        self._group = F.lit("all") if group is None else group

    @cached_property
    def lines(self) -> DataFrame:
        """All raw lines in a ``value`` column, including headers and blank lines."""
        return self.reader().text(self._path)

    @property
    def row_counts(self) -> dict[str, int]:
        """The data row count for each non-empty file group, computed without parsing fields."""
        return {stats.group: stats.rows for stats in self._census}

    def rows(self, *metadata_cols: Column) -> DataFrame:
        """Return the data rows as raw strings, followed by any ``metadata_cols`` expressions over ``_metadata``."""
        parsed = self.reader().csv(self._path, self._schema, header=True)
        if any(stats.invisible for stats in self._census):
            return restore_skipped_rows(parsed, self.lines, *metadata_cols)
        return parsed.select("*", *metadata_cols)

    def reader(self) -> DataFrameReader:
        return self._spark.read.options(**self._options)

    @cached_property
    def _census(self) -> list[Row]:
        per_file = self.lines.where(~is_blank(F.col("value"))).groupBy(
            self._group.alias("group"), "_metadata.file_path"
        )
        per_file = per_file.agg(
            F.count_if(_is_non_blank()).alias("visible"),
            F.count_if(~_is_non_blank()).alias("invisible"),
        )
        row_count = F.greatest(F.col("visible") - 1, F.lit(0)) + F.col("invisible")
        return (
            per_file.groupBy("group")
            .agg(F.sum(row_count).alias("rows"), F.sum("invisible").alias("invisible"))
            .collect()
        )


def restore_skipped_rows(
    parsed: DataFrame, lines: DataFrame, *metadata_cols: Column
) -> DataFrame:
    """Add back the rows skipped by the CSV reader, using a text scan of the same files.

    Skipped lines contain no delimiter, so the whole line goes into the first column.
    """
    control_char_lines = lines.where(~is_blank(F.col("value")) & ~_is_non_blank())
    skipped = control_char_lines.select(
        F.col("value").alias(parsed.columns[0]), *metadata_cols
    )
    return parsed.select("*", *metadata_cols).unionByName(
        skipped, allowMissingColumns=True
    )


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, check_header: bool = False
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position.

    An empty, missing or uncastable field becomes null without affecting the rest of the row. With ``check_header``,
    the read fails if a file's header does not match the schema's column names in order.
    """
    return cast_to_schema(
        CsvFiles(spark, path, schema, {"enforceSchema": not check_header}).rows(),
        schema,
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with header names and types inferred from all values, for exploring an unfamiliar extract.

    Load jobs never use this: inference turns the id ``007`` into 7, and one malformed value changes a column's type.
    """
    return spark.read.csv(path, header=True, inferSchema=True, recursiveFileLookup=True)


def _is_non_blank() -> Column:
    return F.col("value").rlike(r"[^\x00-\x20]")
