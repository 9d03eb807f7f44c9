"""The landing zone, which stores every delivered row as CSV, partitioned by ``processing_date``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rollbook.functions.csv_text import NONCHARACTER_SENTINEL
from rollbook.operators.cleaning import cast_to_schema, to_string_schema
from rollbook.operators.frames import create_small_df
from rollbook.sources.file_streams import create_file_stream_reader
from rollbook.sources.files import Location

PARTITION_COLUMN = "processing_date"

# Spark's CSV writer trims whitespace by default.
_WRITE_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". To tell them apart on read, nullValue must match neither.
_READ_OPTIONS = {"header": True, "nullValue": NONCHARACTER_SENTINEL}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_MULTILINE_WRITE_OPTIONS = {"maxRecordsPerFile": 100_000}
_MULTILINE_READ_OPTIONS = {"multiLine": True, "lineSep": "\n"}


class LandingFolder:
    """A landing folder for rows of ``schema``, written either by batch jobs or by a single stream.

    Values round-trip unchanged. Set ``multiline`` if they can contain line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        multiline: bool = False,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._columns = [*schema.names, PARTITION_COLUMN]
        # Only streaming writes populate ``extract_name``; it is null in rows written by batch jobs.
        self._file_schema = (
            to_string_schema(schema)
            .add("extract_name", "string")
            .add(PARTITION_COLUMN, "date")
        )
        self._read_options = _READ_OPTIONS | (
            _MULTILINE_READ_OPTIONS if multiline else {}
        )
        self._write_options = _WRITE_OPTIONS | (
            _MULTILINE_WRITE_OPTIONS if multiline else {}
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._write(df, "append")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``, committing once all rows are written."""
        self._write(df, "overwrite")

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once, including its ``extract_name``."""
        writer = (
            df.select(*self._file_schema.names)
            .writeStream.format("csv")
            .partitionBy(PARTITION_COLUMN)
        )
        return writer.options(path=self._folder.uri, **self._write_options)

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        partitions = [name.partition("=") for name in self._folder.names()]
        return [
            date.fromisoformat(value)
            for column, _, value in partitions
            if column == PARTITION_COLUMN
        ]

    def read_text(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given date partitions (default: all) as strings, without listing files in other partitions."""
        available_days = self.days()
        selected_days = (
            available_days
            if days is None
            else sorted(set(days).intersection(available_days))
        )
        if not selected_days:
            return create_small_df(self._spark, [], self._file_schema)
        reader = self._spark.read.schema(self._file_schema).options(
            basePath=self._folder.uri, **self._read_options
        )
        if self._is_filled_by_stream():
            # Read from the root so Spark uses the sink's metadata log to exclude files from failed batches.
            return reader.csv(self._folder.uri).where(
                F.col(PARTITION_COLUMN).isin(selected_days)
            )
        return reader.csv(
            [f"{self._folder.uri}/{PARTITION_COLUMN}={day}" for day in selected_days]
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given date partitions and cast them to the schema. Values that cannot be cast become null."""
        return self._typed(self.read_text(days))

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream rows from new files, cast to the schema."""
        reader = create_file_stream_reader(
            self._spark, self._file_schema, max_files_per_batch
        )
        return self._typed(reader.options(**self._read_options).csv(self._folder.uri))

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        return cast_to_schema(raw_df.drop("extract_name"), self._schema)

    def _write(self, df: DataFrame, mode: str) -> None:
        if self._is_filled_by_stream():
            raise ValueError(
                f"{self._folder.uri} is filled by a stream, whose readers would not see these rows"
            )
        writer = (
            _encode_infinity(df.select(*self._columns))
            .write.partitionBy(PARTITION_COLUMN)
            .mode(mode)
        )
        writer.options(partitionOverwriteMode="dynamic", **self._write_options).csv(
            self._folder.uri
        )

    def _is_filled_by_stream(self) -> bool:
        return (self._folder / "_spark_metadata").exists()


def _encode_infinity(df: DataFrame) -> DataFrame:
    """Encode infinity as ``1e999``, which overflows to infinity on read. The feed format has no infinity literal."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {
            name: F.expr(f"replace(string(`{name}`), 'Infinity', '1e999')")
            for name in double_columns
        }
    )
