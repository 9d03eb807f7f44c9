"""Reader for the drop folder where the source system delivers its extracts."""

import re
from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.csv_text import NONCHARACTER_SENTINEL, is_blank
from rollbook.operators.cleaning import to_string_schema
from rollbook.operators.frames import create_small_df
from rollbook.sources.csv_files import CsvFiles, restore_skipped_rows
from rollbook.sources.file_streams import create_file_stream_reader
from rollbook.sources.files import Location


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


class DropFolder:
    """Reads extracts from a folder, optionally limited to files modified in ``[start, end)``.

    Each top-level entry is one extract: a CSV file, or a directory of CSV part files from a parallel export.
    Every file has a header, but fields are mapped to ``schema`` by position and read as raw strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        start: datetime | None = None,
        end: datetime | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = to_string_schema(schema)
        self._entry_pattern = (
            rf"^[^:]*:(?://[^/]*)?(?:/[^/]+){{{self._folder.depth}}}/([^/]+)"
        )
        window_options = {"timeZone": "UTC"}
        if start is not None:
            # Spark's modifiedAfter is exclusive, so subtract a microsecond to include start.
            window_options["modifiedAfter"] = (
                as_utc(start) - timedelta(microseconds=1)
            ).isoformat()
        if end is not None:
            window_options["modifiedBefore"] = as_utc(end).isoformat()
        self._files = CsvFiles(
            spark,
            self._folder.uri,
            schema,
            window_options,
            self._extract_name("_metadata.file_path"),
        )

    def row_counts(self) -> dict[str, int]:
        """Return the number of data rows in each extract, keyed by extract name."""
        return dict.fromkeys(self._extract_names(), 0) | self._files.row_counts

    def read(self, skip: Collection[str] = ()) -> DataFrame:
        """Read all extracts not in ``skip``, adding ``extract_name`` and the UTC modification date ``modified_on``."""
        df = self._files.rows(*self._origin())
        skipped_df = create_small_df(
            self._spark, [(name,) for name in skip], "extract_name string"
        )
        return df.join(skipped_df, "extract_name", "left_anti").select(*df.columns)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream every new file with the same columns as ``read``, ignoring the modification time window."""
        csv_reader = create_file_stream_reader(
            self._spark, self._schema, max_files_per_batch
        )
        line_reader = create_file_stream_reader(
            self._spark, StructType().add("value", "string"), max_files_per_batch
        )
        return restore_skipped_rows(
            csv_reader.csv(self._folder.uri, header=True, recursiveFileLookup=True),
            line_reader.text(self._folder.uri, recursiveFileLookup=True),
            *self._origin(),
        )

    def listing(self) -> DataFrame:
        """Return one row per extract: ``extract_name``, UTC ``modified_at`` and ``header_line`` (null if missing)."""
        headers_df = (
            self._files.lines.where(
                (F.col("_metadata.file_block_start") == 0) & ~is_blank(F.col("value"))
            )
            .select(
                "value",
                "_metadata.*",
                F.monotonically_increasing_id().alias("position"),
            )
            .groupBy(self._extract_name("file_path").alias("extract_name"))
            .agg(
                F.min_by("value", "position").alias("header_line"),
                F.unix_millis(F.max("file_modification_time")).alias(
                    "last_part_millis"
                ),
            )
        )
        modification_times = self._folder.modification_times()
        entries = [(name, modification_times[name]) for name in self._extract_names()]
        modified_millis = F.coalesce("last_part_millis", "entry_millis")
        return (
            create_small_df(
                self._spark, entries, "extract_name string, entry_millis long"
            )
            .join(headers_df, "extract_name", "left")
            .withColumn(
                "modified_at",
                F.timestamp_add(
                    "MILLISECOND", modified_millis, F.expr("TIMESTAMP_NTZ '1970-01-01'")
                ),
            )
            .select("extract_name", "modified_at", "header_line")
        )

    def lines(self) -> DataFrame:
        """Return every data row as unparsed ``line_text``, with its ``extract_name``."""
        reader = self._files.reader().options(
            header=True, sep=NONCHARACTER_SENTINEL, quote=""
        )
        raw_lines_df = reader.csv(self._folder.uri, "line_text string")
        return restore_skipped_rows(
            raw_lines_df, self._files.lines, *self._origin()
        ).drop("modified_on")

    def _origin(self) -> list[Column]:
        # Counting days from the epoch keeps the result independent of the session's time zone.
        epoch_day = F.floor(
            F.unix_seconds("_metadata.file_modification_time") / 86400
        ).cast("int")
        extract_name = self._extract_name("_metadata.file_path")
        return [
            extract_name.alias("extract_name"),
            F.date_from_unix_date(epoch_day).alias("modified_on"),
        ]

    def _extract_names(self) -> list[str]:
        return sorted(set(map(self._extract_of, self._files.lines.inputFiles())))

    def _extract_of(self, file_uri: str) -> str:
        return unquote(re.match(self._entry_pattern, file_uri)[1])

    def _extract_name(self, uri_column: str) -> Column:
        encoded_name = F.regexp_extract(uri_column, self._entry_pattern, 1)
        return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
