"""Audits of incoming extract files, using the tables that ``catalogue`` maintains for the drop folder."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.enrolment import (
    BRONZE,
    DIM_COURSE,
    DIM_STUDENT,
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    FACT,
    KEY_COLUMNS,
    SILVER,
    STANDARD_RULES,
)
from rollbook.functions.csv_text import (
    field_count,
    field_value,
    is_blank,
    split_raw_fields,
)
from rollbook.functions.parsing import (
    INFERRED_TYPES,
    narrowest_type_index,
    parse_as,
    parse_date,
)
from rollbook.operators.cleaning import cast_to_schema, parse_csv_lines
from rollbook.operators.dedupe import dedupe_by_key
from rollbook.plans.layers import DATE_COLUMNS, drop_columns_after, is_valid
from rollbook.plans.loads.catalogue import EXTRACT_FILES, EXTRACT_LINES, LOAD_RUNS
from rollbook.plans.loads.ingest import MIN_ROWS
from rollbook.sources.lakehouse import Lakehouse


def file_pickup_audit(
    spark: SparkSession, tables_dir: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Report each file's ingestion outcome and the number of runs whose time window included it.

    The ``outcome`` is missed, empty, too_short, landed_again or landed. A file is missed when it arrives after the
    last run of its day, because the next day's window starts at midnight.
    """
    lake = Lakehouse(spark, tables_dir)
    files = lake.read(EXTRACT_FILES)
    in_window = (F.to_date("modified_at") == F.to_date("started_at")) & (
        F.col("modified_at") < F.col("started_at")
    )
    runs_per_file = (
        files.join(lake.read(LOAD_RUNS), in_window, "left")
        .groupBy("file_id", "file_name")
        .agg(
            F.count("run_id").alias("runs_seen"),
            F.min_by("run_id", F.struct("started_at", "run_id")).alias("first_run_id"),
        )
    )
    run_count = F.col("runs_seen")
    row_count = F.coalesce("count", F.lit(0))
    outcome = (
        F.when(run_count == 0, "missed")
        .when(row_count == 0, "empty")
        .when(row_count < min_rows, "too_short")
        .when(run_count > 1, "landed_again")
        .otherwise("landed")
    )
    return runs_per_file.join(
        _read_data_lines(lake).groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_id",
        "file_name",
        row_count.alias("data_rows"),
        "runs_seen",
        "first_run_id",
        outcome.alias("outcome"),
        F.when(row_count >= min_rows, row_count * run_count)
        .otherwise(0)
        .alias("landed_rows"),
    )


def extract_structure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each file's header and count its rows with too few or too many fields.

    The loads map fields by position, so a reordered header silently puts values in the wrong columns.
    """
    lake = Lakehouse(spark, tables_dir)
    expected_names = F.lit(EXTRACT_COLUMNS)
    expected_count = len(EXTRACT_COLUMNS)
    header_names = _parse_header_names()
    is_header_missing = is_blank(F.col("header_line"))
    header_state = (
        F.when(is_header_missing, "absent")
        .when(header_names == expected_names, "ok")
        .when(F.array_sort(header_names) == F.array_sort(expected_names), "reordered")
        .otherwise("different")
    )
    first_mismatch = F.array_position(
        F.zip_with(header_names, expected_names, F.equal_null), False
    ).cast("int")
    row_counts = (
        _read_data_lines(lake)
        .select("file_id", field_count(F.col("line_text")).alias("fields"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_rows"),
            F.count_if(F.col("fields") < expected_count).alias("short_rows"),
            F.count_if(F.col("fields") > expected_count).alias("long_rows"),
        )
    )
    return (
        lake.read(EXTRACT_FILES)
        .select(
            "file_id",
            header_state.alias("header_state"),
            F.when(~is_header_missing & (first_mismatch > 0), first_mismatch).alias(
                "first_bad_position"
            ),
        )
        .join(row_counts, "file_id", "left")
        .fillna(0, ["data_rows", "short_rows", "long_rows"])
    )


def infer_extract_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each file, to detect type drift."""
    lake = Lakehouse(spark, tables_dir)
    files = lake.read(EXTRACT_FILES).where(~is_blank(F.col("header_line")))
    headers = _explode_with_position(
        files,
        F.transform(split_raw_fields(F.col("header_line")), field_value),
        "column_name",
    )
    max_field_count = headers.agg(F.max("field_position")).first()[0] or 1
    raw_schema = StructType(
        [
            StructField(f"field_{offset}", StringType())
            for offset in range(max_field_count)
        ]
    )
    field_types = (
        _explode_with_position(
            parse_csv_lines(_read_data_lines(lake), "line_text", raw_schema),
            F.array(*raw_schema.names),
            "value",
        )
        .where(F.isnotnull("value"))
        .groupBy("file_id", "field_position")
        .agg(
            F.max(narrowest_type_index(F.col("value"))).alias("type_index"),
            F.count("*").alias("value_count"),
        )
    )
    return headers.join(field_types, ["file_id", "field_position"], "left").select(
        *headers.columns,
        F.coalesce(
            F.get(F.lit(list(INFERRED_TYPES)), "type_index"), F.lit("string")
        ).alias("inferred_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def read_extract_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each data line into a typed row with its line and file ids. A malformed value nulls only that field."""
    lines = _read_data_lines(Lakehouse(spark, tables_dir))
    return cast_to_schema(
        parse_csv_lines(lines, "line_text", EXTRACT_SCHEMA), EXTRACT_SCHEMA
    )


def read_extract_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse data lines like ``read_extract_typed``, but map fields by header name to handle reordered columns.

    A column missing from the header (because it was renamed or the file has no header, for example) falls back to
    its default position. If the header assigns that position to another expected column, the missing column is null.
    """
    lake = Lakehouse(spark, tables_dir)
    header_names = F.col("names")
    expected_names = F.lit(EXTRACT_COLUMNS)

    def resolve_offset(name: Column, default_offset: Column) -> Column:
        is_unused = ~F.coalesce(
            F.array_contains(expected_names, F.get(header_names, default_offset)),
            F.lit(False),
        )
        return F.when(
            F.array_contains(header_names, name),
            F.array_position(header_names, name).cast("int") - 1,
        ).when(is_unused, default_offset)

    headers = lake.read(EXTRACT_FILES).withColumn("names", _parse_header_names())
    layouts = headers.select(
        "file_id", F.transform(expected_names, resolve_offset).alias("offsets")
    )
    reordered_layouts = layouts.where(
        F.col("offsets") != F.lit(list(range(len(EXTRACT_COLUMNS))))
    )
    line, fields = F.col("line_text"), F.col("fields")
    reordered_line = F.array_join(
        F.transform("offsets", lambda offset: F.get(fields, offset)),
        ",",
        null_replacement="",
    )
    lines = (
        _read_data_lines(lake)
        .join(reordered_layouts, "file_id", "left")
        .withColumn("fields", F.when(F.isnotnull("offsets"), split_raw_fields(line)))
        .select(
            "line_id",
            "file_id",
            F.when(fields.isNull(), line).otherwise(reordered_line).alias("line_text"),
        )
    )
    return cast_to_schema(
        parse_csv_lines(lines, "line_text", EXTRACT_SCHEMA), EXTRACT_SCHEMA
    )


def extract_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values that the loads silently parse to null, per file and column, with the minimum as an example.

    Once defaults are applied, these values are indistinguishable from values that were missing in the source.
    """
    raw_df = parse_csv_lines(
        _read_data_lines(Lakehouse(spark, tables_dir)), "line_text", EXTRACT_SCHEMA
    )
    numeric_fields = [
        field for field in EXTRACT_SCHEMA if field.dataType != StringType()
    ]
    parsed_cols = {
        field.name: parse_as(F.col(field.name), field.dataType)
        for field in numeric_fields
    }
    parsed_cols |= {
        name: parse_date(F.col(name), STANDARD_RULES.date_format)
        for name in DATE_COLUMNS
    }
    unparsed_df = raw_df.withColumns(
        {
            name: F.when(value.isNull(), F.col(name))
            for name, value in parsed_cols.items()
        }
    )
    failures = unparsed_df.select(
        "file_id",
        F.explode(F.map_from_arrays(F.lit(list(parsed_cols)), F.array(*parsed_cols))),
    )
    return (
        failures.where(F.isnotnull("value"))
        .groupBy("file_id", F.col("key").alias("column_name"))
        .agg(F.count("*").alias("failed_values"), F.min("value").alias("example"))
    )


def resent_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return files whose data rows duplicate those of an earlier file, ignoring row order.

    Upserts are unconditional, so loading such a file reverts enrolments to a stale state. Files are compared by
    row count and by a sum of 96-bit row hashes, which can be aggregated in parallel across any number of tasks.
    """
    lake = Lakehouse(spark, tables_dir)
    row_hash = F.sha2("line_text", 256)
    hash_parts = [
        F.conv(F.substring(row_hash, start, 12), 16, 10).cast("decimal(28)")
        for start in (1, 13)
    ]
    fingerprint = F.struct(F.count("*").alias("data_rows"), *map(F.sum, hash_parts))
    files = (
        _read_data_lines(lake)
        .groupBy("file_id")
        .agg(fingerprint.alias("content"))
        .join(lake.read(EXTRACT_FILES), "file_id")
    )
    content_window = Window.partitionBy("content").orderBy("modified_at", "file_id")
    return files.select(
        "file_id",
        "file_name",
        "content.data_rows",
        F.first("file_id").over(content_window).alias("original_file_id"),
        F.date_diff("modified_at", F.first("modified_at").over(content_window)).alias(
            "days_later"
        ),
    ).where("file_id <> original_file_id")


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the row count each layer would have after a full refresh from all extract lines, without writing data."""
    extract_df = drop_columns_after(
        read_extract_typed(spark, tables_dir).drop("line_id", "file_id"),
        "completion_date",
    )
    bronze_df = dedupe_by_key(extract_df, KEY_COLUMNS).select(
        *KEY_COLUMNS, is_valid().alias("valid")
    )
    is_valid_row = F.col("valid")
    table_counts = bronze_df.agg(
        F.count("*").alias(BRONZE.name),
        F.count_if(is_valid_row).alias(SILVER.name),
        F.count_distinct(F.when(is_valid_row, F.col("student_id"))).alias(
            DIM_STUDENT.name
        ),
        F.count_distinct(F.when(is_valid_row, F.col("course_id"))).alias(
            DIM_COURSE.name
        ),
        F.count_if(is_valid_row).alias(FACT.name),
    )
    raw_counts = extract_df.agg(
        F.lit("raw").alias("layer_name"), F.count("*").alias("row_count")
    )
    return raw_counts.unionByName(
        table_counts.unpivot([], table_counts.columns, "layer_name", "row_count")
    )


def _read_data_lines(lake: Lakehouse) -> DataFrame:
    return lake.read(EXTRACT_LINES).where(~is_blank(F.col("line_text")))


def _parse_header_names() -> Column:
    header = F.translate("header_line", string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(
        split_raw_fields(header),
        lambda field: F.coalesce(field_value(field), F.lit("")),
    )


def _explode_with_position(rows: DataFrame, values: Column, name: str) -> DataFrame:
    exploded_df = rows.select("file_id", F.posexplode(values).alias("offset", name))
    return exploded_df.select(
        "file_id", (F.col("offset") + 1).alias("field_position"), name
    )
