"""Row-level cleaning steps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.compare import any_null
from rollbook.functions.parsing import parse_as, parse_date


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all as nullable strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def parse_csv_lines(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace a column of CSV lines with the schema's columns as strings, matched by position."""
    parsed_fields = F.from_csv(column, to_string_schema(schema).simpleString())
    return df.withColumn(column, parsed_fields).select("*", f"{column}.*").drop(column)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types. Invalid values become null without affecting other values."""
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    return df.withColumns(
        {
            field.name: parse_as(F.col(field.name), field.dataType)
            for field in non_string_fields
        }
    )


def drop_missing_required(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings and NaN do not count as missing."""
    return df.where(~any_null(required_columns))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | int | float]
) -> DataFrame:
    """Fill null and NaN with each column's default, ignoring columns that are not in the DataFrame."""
    applicable_defaults = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(applicable_defaults) if applicable_defaults else df


def parse_dates(df: DataFrame, columns: Sequence[str], date_format: str) -> DataFrame:
    """Parse string columns as dates. Values that are not valid dates in ``date_format`` become null."""
    return df.withColumns(
        {name: parse_date(F.col(name), date_format) for name in columns}
    )
