"""Expressions for parsing CSV lines with an unknown number of fields.

Fields are comma-separated. A double-quoted field may contain commas and backslash-escaped quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Unicode noncharacter, used for reader options that must never match the input.
NONCHARACTER_SENTINEL = "\ufdd0"

# Possessive quantifiers keep matching iterative, so long fields cannot overflow the stack.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces. Such lines do not count as rows."""
    return line.isNull() | (F.ltrim(line) == "")


def field_count(line: Column) -> Column:
    """Count the fields in a line, including trailing empty fields."""
    unquoted = F.regexp_replace(line, rf'(?s)(?=")(?<![^,]){_QUOTED_FIELD_PATTERN}', "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )


def field_value(raw_field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unescaped = F.regexp_replace(raw_field, r'\A"|"\z|\\(["\\])', "$1")
    return F.when(
        ~raw_field.isin("", '""'),
        F.when(raw_field.startswith('"'), unescaped).otherwise(raw_field),
    )
