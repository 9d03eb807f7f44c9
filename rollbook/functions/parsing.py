"""Strict parsing of input strings. Invalid values become null and never fail the job.

Spark's casts are more lenient than the feed's format: they read ``1d`` as a number and ``001/5/2023`` as a date.
Each parser therefore validates the format of the string first.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

# For strings containing only these characters, the casts accept exactly what the feed's format allows.
_INTEGER_CHARACTERS = string.digits + "+-"
_DECIMAL_CHARACTERS = string.digits + ".+-eE "

_DATE_PART_PATTERNS = {
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
}

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        text = F.when(_contains_only(text, _INTEGER_CHARACTERS), text)
    elif isinstance(data_type, FractionalType):
        text = F.when(_contains_only(text, _DECIMAL_CHARACTERS) | (text == "NaN"), text)
    return text.try_cast(data_type.simpleString())


def parse_date(text: Column, date_format: str) -> Column:
    """Parse ``text`` with a Spark date pattern, returning null unless the entire string is a valid date."""
    return F.when(
        text.rlike(_date_format_to_regex(date_format)), F.try_to_date(text, date_format)
    )


def narrowest_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent ``text``."""
    needs_64_bits = ~parse_as(text, LongType()).between(-(2**31), 2**31 - 1)
    return F.coalesce(
        needs_64_bits.cast("int"),
        F.when(parse_as(text, DoubleType()).isNull(), 3).otherwise(2),
    )


def _contains_only(text: Column, allowed_chars: str) -> Column:
    # Trimming is about eight times faster than a regex match.
    return F.ltrim(text, F.lit(allowed_chars)) == ""


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that enforces the width of a date pattern's numeric fields and leaves the rest to the parser."""
    tokens = [match.group() for match in re.finditer(r"([A-Za-z])\1*|.", date_format)]
    patterns = [
        _DATE_PART_PATTERNS.get(token, re.escape(token) if token in "/-., " else ".*")
        for token in tokens
    ]
    return rf"\A{''.join(patterns)}\z"
