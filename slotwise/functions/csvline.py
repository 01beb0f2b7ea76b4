"""Parsing one CSV line with built-in expressions.

A line is split at commas outside double quotes and surrounding quotes are
removed (Spark's own CSV parser, through ``from_csv``); nothing is trimmed and
an empty field is null. The field count, which ``from_csv`` does not expose,
is taken from a split on the same commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted part of a line. A line with an odd number of quotes is quoted up to
# its first one, so that only commas with an even number of quotes after them
# separate fields.
QUOTED = '"[^"]*+"'
UNPAIRED = '^[^"]*+"'

# Accepted time spellings: ISO date, 'T' or space, time with up to six fraction
# digits, optional 'Z' or numeric offset.
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:?\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"

# A decimal number with optional exponent; surrounding spaces are allowed.
NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


# A whole number; surrounding spaces are allowed.
WHOLE_SHAPE = r"^\s*[+-]?\d+\s*$"


def without_cr(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, "\r$", "")


def is_blank(line: Column) -> Column:
    """True for an empty (or spaces-only) line."""
    return F.trim(line) == ""


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line (commas outside double quotes, plus one)."""
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    paired = F.when(odd, F.regexp_replace(line, UNPAIRED, "x")).otherwise(line)
    return F.size(F.split(F.regexp_replace(paired, QUOTED, "x"), ",", -1))


def fields(line: Column, names: list[str]) -> Column:
    """A struct of the first ``len(names)`` fields as strings (extra ignored, missing null)."""
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, schema, {"mode": "PERMISSIVE"})


def parse_time(text: Column) -> Column:
    """TIMESTAMP from an accepted time spelling (UTC when no zone is given), else null."""
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(DATE_SHAPE), zoned.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """DOUBLE from a decimal number (spaces allowed) or the text NaN, else null."""
    return F.when(text.rlike(NUMBER_SHAPE), F.trim(text).try_cast("double")).when(
        F.trim(text) == "NaN", F.lit(float("nan"))
    )


def parse_as(text: Column, dtype: T.DataType) -> Column:
    """The text as a value of ``dtype``, or null where it is none.

    Times and decimal numbers are spelled as in readings files, whole numbers
    with digits only; other types are cast.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return parse_time(text)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return parse_number(text).cast(dtype)
    if isinstance(dtype, T.IntegralType):
        return F.when(text.rlike(WHOLE_SHAPE), F.trim(text).try_cast(dtype))
    return text.try_cast(dtype)
