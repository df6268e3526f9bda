"""Lenient casts for raw string columns: malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats per type. Spark's casts alone would also accept control characters or year 02024.
INTEGER = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
LOOSE_NUMBER_PATTERN = r"[\w.+-]+"
DATE_PATTERN = r"\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?"


def to_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(text != "", text)


def to_int(text: Column) -> Column:
    """Parse a signed 32-bit integer; '4.0' is treated as malformed."""
    return _cast_if_matches(text, INTEGER, "int")


def to_price(text: Column) -> Column:
    """Parse a decimal number (with optional sign and exponent), NaN or Infinity as a double."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def to_double(text: Column) -> Column:
    """Parse a decimal or hex number (optional d/f suffix), NaN, Inf or Infinity, ignoring case."""
    return _cast_if_matches(text, LOOSE_NUMBER_PATTERN, "double")


def to_date(text: Column) -> Column:
    """Parse a year, year-month or date. Missing parts default to 1; time and zone are ignored."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"(?s)\A\s*(?:{pattern})\s*\z"), text.try_cast(data_type))
