"""Parsers for raw CSV fields.

A field is *missing* if it is null, empty or a common null marker. Any other field is *invalid* unless it matches the
format of its type. Each parser takes a column name and returns null for both missing and invalid values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and data tools. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
MAX_NAME_LENGTH = 255

# Spark's casts also accept exponents, partial dates, time zones and tabs, so validate the format first.
_INTEGER_PATTERN = "[+-]?[0-9]+(?:[.]0+)?"
_NUMBER_PATTERN = "[+-]?[0-9]+(?:[.][0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"


def is_missing(field: str) -> Column:
    """Return true where the field is null or one of ``MISSING_MARKERS``."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"{field} IS NULL OR {field} IN ({markers})")


def parse_id(field: str) -> Column:
    """Parse an ID as BIGINT. ``17``, ``017``, ``+17`` and ``17.0`` are equivalent; ``17.5`` is invalid."""
    return _parse_if_matches(
        field, _INTEGER_PATTERN, f"try_cast(substring_index({field}, '.', 1) AS BIGINT)"
    )


def parse_amount(field: str) -> Column:
    """Parse a decimal amount, rounding to the nearest cent with ties away from zero."""
    return _parse_if_matches(
        field, _NUMBER_PATTERN, f"try_cast({field} AS DECIMAL(18,2))"
    )


def parse_time(field: str) -> Column:
    """Parse a valid ISO date with an optional time of day and no time zone."""
    return _parse_if_matches(
        field,
        f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?",
        f"try_cast({field} AS TIMESTAMP_NTZ)",
    )


def parse_name(field: str) -> Column:
    """Return the name unchanged, or null if it is missing or longer than ``MAX_NAME_LENGTH``."""
    return F.when(
        ~is_missing(field),
        F.expr(f"IF(char_length({field}) <= {MAX_NAME_LENGTH}, {field}, NULL)"),
    )


def _parse_if_matches(field: str, pattern: str, cast_expr: str) -> Column:
    return F.expr(rf"IF({field} RLIKE r'^ *{pattern} *\z', {cast_expr}, NULL)")
