"""Parse raw strings into typed values. Missing or malformed input yields null instead of an error.

Spark's casts alone are both too lenient (they accept ``2024-03`` as a date and ignore tabs around a
number) and too strict (they reject ``12.0`` as an integer), so each cast is guarded by a regex.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The date range of nanosecond timestamps. Out-of-range dates are typos or placeholders.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

_ISO_DATE_PATTERN = r"r'\A\d{4}-\d\d-\d\d\z'"
_PLAIN_INTEGER_PATTERN = r"r'\A\d{1,9}\z'"
_PLAIN_DECIMAL_PATTERN = r"r'\A-?\d{1,18}+\.?\d{0,18}+\z'"
_NUMBER_PATTERN = r"r'\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z'"

# Regex for each supported date format token.
_DATE_TOKEN_PATTERNS = {
    "yyyy": r"\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"([01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def is_missing(column: str) -> Column:
    """Check whether a string is null, empty or exactly a null marker. Whitespace is not missing."""
    return F.expr(_is_missing_sql(column))


def parse_column(column: str, data_type: DataType) -> Column:
    """Parse a raw column as a string, date, integer or decimal, returning null if invalid.

    Dates must use ``yyyy-MM-dd``. Numbers may have a sign, a fraction, an exponent and surrounding
    spaces; they are rounded half away from zero and must then fit ``data_type``.
    """
    match data_type:
        case StringType():
            return F.expr(f"IF({_is_missing_sql(column)}, NULL, {column})")
        case DateType():
            return F.expr(_parse_date_sql(column))
        case IntegerType():
            return F.expr(_parse_integer_sql(column))
        case DecimalType():
            return F.expr(_parse_decimal_sql(column, data_type))
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")


def parse_date(column: str, date_format: str) -> Column:
    """Parse a date in exactly the given format, such as ``dd.MM.yyyy HH:mm``, or return null.

    Any time component is validated and then dropped. Non-letter characters match literally.
    """
    tokens = re.findall("|".join([*_DATE_TOKEN_PATTERNS, "."]), date_format, re.DOTALL)
    date_tokens = ("yyyy", "MM", "dd")
    has_unknown_token = any(
        token.isalpha() for token in set(tokens) - {*_DATE_TOKEN_PATTERNS, "T"}
    )
    if has_unknown_token or any(tokens.count(token) != 1 for token in date_tokens):
        raise ValueError(
            f"{date_format!r} needs yyyy, MM and dd once, and may have HH, mm and ss"
        )

    pattern = "".join(
        _DATE_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    date_parts = (
        f"substr({column}, {date_format.index(token) + 1}, {len(token)})"
        for token in date_tokens
    )
    iso_date = f"concat_ws('-', {', '.join(date_parts)})"
    return F.when(
        F.col(column).rlike(rf"\A{pattern}\z"), F.expr(_parse_date_sql(iso_date))
    )


def _is_missing_sql(column: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    return f"({column} IS NULL OR {column} IN ({markers}))"


def _parse_date_sql(column: str) -> str:
    return f"""
        CASE WHEN {column} BETWEEN '{EARLIEST_DATE}' AND '{LATEST_DATE}'
              AND {column} RLIKE {_ISO_DATE_PATTERN}
             THEN try_cast({column} AS date) END"""


def _parse_integer_sql(column: str) -> str:
    return f"""
        CASE WHEN {column} RLIKE {_PLAIN_INTEGER_PATTERN} THEN CAST({column} AS int)
             ELSE try_cast({_parse_number_fallback_sql(column, DecimalType(10, 0))} AS int) END"""


def _parse_decimal_sql(column: str, data_type: DecimalType) -> str:
    return f"""
        CASE WHEN {column} RLIKE {_PLAIN_DECIMAL_PATTERN}
             THEN try_cast({column} AS {data_type.simpleString()})
             ELSE {_parse_number_fallback_sql(column, data_type)} END"""


def _parse_number_fallback_sql(column: str, data_type: DecimalType) -> str:
    """The slow path. Values like ``1e-999999999`` are settled as doubles, without expansion."""
    target_type = data_type.simpleString()
    return f"""
        CASE WHEN NOT {column} RLIKE {_NUMBER_PATTERN} THEN NULL
             WHEN abs(try_cast({column} AS double)) < 1e-{data_type.scale + 1}
             THEN CAST(0 AS {target_type})
             ELSE try_cast({column} AS {target_type}) END"""
