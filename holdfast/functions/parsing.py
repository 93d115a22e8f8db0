"""Strict parsing of exported strings into typed columns.

Null and empty strings are *missing*; other values that do not match their type are *malformed*.
Both become null. Spark's casts alone are too permissive (``NaN``, ``1d``, tabs around a number)
and incur exception overhead on every invalid value, so each cast is guarded by a regex.
"""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, ignoring surrounding spaces."""
    # Fast path: most counts and flags are one character long, which the cast validates on its own.
    return F.when(
        (F.octet_length(text) == 1) | text.rlike(_INTEGER_PATTERN), text.try_cast("int")
    )


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer using the same format as ``parse_int``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite double; sign, decimal point, exponent and surrounding spaces are optional."""
    number = text.try_cast("double")
    # Fast path: nearly every value is too short to overflow, so it is cast only once.
    return F.when(text.rlike(_SHORT_DECIMAL_PATTERN), number).when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(number)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict eight-digit ``yyyyMMdd`` format."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_compact_date(day: date) -> str:
    """Format a date as ``yyyyMMdd``, the inverse of ``parse_date``."""
    return day.isoformat().replace("-", "")


def parse_string(text: Column) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return F.when(text != "", text)


DATE_FORMATS = {"yyyyMMdd": parse_date, "yyyy-MM-dd": parse_iso_date}

_PARSERS = {
    "int": parse_int,
    "bigint": parse_bigint,
    "double": parse_double,
    "date": parse_date,
    "string": parse_string,
}


def parse(text: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``."""
    return _PARSERS[data_type](text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")
