"""Strict parsing of numbers and dates from text fields.

A value parses only when the whole trimmed text has the expected shape, so
'12.5.1', '1e2', 'oops' or '' never become numbers, and a bare year or an
impossible calendar date never becomes a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.text import trim_spaces

# Base-10 integer with an optional sign.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  No exponent, no NaN or Infinity.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
YMD_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Characters an integer or a plain decimal may contain.  Checking the
# character set and letting the cast reject misplaced signs or points gives
# the same answers as the patterns above, without a regular expression.
_INT_CHARS = "0123456789+-"
_DECIMAL_CHARS = "0123456789.+-"


def is_plain_int(text: Column) -> Column:
    """True where the text is a base-10 integer with an optional sign."""
    return text.rlike(INT_PATTERN)


def is_plain_decimal(text: Column) -> Column:
    """True where the text is a plain decimal number (no exponent, NaN or Infinity)."""
    return text.rlike(DECIMAL_PATTERN)


def _whole_number(text: Column, sql_type: str) -> Column:
    t = trim_spaces(text)
    return F.when(F.translate(t, _INT_CHARS, "") == "", t.try_cast(sql_type))


def int_or_null(text: Column) -> Column:
    """32-bit integer of a space-trimmed field, null when malformed or out of range."""
    return _whole_number(text, "int")


def long_or_null(text: Column) -> Column:
    """64-bit integer of a space-trimmed field, null when malformed or out of range."""
    return _whole_number(text, "bigint")


def decimal_or_null(text: Column) -> Column:
    """Double of a space-trimmed plain decimal field, null when malformed.

    Only digits, '.', '+' and '-' may appear (no exponent, NaN, Infinity or
    type suffix); the cast then rejects any malformed arrangement of them
    ('12.5.1', '+-1', '-', '').
    """
    t = trim_spaces(text)
    only_decimal_chars = F.translate(t, _DECIMAL_CHARS, "") == ""
    return F.when(only_decimal_chars, t.try_cast("double"))


def ymd_date_or_null(text: Column) -> Column:
    """Date of a space-trimmed 'yyyy-M-d' field, null unless a real calendar date."""
    t = trim_spaces(text)
    return F.when(t.rlike(YMD_PATTERN), t.try_cast("date"))
