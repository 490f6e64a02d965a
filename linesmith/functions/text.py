"""Trimming and splitting of raw text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: space and all ASCII control characters, tab,
# carriage return and line feed included.
_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_control(col: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, CR, spaces...)."""
    return F.trim(_c(col), F.lit(_CONTROL_CHARS))


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(_c(col))


def strip_trailing(col: Column | str, delimiter: str) -> Column:
    """Drop every trailing occurrence of a one-character delimiter."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    return F.rtrim(_c(col), F.lit(delimiter))


def split_fields(col: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields (no quoting rules)."""
    return F.split(_c(col), re.escape(delimiter), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line is shorter."""
    return F.get(fields, index)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
