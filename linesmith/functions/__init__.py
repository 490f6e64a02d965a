"""Column expressions shared by the readers and renderers.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from linesmith.functions.parse import (
    decimal_or_null,
    int_or_null,
    is_plain_decimal,
    is_plain_int,
    long_or_null,
    ymd_date_or_null,
)
from linesmith.functions.render import java_double_text
from linesmith.functions.text import field, split_fields, strip_trailing, trim_control, trim_spaces

__all__ = [
    "decimal_or_null",
    "field",
    "int_or_null",
    "is_plain_decimal",
    "is_plain_int",
    "java_double_text",
    "long_or_null",
    "split_fields",
    "strip_trailing",
    "trim_control",
    "trim_spaces",
    "ymd_date_or_null",
]
