"""File sinks.

Text sinks write one line per row.  CSV is standard, headerless CSV: fields
holding a comma, double quote or line break are quoted with doubled inner
quotes, nothing is trimmed, a null is an empty unquoted field and an empty
string is "".  Parquet sinks take a codec and optionally a row-group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Codecs accepted for Parquet output, by lower-case name.
PARQUET_CODECS = {"none": "none", "uncompressed": "none", "snappy": "snappy", "gzip": "gzip"}

CSV_WRITE_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field is null and a quoted one the empty
# string: the null marker is a text that no written field can equal.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000null\u0000",
                    "emptyValue": ""}
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def normalize_codec(codec: str | None) -> str:
    """Spark's name for a codec given in any case; unknown names raise ValueError."""
    name = (codec or "none").strip().lower()
    if name not in PARQUET_CODECS:
        raise ValueError(f"unknown Parquet codec {codec!r}; use one of none, snappy, gzip")
    return PARQUET_CODECS[name]


def write_parquet(df: DataFrame, path: str, codec: str | None = "none", *,
                  partition_by: list[str] | None = None, row_group_bytes: int | None = None,
                  mode: str = "errorifexists") -> None:
    """Write Parquet under a codec, optionally partitioned and with a row-group size."""
    writer = df.write.mode(mode).option("compression", normalize_codec(codec))
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(int(row_group_bytes)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(df: DataFrame, line_col: str, path: str, *,
                     partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """One text line per row; partition columns become ``name=value`` folders."""
    cols = [F.col(line_col).alias("value"), *(partition_by or [])]
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def _as_text(field: T.StructField) -> Column:
    c, t = F.col(field.name), field.dataType
    if isinstance(t, (T.ArrayType, T.StructType, T.MapType, T.VariantType)):
        return F.to_json(c)
    if isinstance(t, T.BinaryType):
        return F.base64(c)
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: nested values as JSON, binary as base64, timestamps ISO-8601."""
    return df.select(*[_as_text(f).alias(f.name) for f in df.schema.fields])


def write_exact_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless standard CSV in schema order, every value kept as text."""
    csv_text_columns(df).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_exact_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read files written by ``write_exact_csv`` back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
