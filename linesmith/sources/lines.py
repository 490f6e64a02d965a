"""The raw line tables: one row per line of a delivered text file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Every raw line table has this layout; (file_name, line_no) is the input order.
LINE_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("line", StringType(), False),
])

PROVENANCE = ["line_id", "file_name", "line_no", "arrived_at"]

HEADER, VALID, REJECTED = "header", "valid", "rejected"


def table_path(base_dir: str, table: str) -> str:
    """Location of a table stored as ``<base_dir>/<table>.parquet``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw line table with its fixed schema (no schema inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_line_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The raw line table ``<base_dir>/<table>.parquet``, or the plain text files of ``<base_dir>/<table>``.

    The folder of text files is read where there is no Parquet table, so every
    job and query runs on either.  It is an error if neither exists.
    """
    path, folder = table_path(base_dir, table), f"{base_dir.rstrip('/')}/{table}"
    if not _exists(spark, path) and _exists(spark, folder):
        return read_text_files(spark, folder)
    return read_lines(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


class LineClassifier:
    """Labels each line header, valid or rejected and attaches its typed values.

    ``build`` returns the parser definition: ``prepare`` columns (e.g. the
    split fields) computed from the raw line in one or more successive
    stages, a ``header`` test, ``values`` (the typed columns) and ``checks``,
    (reason, failed) pairs whose first failure becomes the line's reason.
    Checks and values refer to earlier stages by column name.  Typed values
    are kept only on valid lines.

    The projections are evaluated in stages so each expression is computed
    once per line, and the parsed values leave through a one-row generator,
    so filters on them (such as "valid lines only") stay above it instead of
    being pushed down with every parsing expression copied into the filter.
    The columns are built once per Spark context and reused by every call.
    """

    def __init__(self, build):
        self._build = build
        self._context = None
        self._stages = None

    def __call__(self, lines: DataFrame) -> DataFrame:
        context = lines.sparkSession.sparkContext
        if self._context is not context:
            self._stages = self._compile(**self._build())
            self._context = context
        for projection in self._stages:
            lines = lines.select(*projection)
        return lines

    @staticmethod
    def _compile(prepare, header, checks, values):
        base = [F.col(c) for c in [*PROVENANCE, "line"]]
        stages, carried = [], []
        for stage in ([prepare] if isinstance(prepare, dict) else prepare):
            stages.append([*base, *[F.col(c) for c in carried], *[c.alias(n) for n, c in stage.items()]])
            carried = [*carried, *stage]
        is_header = header if header is not None else F.lit(False)
        parsed = F.struct(is_header.alias("_header"), *[c.alias(n) for n, c in values.items()])
        stages.append([*base, F.inline(F.array(parsed))])
        reason = F.lit(None).cast("string")
        for name, failed in reversed(checks):
            reason = F.when(failed, F.lit(name)).otherwise(reason)
        stages.append([*base, F.col("_header"), *[F.col(n) for n in values],
                       F.when(~F.col("_header"), reason).alias("reason")])
        outcome = (F.when(F.col("_header"), F.lit(HEADER))
                   .when(F.col("reason").isNotNull(), F.lit(REJECTED))
                   .otherwise(F.lit(VALID)))
        keep = F.col("reason").isNull() & ~F.col("_header")
        stages.append([*base, outcome.alias("outcome"), F.col("reason"),
                       *[F.when(keep, F.col(n)).alias(n) for n in values]])
        return stages


def valid_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Typed rows of the valid lines, with the requested columns."""
    return classified.where(F.col("outcome") == VALID).select(*columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows: the raw line unchanged and the reason it was refused."""
    return (classified.where(F.col("outcome") == REJECTED)
            .select("line_id", "file_name", "line_no", "line", "reason"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a line table, for inputs delivered as plain files.

    One row per line, without the line feed and a carriage return before it.
    file_name is the file's whole path, so files of one name in two folders
    stay apart, and arrived_at its modification time.  line_no increases with
    the position in the file but is not contiguous: it is the split's start
    offset followed by the line's index within the split, so sorting by
    (file_name, line_no) gives input order without ranking a whole file in
    one task.  line_id is unique within one read.
    """
    meta = F.col("_metadata")
    within_split = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.url_decode(F.replace(meta["file_path"], F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (meta["file_block_start"] * F.lit(1 << 20) + within_split).alias("line_no"),
        meta["file_modification_time"].alias("arrived_at"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
