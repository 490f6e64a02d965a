"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from linesmith.session import fresh_output_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query inside as soon as it has ended, not when its DataFrame goes."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new table in the shared folder and read them from there.

    This computes them once, and a lost executor costs no more than the tasks
    that were reading.
    """
    path = fresh_output_dir(rows.sparkSession, label)
    with brief_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def gathered(rows: DataFrame) -> list[Row]:
    """A few rows, brought to the driver."""
    with brief_shuffles(rows.sparkSession):
        return rows.select("*").collect()
