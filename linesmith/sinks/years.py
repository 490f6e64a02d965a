"""Tables kept by year, of which an update writes only the years it touches.

A version (see ``linesmith.sinks.versions``) holds the rows of the years that its update
rewrote, and a short list that names the folder of every year. Folders of other years stay as they
are and are listed again, so a version that an owner's retention policy removes must not be
listed by a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linesmith.sinks.files import write_parquet
from linesmith.sinks.versions import latest_version, mark_done, new_version

_FOLDERS = "year int, folder string"


def year_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each stored year, relative to ``root``; none before the first update."""
    try:
        newest = latest_version(spark, root)
    except FileNotFoundError:
        return {}
    return {r.year: r.folder for r in spark.read.schema(_FOLDERS).parquet(f"{newest}/years").collect()}


def read_years(spark: SparkSession, root: str, schema: StructType, years: list[int] | None = None) -> DataFrame:
    """Rows of the given years, or of all. Only their folders are opened."""
    folders = year_folders(spark, root)
    wanted = sorted(folders if years is None else set(years) & set(folders))
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root.rstrip('/')}/{folders[year]}" for year in wanted))


def write_years(spark: SparkSession, root: str, rows: DataFrame, date: str, order: list[str], years: list[int],
                keep_others: bool = True) -> str:
    """Replace ``years`` by ``rows``, whose ``date`` column lies in them; returns the new version's folder.

    Without ``keep_others`` the new version has these years only.
    """
    version = new_version(root)
    by_year = rows.withColumn("year", F.year(date)).repartitionByRange("year", *order).sortWithinPartitions("year", *order)
    write_parquet(by_year, f"{version}/rows", "snappy", partition_by=["year"])
    name = version.rsplit("/", 1)[1]
    folders = (year_folders(spark, root) if keep_others else {}) | {year: f"{name}/rows/year={year}" for year in years}
    write_parquet(spark.createDataFrame(sorted(folders.items()), _FOLDERS).coalesce(1), f"{version}/years", "snappy")
    mark_done(spark, version)
    return version
