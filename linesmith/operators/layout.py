"""Row placement: value bands, routing to partitions and key clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the age bands: band 0 up to 20, band 1 up to 50,
# band 2 above.
AGE_BAND_BOUNDS = (20, 50)


def age_band(age: Column, bounds: tuple[int, ...] = AGE_BAND_BOUNDS) -> Column:
    """Band number of a value against inclusive upper bounds; above the last -> len(bounds)."""
    band = F.lit(len(bounds))
    for i, upper in reversed(list(enumerate(bounds))):
        band = F.when(age <= upper, F.lit(i)).otherwise(band)
    return band.cast("int")


def route_by_value(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Send each row to partition ``value % num_partitions`` (one band per partition)."""
    return df.repartitionById(num_partitions, F.pmod(F.col(column), F.lit(num_partitions)))


def cluster_by_key(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort within partitions.

    Without ``num_partitions`` there are as many as the session's shuffles
    have, and adaptive execution joins small neighbours by their measured size.

    All rows of a key land in one partition, in one contiguous run, and runs
    are in ascending key order (nulls first) within and across partitions.
    """
    numbered = [num_partitions] if num_partitions else []
    return df.repartitionByRange(*numbered, *keys).sortWithinPartitions(*keys)


def secondary_sort(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Rows in order of ``keys``, and of ``order`` within a key, within and across partitions.

    One shuffle by range of all these columns, so a key with very many rows
    is spread over neighbouring partitions instead of filling one task.
    """
    return df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
