"""Grouping operators: arg-extremes, top-k, sorted lists, ranked positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tagged_union(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of differently shaped inputs; missing columns are null, each row tagged."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def first_per_group(df: DataFrame, keys: list[str], order: list[Column],
                    values: list[str], largest: bool = False) -> DataFrame:
    """The values of the row with the smallest (or largest) ``order`` per group.

    ``order`` is a list of value expressions compared left to right; negate a
    numeric one to reverse its direction.  It must end in a unique column so
    that the winner is the same however the input is split.  Implemented as
    ``min_by``/``max_by`` over a struct: a partial aggregate, so each map task
    forwards one candidate per group and a group holding most of the rows
    costs no more than any other.
    """
    pick = F.max_by if largest else F.min_by
    best = pick(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[v].alias(v) for v in values])


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so at most k rows per group leave each map task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def sorted_value_counts(df: DataFrame, keys: list[str], value: str, descending: bool = False,
                        list_col: str = "value_counts") -> DataFrame:
    """Each group's distinct values, sorted, with how often each occurs.

    The compact form of a sorted list: its size is bounded by the number of
    distinct values, so it stays small however many rows a group has.
    Values are counted per (group, value) map-side first.  Null values are
    left out.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("value"), F.col("_n").alias("count"))),
                         asc=not descending)
    return counted.groupBy(*keys).agg(pairs.alias(list_col))


def sorted_list_per_group(df: DataFrame, keys: list[str], value: str,
                          descending: bool = False, list_col: str | None = None) -> DataFrame:
    """All values of each group as one sorted array, duplicates kept.

    Values are first counted per (group, value) -- a partial aggregate that
    shrinks repeated values map-side -- so only distinct values and their
    counts are shuffled and collected; the full list is expanded at the end.
    Null values are left out.  A Spark array holds at most about 2^31
    elements (and 2 GB), so for groups beyond that use
    ``sorted_value_counts``, which carries the same information.
    """
    out = list_col or value
    pairs = sorted_value_counts(df, keys, value, descending, "_pairs")
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["value"], p["count"].cast("int"))))
    return pairs.select(*keys, expanded.alias(out))


def positions_within_groups(df: DataFrame, groups: list[str], order_col: str,
                            tie_cols: list[str], position_col: str = "position") -> DataFrame:
    """1-based position of every row within its group, by ``order_col`` then ``tie_cols``.

    A plain window over the group would sort a whole group in one task.  Here
    the position is split in two: the row's rank among rows sharing its
    (group, ``order_col``) value -- a window over those finer partitions --
    plus the number of rows of the group with a smaller ``order_col``, a
    running sum over the per-value counts (one row per distinct value, a
    small table).  The counts are taken from the ranked rows, which are
    already partitioned by (group, value), so the input is shuffled once and
    the shuffle output is reused.  ``tie_cols`` must make the order total.
    """
    keys = [*groups, order_col]
    within = Window.partitionBy(*keys).orderBy(*tie_cols)
    ranked = df.withColumn("_within", F.row_number().over(within))
    counts = ranked.groupBy(*keys).agg(F.max("_within").alias("_n"))
    before = Window.partitionBy(*groups).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_key{i}" for i in range(len(keys))]
    offsets = counts.select(*[F.col(c).alias(r) for c, r in zip(keys, renamed)],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(keys, renamed)])
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).cast("bigint").alias(position_col))
