import pytest
from pyspark.sql import functions as F

from linesmith.operators import (
    age_band,
    first_per_group,
    route_by_value,
    sorted_value_counts,
    tagged_union,
    top_k_per_group,
)


def test_route_by_value_puts_each_band_in_its_own_partition(spark):
    df = spark.createDataFrame([(b, i) for b in (0, 1, 2) for i in range(20)], "band int, i int")
    routed = route_by_value(df, "band", 3).select("band", F.spark_partition_id().alias("p"))
    assert {(r.band, r.p) for r in routed.distinct().collect()} == {(0, 0), (1, 1), (2, 2)}


def test_age_band_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(a,) for a in (-4, 0, 20, 21, 50, 51, 130)], "age int")
    got = [r.band for r in df.select(age_band(F.col("age")).alias("band")).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 2]
    custom = [r.b for r in df.select(age_band(F.col("age"), (10,)).alias("b")).collect()]
    assert custom == [0, 0, 1, 1, 1, 1, 1]


def test_tagged_union_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, high double")
    b = spark.createDataFrame([(1, 0.5)], "k int, dividend double")
    rows = sorted(tagged_union({"price": a, "dividend": b}).collect(), key=lambda r: r.source)
    assert [(r.source, r.high, r.dividend) for r in rows] == [("dividend", None, 0.5), ("price", 2.0, None)]


def test_sorted_value_counts_and_first_per_group(spark):
    df = spark.createDataFrame([("m", 3, 1), ("m", 1, 2), ("m", 3, 3), ("m", None, 4), ("n", 7, 5)],
                               "g string, v int, id int")
    counts = {r.g: [(p.value, p["count"]) for p in r.value_counts]
              for r in sorted_value_counts(df, ["g"], "v").collect()}
    assert counts == {"m": [(1, 1), (3, 2)], "n": [(7, 1)]}
    best = {r.g: r.id for r in first_per_group(df.where("v is not null"), ["g"],
                                                 [-F.col("v"), F.col("id")], ["id"]).collect()}
    assert best == {"m": 1, "n": 5}


def test_top_k_needs_a_positive_k(spark):
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError):
        top_k_per_group(df, ["v"], [F.col("v")], 0)
