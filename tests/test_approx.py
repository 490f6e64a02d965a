"""Approximate queries against brute-force answers computed in the test."""

import math

import pytest
from pyspark.sql import functions as F

from linesmith.plans import stocks, weather
from tests.compare import data_dir

BASE = "sf0.01"


def _within_rank(values, answer, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == answer]
    return positions and min(abs(p - target) for p in positions) <= tolerance * n


def test_distinct_symbols_within_five_percent(spark):
    base = data_dir(BASE)
    exact = {r.year: r.n for r in stocks.price_rows(spark, base)
             .groupBy(F.year("trade_date").alias("year")).agg(F.count_distinct("symbol").alias("n")).collect()}
    approx = {r.year: r.symbols for r in stocks.approx_distinct_symbols_per_year(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_stations_within_five_percent(spark):
    base = data_dir(BASE)
    exact = {r.year_month: r.n for r in weather.counted_observations(spark, base)
             .groupBy("year_month").agg(F.count_distinct("station_id").alias("n")).collect()}
    approx = {r.year_month: r.stations for r in weather.approx_distinct_stations_per_month(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_median_close_rank(spark):
    base = data_dir(BASE)
    lists = {(r.symbol, r.year): r.c for r in stocks.price_rows(spark, base)
             .groupBy("symbol", F.year("trade_date").alias("year")).agg(F.collect_list("close").alias("c")).collect()}
    got = stocks.approx_median_close_per_symbol_year(spark, base).collect()
    assert len(got) == len(lists)
    for r in got:
        values = lists[(r.symbol, r.year)]
        assert r.price_rows == len(values)
        assert _within_rank(values, r.median_close, 0.5)


@pytest.mark.parametrize("column,q", [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)])
def test_monthly_quantile_ranks(spark, column, q):
    base = data_dir(BASE)
    lists = {r.year_month: r.t for r in weather.counted_observations(spark, base)
             .groupBy("year_month").agg(F.collect_list("temperature").alias("t")).collect()}
    got = weather.approx_monthly_temperature_quantiles(spark, base).collect()
    assert len(got) == len(lists)
    for r in got:
        assert r.readings == len(lists[r.year_month])
        assert _within_rank(lists[r.year_month], r[column], q)
