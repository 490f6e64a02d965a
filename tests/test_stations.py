"""Long station records. All observations are made up for these tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from linesmith.plans import stations
from linesmith.plans.weather import counted_observations
from tests.compare import data_dir
from tests.lines import observation, tables


def test_outages_end_with_the_next_temperature(spark, out_dir):
    lines = [observation("a", "20200101", "1200"), observation("a", "20200108", "1200"), observation("a", "20200115", "1201"),
             observation("a", "20200120", temperature="+9999"), observation("a", "20200230"), observation("a", "20200131", "2460"),
             observation("a", "20200201"), observation("a", "20200201"), observation("b", "19991231", "2359")]
    tables(spark, out_dir, station_lines={"late": lines[::-1]})
    found = stations.station_outages(spark, out_dir).orderBy("last_seen").collect()
    assert [(r.station_id.strip(), r.last_seen, r.next_seen, r.minutes) for r in found] == [
        ("a", dt.datetime(2020, 1, 8, 12), dt.datetime(2020, 1, 15, 12, 1), 7 * 1440 + 1),
        ("a", dt.datetime(2020, 1, 15, 12, 1), dt.datetime(2020, 2, 1), 16 * 1440 + 719)]
    assert stations.station_outages(spark, out_dir, min_days=17).count() == 0


@pytest.mark.parametrize("spans", [None, [("199503", "200102"), ("2", "3"), ("209901", "209912")]])
def test_summaries_added_delivery_by_delivery_answer_every_span(spark, spans):
    base = data_dir("odd")
    rows = [(r.year_month, r.temperature, r.station_id) for r in counted_observations(spark, base).collect()]
    months = {m for m, *_ in rows}
    asked = set(spans or [(m[:4] + "01", m[:4] + "12") for m in months] + [(min(months), max(months))])
    found = stations.temperature_sketches(spark, base, spans).collect()
    assert {(r.first_month, r.last_month) for r in found} == {s for s in asked if any(s[0] <= m <= s[1] for m in months)}
    for r in found:
        own = sorted(t for m, t, _ in rows if r.first_month <= m <= r.last_month)
        exact = len({s for m, _, s in rows if r.first_month <= m <= r.last_month})
        assert r.readings == len(own) and abs(r.stations - exact) <= 0.05 * exact
        assert [r.p10, r.p50, r.p90] == [own[math.ceil(len(own) * q / 10) - 1] for q in (1, 5, 9)]


def test_a_lasting_change_of_level_is_found(spark, out_dir):
    level = lambda year, month: 100 + 10 * (month % 3) + 50 * ((year, month) >= (2004, 6))
    lines = [observation("a", f"{year}{month:02}01", temperature=f"{level(year, month):+05}") for year in range(2000, 2010) for month in range(1, 13)]
    tables(spark, out_dir, station_lines={"a": lines + [observation("b", "20000101")]})
    found = stations.temperature_shifts(spark, out_dir).collect()
    assert [(r.station_id.strip(), r.shift_month) for r in found] == [("a", "200406")]


def test_a_small_area_and_period_opens_few_files(spark, out_dir):
    base = data_dir("sf0.01")
    every = stations.located_observations(spark, base)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stations.write_by_area(spark, every, out_dir)
        stations.write_by_area(spark, every, out_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert stations.read_area(spark, out_dir).count() == every.count()
    place = every.where("latitude is not null and longitude is not null").groupBy("latitude", "longitude").count().orderBy(F.desc("count")).first()
    bounds = dict(south=place.latitude - 500, north=place.latitude + 500, west=place.longitude - 500, east=place.longitude + 500,
                  first_date="20050101", last_date="20051231")
    found = stations.read_area(spark, out_dir, **bounds)
    expected = every.where(F.col("latitude").between(bounds["south"], bounds["north"]) & F.col("longitude").between(bounds["west"], bounds["east"])
                           & F.col("obs_date").between("20050101", "20051231"))
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0
    assert len(found.inputFiles()) <= 0.2 * len(stations.read_area(spark, out_dir).inputFiles())
    assert stations.read_area(spark, out_dir, south=90_001).count() == 0
