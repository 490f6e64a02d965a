import pytest

from linesmith.plans import jobs, weather
from tests.lines import tables


# Fixed-width weather lines and readings below are made up for the test,
# including garbled temperatures and short lines.
def station_line(month: str, temp: str, station: str = "0000123450000") -> str:
    """15 filler characters (station id at [4,15)), the month, 66 filler characters, temperature."""
    head = ("0000" + station[:11]).ljust(15, "0")
    return head + month + "01" + "1200" + "x" * 60 + temp


READINGS = ["year,month,day,temp", "2020,01,01, 9", "2020, 01, 02, 100", "2020,01,03,-5",
            "2020,01,04,9", "2020,01,05,9999", "2021,12,31,0"]


@pytest.fixture()
def stations(spark, out_dir):
    lines = [station_line("202001", t) for t in ["+0022", "-0011", "+9999"]]
    lines += [station_line("202002", t) for t in ["+0100", "+0009"]]
    lines += [station_line("202003", "+9999")]
    lines += [station_line("202004", t) for t in ["-9999", "+0000"]]
    lines += [station_line("202005", "+00X1"), "short line", station_line("202006", "+12  ")]
    return tables(spark, out_dir, station_lines={"s.txt": lines})


def test_monthly_minimum(spark, stations):
    got = {r.year_month: r.temperature for r in weather.monthly_min_temperature(spark, stations).collect()}
    assert got == {"202001": -11, "202002": 9, "202004": -9999, "202006": 12}


def test_station_quarantine_reasons(spark, stations):
    got = sorted(r.reason for r in weather.rejected_station_lines(spark, stations).collect())
    assert got == ["bad_temperature", "too_short"]
    missing = [r for r in weather.ingest_station_lines(spark, stations).collect() if r.temperature is None]
    assert len(missing) == 2


def test_positions_run_without_gaps(spark, stations):
    rows = weather.monthly_temperature_positions(spark, stations).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.year_month, []).append((r.position, r.temperature, r.line_id))
    for month, items in by_month.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1))
        assert [(t, i) for _, t, i in items] == sorted((t, i) for _, t, i in items)


def test_sorted_lists_both_directions_and_lines(spark, out_dir):
    base = tables(spark, out_dir, reading_lines={"r.csv": READINGS})
    asc = {r.year_month: r.temperatures for r in weather.monthly_sorted_temperatures(spark, base).collect()}
    assert asc == {"202001": [-5, 9, 9, 100], "202112": [0]}
    desc = {r.year_month: r.temperatures
            for r in weather.monthly_sorted_temperatures_desc(spark, base).collect()}
    assert desc == {"202001": [100, 9, 9, -5], "202112": [0]}
    lines = sorted(r.line for r in weather.monthly_sorted_temperatures_lines(spark, base).collect())
    assert lines == ["2020-01\t-5,9,9,100", "2021-12\t0"]


def test_reading_rejects_and_headers(spark, out_dir):
    base = tables(spark, out_dir, reading_lines={"r.csv": READINGS + ["", "x", "2020,01,03", "2019,02,11,n/a",
                                                                     "year,month,day,temp", "2020,1,2,3,"]})
    reasons = sorted(r.reason for r in weather.rejected_reading_lines(spark, base).collect())
    assert reasons == ["bad_number", "field_count", "field_count", "field_count"]
    assert weather.ingest_reading_lines(spark, base).count() == 7


def test_monthly_min_job_lines(spark, stations, out_dir):
    v = jobs.monthly_min_temperature_job(spark, stations, out_dir + "/out")
    lines = [r.value for r in spark.read.text(f"{v}/monthly_min").collect()]
    assert lines == ["202001\t-11", "202002\t9", "202004\t-9999", "202006\t12"]


def test_secondary_sort_orders_rows_within_and_across_partitions(spark):
    from pyspark.sql import functions as F

    from tests.compare import data_dir

    df = weather.monthly_observations_secondary_sorted(spark, data_dir("sf0.01"))
    rows = df.select(F.spark_partition_id().alias("p"), "year_month", "temperature", "line_id").collect()
    keys = [(r.year_month, r.temperature, r.line_id) for r in sorted(rows, key=lambda r: r.p)]
    assert keys == sorted(keys)
    assert len(rows) == weather.counted_observations(spark, data_dir("sf0.01")).count()
