"""Reports over small made-up inputs, with the expected rows written out."""

import datetime as dt
import os

import pytest

from linesmith.plans import jobs, records, stocks, weather
from tests.lines import line_table
from tests.test_weather import station_line

D = dt.date
# Price, dividend, company and score lines made up for the test: a day delivered twice,
# a name with padding, crossed prices, a symbol without prices and deliberate junk.
PRICES = {
    "a.csv": ["X,AAA,2019-12-30,8,8,8,8,5,8", "X,AAA,2020-01-02,10,12,9,10,100,10", "X,AAA,2020-01-03,10,11,5,5,300,5",
              "X,AAA,2020-02-03,6,9,6,8,300,8", "X,BBB,2020-01-02,4,3,4,4,7,0"],
    "fix.csv": ["X, AAA ,2020-01-02,10,12,9,16,200,16", "X,AAA,2020-02-30,1,1,1,1,1,1"],
}
DIVIDENDS = {"d.csv": ["X,AAA,2020-01-05,0.5", "X,AAA,2020-01-05,0.5", "X,AAA,2019-01-01,0.00000000001",
                       "X,CCC,2020-03-01,1", "X,AAA,2020-01-05"]}
COMPANIES = {"c.tsv": ["AAA\tOld", " AAA \tNew ", "no tab"]}
SCORES = {"s.tsv": ["Ann\t20\tfemale\t70", "Bea\t19\tfemale\t70", "Cid\t21\tmale\t10", "Dan\t21\tmale\tabc"]}
READINGS = {"r.csv": ["year,month,day,temp", "2020,1,1,9", "2020,1,2,-5", "2020,1,3,9999", "2020,2,1,3", "2020,2"]}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    cold = station_line("202001", "-0010")
    stations = {"1.txt": [cold, station_line("202001", "+0030"), station_line("202101", "+0050"), "short"],
                "2.txt": [cold, station_line("202001", "-0010", "99999900000"), station_line("202002", "+9999")]}
    for name, files in {"price_lines": PRICES, "dividend_lines": DIVIDENDS, "company_lines": COMPANIES,
                        "score_lines": SCORES, "reading_lines": READINGS, "station_lines": stations}.items():
        late = {"2.txt": dt.datetime(2023, 1, 1)}
        line_table(spark, f"{folder}/{name}.parquet", files, arrivals=late)
    return folder


EXPECTED = {
    stocks.stock_monthly_high_low: [("AAA", 2019, 12, 8.0, 8.0, 1), ("AAA", 2020, 1, 12.0, 5.0, 2), ("AAA", 2020, 2, 9.0, 6.0, 1),
                                    (" AAA ", 2020, 1, 12.0, 9.0, 1), ("BBB", 2020, 1, 3.0, 4.0, 1)],
    stocks.stock_yearly_activity: [("AAA", 2019, 1, 5, D(2019, 12, 30), D(2019, 12, 30)),
                                   ("AAA", 2020, 3, 800, D(2020, 1, 2), D(2020, 2, 3)),
                                   ("BBB", 2020, 1, 7, D(2020, 1, 2), D(2020, 1, 2))],
    stocks.peak_volume_day_per_symbol_year: [("AAA", 2019, D(2019, 12, 30), 5, 8.0), ("AAA", 2020, D(2020, 1, 3), 300, 5.0),
                                             ("BBB", 2020, D(2020, 1, 2), 7, 4.0)],
    stocks.symbol_year_close_lists: [("AAA", 2019, 1, [8.0]), ("AAA", 2020, 3, [16.0, 5.0, 8.0]), ("BBB", 2020, 1, [4.0])],
    stocks.symbol_year_performance: [("AAA", 2019, 1, 1.0, None, 1.0),
                                     ("AAA", 2020, 3, 1.0, pytest.approx((1.5551041666666667 / 2) ** 0.5), 0.3125)],
    stocks.stock_yearly_dividend_summary: [("AAA", 2019, 1, 1e-11, 1e-11), ("AAA", 2020, 2, 1.0, 0.5), ("CCC", 2020, 1, 1.0, 1.0)],
    stocks.dividend_yield_at_payment: [(1, "AAA", D(2020, 1, 5), 0.5, D(2020, 1, 3), 5.0, 0.1),
                                       (2, "AAA", D(2020, 1, 5), 0.5, D(2020, 1, 3), 5.0, 0.1),
                                       (3, "AAA", D(2019, 1, 1), 1e-11, None, None, None),
                                       (4, "CCC", D(2020, 3, 1), 1.0, None, None, None)],
    stocks.dividend_only_symbol_years: [("CCC", 2020, 1)],
    stocks.unmatched_price_symbols: [("BBB", 1)],
    stocks.price_range_violations: [(5, "BBB", D(2020, 1, 2), 4.0, 3.0, 4.0, 4.0, "low_above_high"),
                                    (6, " AAA ", D(2020, 1, 2), 10.0, 12.0, 9.0, 16.0, "close_outside")],
    stocks.duplicate_price_keys: [("AAA", D(2020, 1, 2), 2, 2, 2)],
    stocks.ingest_dividend_lines: [(1, "X", "AAA", D(2020, 1, 5), 0.5), (2, "X", "AAA", D(2020, 1, 5), 0.5),
                                   (3, "X", "AAA", D(2019, 1, 1), 1e-11), (4, "X", "CCC", D(2020, 3, 1), 1.0)],
    stocks.rejected_dividend_lines: [(5, "d.csv", 5, "X,AAA,2020-01-05", "field_count")],
    stocks.ingest_company_lines: [(1, "c.tsv", 1, "AAA", "Old"), (2, "c.tsv", 2, "AAA", "New ")],
    stocks.rejected_company_lines: [(3, "c.tsv", 3, "no tab", "field_count")],
    weather.monthly_temperature_stats: [("202001", 4, -10, 30, 0.0), ("202101", 1, 50, 50, 50.0)],
    weather.station_monthly_min_temperature: [("00001234500", "202001", -10, 3), ("00001234500", "202101", 50, 1),
                                              ("99999900000", "202001", -10, 1)],
    weather.daily_station_temperature_range: [("00001234500", "20200101", -10, 30, 3), ("00001234500", "20210101", 50, 50, 1),
                                              ("99999900000", "20200101", -10, -10, 1)],
    weather.monthly_coldest_observation: [("202001", -10, "00001234500", "20200101", "1200", 1),
                                          ("202101", 50, "00001234500", "20210101", "1200", 3)],
    weather.monthly_temperature_anomalies: [("00001234500", "202001", 10.0, 2, 30.0, -20.0),
                                            ("00001234500", "202101", 50.0, 2, 30.0, 20.0),
                                            ("99999900000", "202001", -10.0, 1, -10.0, 0.0)],
    weather.repeated_station_lines: [(station_line("202001", "-0010"), 2, 2)],
    weather.reading_month_extremes: [("202001", -5, 9, 2), ("202002", 3, 3, 1)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_rows(spark, base, report):
    key = lambda row: [str(v) for v in row[:4]]
    found = sorted((tuple(r) for r in report(spark, base).collect()), key=key)
    assert found == sorted(EXPECTED[report], key=key)


def test_years_are_read_from_their_own_folders(spark, base):
    every = stocks.stock_yearly_report_by_year(spark, base).collect()
    assert {(r.year, r.folder) for r in every} == {(2019, "year=2019"), (2020, "year=2020")}
    one = stocks.stock_yearly_report_by_year(spark, base, years=[2019, 1950])
    assert [r.symbol for r in one.collect()] == ["AAA"]
    assert "PartitionFilters: [year" in one._jdf.queryExecution().executedPlan().toString()


def test_merged_reports_shuffle_only_their_columns(spark, base):
    plan = stocks.stock_yearly_activity(spark, base)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "partial_max_by" in line]
    assert shuffled and not any(word in line for line in shuffled for word in ("open#", "high#", "exchange#"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_jobs_run_from_plain_text_files(spark, base, tmp_path, line_end):
    for table, files in {"price_lines": PRICES, "dividend_lines": DIVIDENDS, "company_lines": COMPANIES,
                         "score_lines": SCORES}.items():
        os.makedirs(tmp_path / "in" / table)
        for name, lines in files.items():
            (tmp_path / "in" / table / name).write_bytes("".join(line + line_end for line in lines).encode())
    report = jobs.stock_report_job(spark, str(tmp_path / "in"), str(tmp_path / "report"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(spark.read.parquet(f"{report}/report/all")) == rows(stocks.stock_yearly_report(spark, base))
    assert [r.line for r in jobs.read_quarantine(spark, f"{report}/dividend_lines").collect()] == ["X,AAA,2020-01-05"]
    top = jobs.top_scorer_job(spark, str(tmp_path / "in"), str(tmp_path / "top"))
    winners = spark.read.parquet(f"{top}/top_scorers").select("band", "gender", "name").collect()
    assert sorted(map(tuple, winners)) == [(0, "female", "Ann"), (1, "male", "Cid")]


def test_deliveries_of_two_schemas_combine_by_name(spark, tmp_path):
    old, new, out = (str(tmp_path / name) for name in ("old", "new", "out"))
    spark.sql("select 1 as id, struct(1D as x) as pos, 5 as n union all select 2, null, 6").write.parquet(old)
    spark.sql("select 7L as n, array('t') as tags, 3 as id, struct(1D as x, 2D as y) as pos").write.parquet(new)
    rows = records.combine_deliveries(spark, [old, new], out).orderBy("id").collect()
    assert [(r.id, r.n, r.tags, r.pos and tuple(r.pos)) for r in rows] == [
        (1, 5, None, (1.0, None)), (2, 6, None, None), (3, 7, ["t"], (1.0, 2.0))]
