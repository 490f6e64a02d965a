import datetime as dt

from pyspark.sql import functions as F

from linesmith.plans import jobs, stocks
from tests.lines import tables

# Price, dividend and company lines made up for the test, with deliberate junk
# (headers mid-file, a bad date, a bad number, a short line, trailing commas).
PRICES = [
    "exchange,symbol,date,open,high,low,close,volume,adj_close",
    "X,AAA,2020-01-02,10,12.5,9.5,11,100,11",
    "X,AAA,2020-6-1,11,14,10,13,3000000000,13",
    "exchange,symbol,date,open,high,low,close,volume,adj_close",
    "X,AAA,2021-01-04,13,15,12,14,100,14,,",
    "X,BBB,2020-03-02,5,6,4,5,100,5",
    "X,BBB,junk,5,99,1,5,100,5",
    "X,BBB,2020-03-03,5,oops,1,5,100,5",
    "X,BBB,2020-03-04,5",
]
DIVIDENDS = [
    "exchange,symbol,date,dividend",
    "X,AAA,2020-03-01,0.25",
    "X,AAA,2020-09-01,0.75",
    "X,BBB,2020-05-01,0.0005",
    "X,CCC,2021-05-01,1.0",
]
COMPANIES = ["AAA\tOld Name", "CCC\tGamma Ltd", "AAA\tAlpha Inc", "BBB\ttoo\tmany"]
EXPECTED_LINES = [
    "stock_symbol=AAA, stock_year=2020,\tcompanyName=Alpha Inc,maxStockPrice=14.0,minStockPrice=9.5,avgDividend=0.5",
    "stock_symbol=BBB, stock_year=2020,\tcompanyName=null,maxStockPrice=6.0,minStockPrice=4.0,avgDividend=5.0E-4",
    "stock_symbol=AAA, stock_year=2021,\tcompanyName=Alpha Inc,maxStockPrice=15.0,minStockPrice=12.0,avgDividend=NaN",
    "stock_symbol=CCC, stock_year=2021,\tcompanyName=Gamma Ltd,maxStockPrice=0.0,"
    "minStockPrice=1.7976931348623157E308,avgDividend=1.0",
]


def _base(spark, tmp):
    return tables(spark, tmp, price_lines={"p.csv": PRICES}, dividend_lines={"d.csv": DIVIDENDS},
                  company_lines={"c.tsv": COMPANIES})


def test_price_lines_kept_headers_and_rejects(spark, out_dir):
    base = _base(spark, out_dir)
    kept = stocks.ingest_price_lines(spark, base).orderBy("line_id").collect()
    assert [(r.symbol, str(r.trade_date), r.volume) for r in kept] == [
        ("AAA", "2020-01-02", 100), ("AAA", "2020-06-01", 3000000000),
        ("AAA", "2021-01-04", 100), ("BBB", "2020-03-02", 100)]
    rejected = stocks.rejected_price_lines(spark, base).orderBy("line_id").collect()
    assert [r.reason for r in rejected] == ["bad_date", "bad_number", "field_count"]
    assert [r.line for r in rejected] == PRICES[6:]


def test_yearly_report_rows(spark, out_dir):
    base = _base(spark, out_dir)
    rows = {(r.symbol, r.year): r for r in stocks.stock_yearly_report(spark, base).collect()}
    assert set(rows) == {("AAA", 2020), ("BBB", 2020), ("AAA", 2021), ("CCC", 2021)}
    assert rows[("AAA", 2020)].company_name == "Alpha Inc"
    assert rows[("BBB", 2020)].company_name is None
    assert rows[("AAA", 2021)].avg_dividend is None
    assert rows[("CCC", 2021)].max_price is None and rows[("CCC", 2021)].min_price is None


def test_yearly_report_lines_exact(spark, out_dir):
    base = _base(spark, out_dir)
    lines = stocks.report_lines(stocks.stock_yearly_report(spark, base)).orderBy("year", "symbol")
    assert [r.line for r in lines.collect()] == EXPECTED_LINES


def test_company_lookup_last_line_wins_and_changes(spark, out_dir):
    base = _base(spark, out_dir)
    lookup = {r.symbol: r.company_name for r in stocks.company_name_lookup(spark, base).collect()}
    assert lookup == {"AAA": "Alpha Inc", "CCC": "Gamma Ltd"}
    changes = stocks.company_name_changes(spark, base).collect()
    assert [(r.symbol, r.names, r.current_name) for r in changes] == [
        ("AAA", ["Old Name", "Alpha Inc"], "Alpha Inc")]


def test_merge_prices_is_idempotent_and_later_delivery_wins(spark, out_dir):
    from tests.lines import line_table
    first = line_table(spark, out_dir + "/f1", {"a.csv": ["X,AAA,2020-01-02,1,2,1,1.5,10,1.5",
                                                         "X,BBB,2020-01-02,1,2,1,1.0,10,1.0"]},
                       arrivals={"a.csv": dt.datetime(2020, 1, 3)})
    fix = line_table(spark, out_dir + "/f2", {"fix.csv": ["X, AAA ,2020-01-02,1,2,1,1.75,10,1.75"]},
                     arrivals={"fix.csv": dt.datetime(2020, 2, 1)}, first_id=100)
    root = out_dir + "/merged"
    jobs.merge_prices_job(spark, spark.read.parquet(first), root)
    jobs.merge_prices_job(spark, spark.read.parquet(fix), root, current_root=root)
    once = jobs.read_merged_prices(spark, root).persist()
    assert once.count() == 2
    jobs.merge_prices_job(spark, spark.read.parquet(fix), root, current_root=root)
    twice = jobs.read_merged_prices(spark, root)
    closes = {r.symbol: r.close for r in once.collect()}
    assert closes == {"AAA": 1.75, "BBB": 1.0}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_matches_one_pass(spark, out_dir):
    base = _base(spark, out_dir)
    rows = stocks.upsert_daily_prices(spark, base)
    assert rows.count() == rows.select("symbol", "trade_date").distinct().count() == 4
    assert rows.where(F.col("symbol") == "AAA").count() == 3


def test_ingest_job_counts_lines_while_writing(spark, out_dir):
    base = _base(spark, out_dir + "/in")
    version, counts = jobs.ingest_job(spark, base, "price_lines", out_dir + "/out")
    assert counts == {"lines": 9, "header_lines": 2, "valid_lines": 4, "rejected_lines": 3}
    assert jobs.read_typed(spark, f"{version}/price_lines", ["line_id"]).count() == 4


def test_merging_files_one_by_one_equals_one_pass(spark, out_dir):
    from linesmith.sources.lines import read_line_table
    from tests.compare import data_dir, spark_rows

    base = data_dir("odd")
    prices = stocks.price_rows(spark, base)
    order = [r.file_name for r in read_line_table(spark, base, "price_lines")
             .groupBy("file_name").agg(F.min("arrived_at").alias("t")).orderBy("t", "file_name").collect()]
    merged = None
    for i, name in enumerate(order + order[:1]):
        batch = stocks.latest_daily_prices(prices.where(F.col("file_name") == name))
        merged = batch if merged is None else stocks.merge_daily_prices(merged, batch)
        if i % 4 == 3:
            path = f"{out_dir}/step{i}"
            merged.write.parquet(path)
            merged = spark.read.parquet(path)
    got = merged.select(*stocks.UPSERT_COLUMNS)
    assert spark_rows(got) == spark_rows(stocks.upsert_daily_prices(spark, base))


def test_company_delimiter_is_a_parameter(spark, out_dir):
    base = tables(spark, out_dir, price_lines={"p.csv": PRICES}, dividend_lines={"d.csv": DIVIDENDS},
                  company_lines={"c.txt": ["AAA|Alpha Inc", "CCC|Gamma Ltd"]})
    names = {r.symbol: r.company_name for r in stocks.stock_yearly_report(spark, base, "|").collect()}
    assert names == {"AAA": "Alpha Inc", "BBB": None, "CCC": "Gamma Ltd"}


def test_huge_dividend_does_not_fail_the_report(spark, out_dir):
    # A dividend far beyond any real amount, made up for the test.
    base = tables(spark, out_dir, price_lines={"p.csv": PRICES},
                  dividend_lines={"d.csv": DIVIDENDS + ["X,AAA,2021-02-01,100000000000000000000000000000000"]},
                  company_lines={"c.tsv": COMPANIES})
    rows = {(r.symbol, r.year): r.avg_dividend for r in stocks.stock_yearly_report(spark, base).collect()}
    assert rows[("AAA", 2021)] == 1e32
    assert rows[("AAA", 2020)] == 0.5


def test_per_year_files_keep_symbol_order(spark, out_dir):
    import glob

    base = _base(spark, out_dir + "/in")
    version = jobs.stock_report_job(spark, base, out_dir + "/out")
    for year in (2020, 2021):
        files = sorted(glob.glob(f"{version}/report_lines/by_year/year={year}/part-*"))
        lines = [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]
        symbols = [line.split(",", 1)[0].removeprefix("stock_symbol=") for line in lines]
        assert symbols == sorted(symbols) and len(symbols) == 2
        assert all(f"stock_year={year}," in line for line in lines)


def test_report_lines_read_back_to_the_report(spark):
    import re

    from tests.compare import data_dir

    base = data_dir("sf0.01")
    report = stocks.stock_yearly_report(spark, base)
    lines = stocks.report_lines(report).collect()
    rows = {(r.symbol, r.year): r for r in report.collect()}
    pattern = re.compile(r"stock_symbol=(.*), stock_year=(-?\d+),\tcompanyName=(.*),maxStockPrice=([^,]+),"
                         r"minStockPrice=([^,]+),avgDividend=([^,]+)")
    assert len(lines) == len(rows)
    for item in lines:
        symbol, year, name, max_text, min_text, avg_text = pattern.fullmatch(item.line).groups()
        row = rows[(symbol, int(year))]
        assert name == ("null" if row.company_name is None else row.company_name)
        assert max_text == "0.0" if row.max_price is None else float(max_text) == row.max_price
        assert min_text == "1.7976931348623157E308" if row.min_price is None else float(min_text) == row.min_price
        assert avg_text == "NaN" if row.avg_dividend is None else float(avg_text) == row.avg_dividend
        for text in (max_text, min_text, avg_text):
            assert text == "NaN" or ("." in text and "e" not in text)


def test_small_dividends_keep_all_their_digits(spark, out_dir):
    base = tables(spark, out_dir, price_lines={"p.csv": PRICES[:2]}, company_lines={"c.tsv": COMPANIES},
                  dividend_lines={"d.csv": ["X,AAA,2019-03-01,0.00000000001", "X,BBB,2019-03-01,0.123456789012345"]})
    report = {r.symbol: r.avg_dividend for r in stocks.stock_yearly_report(spark, base).where("year = 2019").collect()}
    assert report == {"AAA": 1e-11, "BBB": 0.123456789012345}
    totals = {r.symbol: r.total_dividend for r in stocks.stock_yearly_dividend_summary(spark, base).collect()}
    assert totals == {"AAA": 1e-11, "BBB": 0.123456789012345}


def test_report_job_runs_when_only_headers_arrive_for_dividends(spark, out_dir):
    base = tables(spark, out_dir, price_lines={"p.csv": PRICES[:3]}, company_lines={"c.tsv": COMPANIES[:3]},
                  dividend_lines={"d.csv": DIVIDENDS[:1]})
    version = jobs.stock_report_job(spark, base, f"{out_dir}/report")
    assert jobs.read_typed(spark, f"{version}/price_lines", ["symbol"]).count() == 2
    assert jobs.read_typed(spark, f"{version}/dividend_lines", ["symbol"]).count() == 0
    assert jobs.read_quarantine(spark, f"{version}/price_lines").count() == 0
