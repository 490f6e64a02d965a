"""Stock jobs: typed prices and dividends, the company lookup and yearly reports.

Symbols are grouped exactly as written (spaces kept, case sensitive) and the
exchange is ignored.  The company name is looked up by the symbol with
control characters trimmed; the last valid company line of a symbol wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions import java_double_text, trim_control
from linesmith.operators import first_per_group, tagged_union, top_k_per_group
from linesmith.plans.inputs import classified
from linesmith.session import fresh_output_dir
from linesmith.sinks import write_parquet
from linesmith.sources.lines import read_line_table, rejected_rows, valid_rows
from linesmith.sources.stocks import (
    COMPANY_COLUMNS,
    DIVIDEND_COLUMNS,
    PRICE_COLUMNS,
    classify_company_lines,
)

# Printed in place of a missing extreme or mean in the report lines.
MISSING_MAX_TEXT = "0.0"
MISSING_MIN_TEXT = "1.7976931348623157E308"
MISSING_MEAN_TEXT = "NaN"
TOP_RANGE_SYMBOLS = 10
MEDIAN_ACCURACY = 10000
DISTINCT_RSD = 0.01


# ---- typed inputs -----------------------------------------------------------

def price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid price lines with provenance (file_name, line_no, arrived_at)."""
    return valid_rows(classified(spark, base_dir, "price_lines"),
                      [*PRICE_COLUMNS, "file_name", "line_no", "arrived_at"])


def dividend_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid dividend lines."""
    return valid_rows(classified(spark, base_dir, "dividend_lines"), DIVIDEND_COLUMNS)


def company_rows(spark: SparkSession, base_dir: str, delimiter: str = "\t") -> DataFrame:
    """Valid company-list lines; ``delimiter`` separates symbol and name (tab by default)."""
    lines = read_line_table(spark, base_dir, "company_lines")
    return valid_rows(classify_company_lines(lines, delimiter), COMPANY_COLUMNS)


def ingest_price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed price table: one row per valid line, repeats kept."""
    return valid_rows(classified(spark, base_dir, "price_lines"), PRICE_COLUMNS)


def rejected_price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price lines that could not be parsed, with the reason."""
    return rejected_rows(classified(spark, base_dir, "price_lines"))


def ingest_dividend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed dividend table: one row per valid line, repeats kept."""
    return dividend_rows(spark, base_dir)


def rejected_dividend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend lines that could not be parsed, with the reason."""
    return rejected_rows(classified(spark, base_dir, "dividend_lines"))


def ingest_company_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-list rows (trimmed symbol, name as written) in input order."""
    return company_rows(spark, base_dir)


def rejected_company_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-list lines without exactly a symbol and a name."""
    return rejected_rows(classified(spark, base_dir, "company_lines"))


# ---- company lookup ---------------------------------------------------------

def latest_company_names(companies: DataFrame) -> DataFrame:
    """One row per symbol: the name of its latest line in (file_name, line_no) order."""
    return first_per_group(companies, ["symbol"], [F.col("file_name"), F.col("line_no")],
                           ["company_name"], largest=True)


def company_name_lookup(spark: SparkSession, base_dir: str, delimiter: str = "\t") -> DataFrame:
    """Current company name per symbol: the last valid line wins."""
    return latest_company_names(company_rows(spark, base_dir, delimiter))


def company_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols listed with two or more distinct names, names in list order."""
    ordered = F.sort_array(F.collect_list(F.struct("file_name", "line_no", "company_name")))
    return (company_rows(spark, base_dir)
            .groupBy("symbol")
            .agg(ordered.alias("_rows"), F.count_distinct("company_name").alias("_distinct"))
            .where(F.col("_distinct") >= 2)
            .select("symbol",
                    F.transform("_rows", lambda r: r["company_name"]).alias("names"),
                    F.element_at("_rows", -1)["company_name"].alias("current_name")))


# ---- yearly report ----------------------------------------------------------

def yearly_report(prices: DataFrame, dividends: DataFrame, names: DataFrame) -> DataFrame:
    """Per (symbol, year) found in either input: extremes, mean dividend, company name.

    Prices and dividends are unioned and aggregated in one pass, so each side
    is combined map-side and shuffled once, and a key from either side yields
    exactly one row.  The name is attached after aggregation, once per group;
    the lookup side is one row per symbol and adaptive execution broadcasts it
    when its measured size is small, else it is a sort-merge join.
    """
    unioned = tagged_union({
        "price": prices.select("symbol", F.year("trade_date").alias("year"), "high", "low"),
        "dividend": dividends.select("symbol", F.year("pay_date").alias("year"), "dividend"),
    })
    report = unioned.groupBy("symbol", "year").agg(
        F.max("high").alias("max_price"),
        F.min("low").alias("min_price"),
        F.avg("dividend").alias("avg_dividend"),
    )
    joined = report.join(names, trim_control(report["symbol"]) == names["symbol"], "left")
    return joined.select(report["symbol"], report["year"].cast("int").alias("year"),
                         names["company_name"], "max_price", "min_price", "avg_dividend")


def stock_yearly_report(spark: SparkSession, base_dir: str, company_delimiter: str = "\t") -> DataFrame:
    """Per symbol and year: highest high, lowest low, mean dividend and company name."""
    return yearly_report(price_rows(spark, base_dir), dividend_rows(spark, base_dir),
                         company_name_lookup(spark, base_dir, company_delimiter))


def stock_yearly_report_by_year(spark: SparkSession, base_dir: str, years: list[int] | None = None) -> DataFrame:
    """The yearly report written to a folder for each year, and the folders of ``years`` (or all) read back.

    ``folder`` names the folder of the row.  Every run writes to a place of
    its own, so nothing of an earlier run is ever read.
    """
    report = stock_yearly_report(spark, base_dir)
    place = fresh_output_dir(spark, "stock_yearly_report")
    write_parquet(report.repartitionByRange("year", "symbol"), place, "snappy", partition_by=["year"])
    written = spark.read.schema(report.schema).parquet(place)
    if years is not None:
        written = written.where(F.col("year").isin(list(years)))
    return written.select("symbol", "year", F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"),
                          "company_name", "max_price", "min_price", "avg_dividend")


def report_lines(report: DataFrame) -> DataFrame:
    """The labelled text line of each report row (missing values as the format prints them)."""
    name = F.coalesce(F.col("company_name"), F.lit("null"))
    max_text = F.coalesce(java_double_text(F.col("max_price")), F.lit(MISSING_MAX_TEXT))
    min_text = F.coalesce(java_double_text(F.col("min_price")), F.lit(MISSING_MIN_TEXT))
    avg_text = F.coalesce(java_double_text(F.col("avg_dividend")), F.lit(MISSING_MEAN_TEXT))
    line = F.concat(
        F.lit("stock_symbol="), F.col("symbol"), F.lit(", stock_year="), F.col("year").cast("string"),
        F.lit(",\tcompanyName="), name, F.lit(",maxStockPrice="), max_text,
        F.lit(",minStockPrice="), min_text, F.lit(",avgDividend="), avg_text,
    )
    return report.select("year", "symbol", line.alias("line"))


def stock_yearly_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly report as labelled text lines."""
    return report_lines(stock_yearly_report(spark, base_dir)).select("line")


# ---- merged daily prices ----------------------------------------------------

UPSERT_COLUMNS = ["symbol", "trade_date", "exchange", "open", "high", "low", "close", "volume",
                  "adj_close", "line_id"]
_VERSION_ORDER = ["arrived_at", "file_name", "line_no"]


def latest_daily_prices(prices: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per (trimmed symbol, trade_date): the latest delivered version.

    Latest means largest arrived_at, then file_name, then line_no.  ``values``
    are the columns wanted beside the key; only they are shuffled.  By default
    all are kept, with the provenance columns, so that the result can be
    merged with later files; merging is associative and idempotent because
    the winner of a key only depends on the set of versions seen.
    """
    keyed = prices.withColumn("symbol", trim_control("symbol"))
    if values is None:
        values = [c for c in UPSERT_COLUMNS if c not in ("symbol", "trade_date")] + _VERSION_ORDER
    return first_per_group(keyed, ["symbol", "trade_date"],
                           [F.col(c) for c in _VERSION_ORDER], values, largest=True)


def merge_daily_prices(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newly parsed price rows into a merged price table (insert or replace by key).

    Only the (symbol, trade_date) keys present in ``updates`` are decided
    again; every other row of ``current`` passes through an anti-join.  The
    touched keys of a delivery are few, so adaptive execution broadcasts
    them and the history is filtered where it is read, without a shuffle.
    """
    cols = UPSERT_COLUMNS + _VERSION_ORDER
    keys = ["symbol", "trade_date"]
    fresh = updates.select(*cols).withColumn("symbol", trim_control("symbol"))
    touched = fresh.select(*keys).distinct()
    untouched = current.select(*cols).join(touched, keys, "left_anti")
    contested = current.select(*cols).join(touched, keys, "left_semi").unionByName(fresh)
    return untouched.unionByName(latest_daily_prices(contested).select(*cols))


def daily_prices_with_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged daily prices with the version columns needed for later merges."""
    return latest_daily_prices(price_rows(spark, base_dir))


def upsert_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per symbol and trading day; later deliveries replace earlier ones."""
    return latest_daily_prices(price_rows(spark, base_dir), UPSERT_COLUMNS[2:]).select(*UPSERT_COLUMNS)


def stock_yearly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading days, total volume and first and last date per symbol and year."""
    return (latest_daily_prices(price_rows(spark, base_dir), ["volume"])
            .groupBy("symbol", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("trading_days"),
                 F.sum("volume").alias("total_volume"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date")))


def peak_volume_day_per_symbol_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest-volume trading day per symbol and year (earliest on ties)."""
    days = latest_daily_prices(price_rows(spark, base_dir), ["volume", "close"]).withColumn("year", F.year("trade_date"))
    # Largest volume, then earliest date: maximise (volume, -day number).
    return first_per_group(days, ["symbol", "year"],
                           [F.col("volume"), -F.unix_date("trade_date")],
                           ["trade_date", "volume", "close"], largest=True)


def symbol_year_close_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing prices of each (symbol, year) in date order; one entry per trading day."""
    days = latest_daily_prices(price_rows(spark, base_dir), ["close"])
    ordered = F.sort_array(F.collect_list(F.struct("trade_date", "close")))
    return (days.groupBy("symbol", F.year("trade_date").alias("year"))
            .agg(ordered.alias("_days"))
            .select("symbol", "year", F.size("_days").alias("days"),
                    F.transform("_days", lambda d: d["close"]).alias("closes")))


def symbol_year_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth, volatility and deepest fall of each symbol's adjusted close per year.

    Growth compares the year's last value with the last one before the year,
    or with the year's first for a new symbol.  Volatility is the sample
    standard deviation of the daily returns, and the deepest fall the lowest
    ratio of a value to the year's highest so far.  A day has one merged row,
    so a symbol's window never holds more rows than there were trading days.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    so_far = Window.partitionBy("symbol", "year").orderBy("trade_date")
    value = F.col("adj_close")
    days = (latest_daily_prices(price_rows(spark, base_dir), ["adj_close"]).where(value > 0)
            .withColumn("year", F.year("trade_date"))
            .withColumn("before", F.lag("adj_close").over(by_date))
            .withColumn("fall", value / F.max("adj_close").over(so_far)))
    first = F.min_by(F.coalesce("before", "adj_close"), "trade_date")
    return days.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("days"),
        (F.max_by("adj_close", "trade_date") / first).alias("growth"),
        F.stddev_samp(value / F.col("before") - 1).alias("volatility"),
        F.min("fall").alias("deepest_fall"))


# ---- other price and dividend reports ---------------------------------------

def dividend_yield_at_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dividend payment with the last close known on its day, and the yield.

    The close is looked up once per (symbol, day) with a payment, by a window
    over the symbol's merged trading days and payment days; repeated payments
    are joined to that afterwards, so they never fill a window.
    """
    paid = dividend_rows(spark, base_dir).withColumn("symbol", trim_control("symbol"))
    closes = latest_daily_prices(price_rows(spark, base_dir), ["close"]).select(
        "symbol", F.col("trade_date").alias("pay_date"), F.struct("trade_date", "close").alias("price"))
    asked = paid.select("symbol", "pay_date").distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy("symbol").orderBy("pay_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (closes.unionByName(asked, allowMissingColumns=True)
             .withColumn("price", F.last("price", ignorenulls=True).over(until))
             .where("asked").select("symbol", "pay_date", "price"))
    return paid.join(known, ["symbol", "pay_date"], "left").select(
        "line_id", "symbol", "pay_date", "dividend", F.col("price.trade_date").alias("price_date"), "price.close",
        F.when(F.col("price.close") > 0, F.col("dividend") / F.col("price.close")).alias("dividend_yield"))


def stock_monthly_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest high, lowest low and row count per symbol and calendar month."""
    p = price_rows(spark, base_dir)
    return (p.groupBy("symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"))
            .agg(F.max("high").alias("max_high"), F.min("low").alias("min_low"),
                 F.count(F.lit(1)).alias("price_rows")))


def stock_yearly_dividend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend payments, total and largest per symbol and year."""
    d = dividend_rows(spark, base_dir)
    return (d.groupBy("symbol", F.year("pay_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("dividend").alias("total_dividend"),
                 F.max("dividend").alias("max_dividend")))


def top_range_symbols_per_year(spark: SparkSession, base_dir: str,
                               top: int = TOP_RANGE_SYMBOLS) -> DataFrame:
    """Per year, the symbols with the widest relative price range."""
    ranges = (price_rows(spark, base_dir)
              .groupBy(F.year("trade_date").alias("year"), "symbol")
              .agg(F.max("high").alias("max_high"), F.min("low").alias("min_low"))
              .where(F.col("min_low") > 0)
              .withColumn("relative_range",
                          F.try_divide(F.col("max_high") - F.col("min_low"), F.col("min_low"))))
    ranked = top_k_per_group(ranges, ["year"], [F.col("relative_range").desc(), F.col("symbol").asc()], top)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "symbol",
                         "max_high", "min_low", "relative_range")


def unmatched_price_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced symbols with no company name, with their price row counts."""
    counts = (price_rows(spark, base_dir)
              .groupBy(trim_control("symbol").alias("symbol"))
              .agg(F.count(F.lit(1)).alias("price_rows")))
    names = company_name_lookup(spark, base_dir)
    return counts.join(names, "symbol", "left_anti")


def dividend_only_symbol_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol-years with dividends but no price rows."""
    paid = (dividend_rows(spark, base_dir)
            .groupBy("symbol", F.year("pay_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("payments")))
    priced = (price_rows(spark, base_dir)
              .select("symbol", F.year("trade_date").alias("year")).distinct())
    return paid.join(priced, ["symbol", "year"], "left_anti")


def price_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows whose low, high, open and close are inconsistent, with the first broken rule."""
    high, low, open_, close = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    violation = (F.when(low > high, F.lit("low_above_high"))
                 .when((open_ < low) | (open_ > high), F.lit("open_outside"))
                 .when((close < low) | (close > high), F.lit("close_outside")))
    return (price_rows(spark, base_dir)
            .select("line_id", "symbol", "trade_date", "open", "high", "low", "close",
                    violation.alias("violation"))
            .where(F.col("violation").isNotNull()))


def duplicate_price_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(symbol, day) keys delivered more than once, with distinct closes and files.

    The copies of one key are few, so small per-key sets of closes and files
    are combined map-side and the rows are shuffled once.
    """
    close = F.when(F.col("close") == 0, F.lit(0.0)).otherwise(F.col("close"))  # -0.0 equals 0.0
    return (price_rows(spark, base_dir)
            .groupBy(trim_control("symbol").alias("symbol"), "trade_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.size(F.collect_set(close)).cast("bigint").alias("closes"),
                 F.size(F.collect_set("file_name")).cast("bigint").alias("files"))
            .where(F.col("copies") >= 2))


def approx_distinct_symbols_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct traded symbols per year (HyperLogLog)."""
    return (price_rows(spark, base_dir)
            .groupBy(F.year("trade_date").alias("year"))
            .agg(F.approx_count_distinct("symbol", DISTINCT_RSD).cast("bigint").alias("symbols")))


def approx_median_close_per_symbol_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median close per symbol and year, with the exact row count."""
    return (price_rows(spark, base_dir)
            .groupBy("symbol", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.percentile_approx("close", 0.5, MEDIAN_ACCURACY).alias("median_close")))
