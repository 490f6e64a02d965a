"""Jobs that persist outputs: typed tables with quarantines, reports and text files.

Each job writes one new version under its output root (see
``linesmith.sinks.versions``) and returns that version's folder.  Results
that feed later steps are read back from what was written, so the written
table, not the lineage, is what later steps and recomputations depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import route_by_value, secondary_sort
from linesmith.plans import records, scores, stocks, weather
from linesmith.plans.inputs import PARSERS, classified
from linesmith.sinks import write_parquet, write_text_lines
from linesmith.sinks.versions import mark_done, new_version
from linesmith.sinks.years import read_years, write_years, year_folders
from linesmith.sources.lines import HEADER, LINE_SCHEMA, REJECTED, VALID, valid_rows
from linesmith.sources.scores import SCORE_COLUMNS
from linesmith.sources.stocks import (
    COMPANY_COLUMNS,
    DIVIDEND_COLUMNS,
    PRICE_COLUMNS,
    classify_price_lines,
)
from linesmith.sources.weather import READING_COLUMNS, STATION_COLUMNS

TYPED_COLUMNS = {
    "price_lines": [*PRICE_COLUMNS, "file_name", "line_no", "arrived_at"],
    "dividend_lines": DIVIDEND_COLUMNS,
    "company_lines": COMPANY_COLUMNS,
    "score_lines": SCORE_COLUMNS,
    "station_lines": [*STATION_COLUMNS, "file_name", "line_no", "arrived_at"],
    "reading_lines": READING_COLUMNS,
}
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


# ---- typed tables and quarantines --------------------------------------------

def write_classified(lines: DataFrame, typed_columns: list[str], path: str) -> None:
    """Write a typed table and its quarantine side by side, in one pass over the input.

    ``path/outcome=valid`` holds the typed rows and ``path/outcome=rejected``
    the refused lines with their reasons; header lines are dropped.  Columns
    that do not apply to a side are null there, which Parquet stores almost
    for free.
    """
    keep = list(dict.fromkeys([*typed_columns, "file_name", "line_no"]))
    rows = lines.where(F.col("outcome") != HEADER).select(
        *keep,
        F.when(F.col("outcome") == REJECTED, F.col("line")).alias("line"),
        "reason", "outcome")
    write_parquet(rows, path, "snappy", partition_by=["outcome"])


def _read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One side of a table written by ``write_classified``; no rows when nothing had that outcome.

    ``path`` ends in the line table's name, whose parser gives the schema: an
    empty side has no files to read it from.
    """
    table = path.rstrip("/").rsplit("/", 1)[1]
    schema = PARSERS[table](spark.createDataFrame([], LINE_SCHEMA)).schema
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)


def read_typed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Typed rows of a table written by ``write_classified``."""
    return _read_outcome(spark, path, VALID).select(*columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines (raw text and reason) of a table written by ``write_classified``."""
    return _read_outcome(spark, path, REJECTED).select(*QUARANTINE_COLUMNS)


class RejectedLinesError(ValueError):
    """Raised by a strict ingest when some lines could not be parsed."""


def ingest_job(spark: SparkSession, base_dir: str, table: str, out_root: str,
               strict: bool = False) -> tuple[str, dict]:
    """Parse one raw line table into ``<version>/<table>`` (typed rows and quarantine).

    Returns the version folder and the line counts (lines, header_lines,
    valid_lines, rejected_lines), observed while the output is written
    rather than by another pass over the input.  With ``strict`` a run that
    rejected any line raises instead, and its version is never marked
    finished, so readers keep seeing the previous one.
    """
    version = new_version(out_root)
    outcome = F.col("outcome")
    counts = Observation(f"{table}_counts")
    observed = classified(spark, base_dir, table).observe(
        counts,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == HEADER).alias("header_lines"),
        F.count_if(outcome == VALID).alias("valid_lines"),
        F.count_if(outcome == REJECTED).alias("rejected_lines"))
    write_classified(observed, TYPED_COLUMNS[table], f"{version}/{table}")
    result = counts.get
    if strict and result["rejected_lines"]:
        raise RejectedLinesError(f"{result['rejected_lines']} {table} lines rejected; see {version}/{table}")
    mark_done(spark, version)
    return version, result


# ---- stock report --------------------------------------------------------------

def stock_report_job(spark: SparkSession, base_dir: str, out_root: str,
                     company_delimiter: str = "\t") -> str:
    """Typed prices and dividends with quarantines, the company lookup and the report.

    Writes, under a new version: ``price_lines``/``dividend_lines`` (typed +
    quarantine), ``company_names``, ``report/all`` ordered by year then
    symbol, ``report/by_year/year=YYYY``, and the same two layouts of the
    text lines under ``report_lines``.
    """
    v = new_version(out_root)
    for table in ("price_lines", "dividend_lines"):
        write_classified(classified(spark, base_dir, table), TYPED_COLUMNS[table], f"{v}/{table}")
    write_parquet(stocks.company_name_lookup(spark, base_dir, company_delimiter), f"{v}/company_names",
                  "snappy")

    prices = read_typed(spark, f"{v}/price_lines", ["symbol", "trade_date", "high", "low"])
    dividends = read_typed(spark, f"{v}/dividend_lines", ["symbol", "pay_date", "dividend"])
    names = spark.read.parquet(f"{v}/company_names")
    report = stocks.yearly_report(prices, dividends, names)
    write_parquet(report.orderBy("year", "symbol"), f"{v}/report/all", "snappy")

    written = spark.read.parquet(f"{v}/report/all")
    by_year = written.repartition("year").sortWithinPartitions("year", "symbol")
    write_parquet(by_year, f"{v}/report/by_year", "snappy", partition_by=["year"])
    lines = stocks.report_lines(written)
    write_text_lines(lines.orderBy("year", "symbol"), "line", f"{v}/report_lines/all")
    write_text_lines(lines.repartition("year").sortWithinPartitions("year", "symbol"), "line",
                     f"{v}/report_lines/by_year", partition_by=["year"])
    mark_done(spark, v)
    return v


# ---- top scorers ----------------------------------------------------------------

BANDS = 3


def top_scorer_job(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """Quarantined score lines, the winners and their text lines, one folder per band.

    Winners are found by a partial aggregate first; only the small result is
    routed so that each band lands in its own partition, ordered by gender.
    """
    v = new_version(out_root)
    write_classified(classified(spark, base_dir, "score_lines"), TYPED_COLUMNS["score_lines"],
                     f"{v}/score_lines")
    rows = read_typed(spark, f"{v}/score_lines", SCORE_COLUMNS)
    winners = route_by_value(scores.best_per_band(rows), "band", BANDS).sortWithinPartitions("band", "gender")
    write_parquet(winners, f"{v}/top_scorers", "snappy", partition_by=["band"])
    written = spark.read.parquet(f"{v}/top_scorers")
    lines = route_by_value(scores.scorer_lines(written), "band", BANDS).sortWithinPartitions("band", "gender")
    write_text_lines(lines, "line", f"{v}/top_scorer_lines", partition_by=["band"])
    mark_done(spark, v)
    return v


# ---- weather --------------------------------------------------------------------

def monthly_min_temperature_job(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """Typed observations with quarantine, and 'yyyyMM<TAB>min' text lines by month."""
    v = new_version(out_root)
    write_classified(classified(spark, base_dir, "station_lines"), TYPED_COLUMNS["station_lines"],
                     f"{v}/station_lines")
    obs = read_typed(spark, f"{v}/station_lines", ["year_month", "temperature"])
    minima = weather.monthly_minimum(obs.where(F.col("temperature").isNotNull()))
    lines = minima.select("year_month", F.concat_ws("\t", "year_month",
                                                    F.col("temperature").cast("string")).alias("line"))
    write_text_lines(lines.orderBy("year_month"), "line", f"{v}/monthly_min")
    mark_done(spark, v)
    return v


def monthly_positions_job(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """Observation positions written grouped by month and ordered by position."""
    v = new_version(out_root)
    positions = weather.monthly_temperature_positions(spark, base_dir)
    laid_out = secondary_sort(positions, ["year_month"], ["position"])
    write_parquet(laid_out, f"{v}/positions", "snappy")
    mark_done(spark, v)
    return v


def sorted_temperatures_job(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """Quarantined reading lines and the ascending monthly lists as text lines."""
    v = new_version(out_root)
    write_classified(classified(spark, base_dir, "reading_lines"), TYPED_COLUMNS["reading_lines"],
                     f"{v}/reading_lines")
    lines = weather.monthly_sorted_temperatures_lines(spark, base_dir)
    write_text_lines(lines.orderBy("line"), "line", f"{v}/monthly_lists")
    mark_done(spark, v)
    return v


# ---- prices merge and keyed records ---------------------------------------------------

def merge_prices_job(spark: SparkSession, new_lines: DataFrame, out_root: str,
                     current_root: str | None = None) -> str:
    """Merge newly delivered price lines into the merged daily price table.

    Takes the newest version under ``current_root`` (if given), merges the
    valid rows of ``new_lines`` (a raw line table) by (symbol, trade_date),
    latest delivery winning, and writes the result as a new version.  The table
    is kept by year: where ``current_root`` is ``out_root``, only years with new lines
    are read and written.  Re-merging a file already merged yields the same table.
    """
    updates = stocks.latest_daily_prices(valid_rows(classify_price_lines(new_lines), TYPED_COLUMNS["price_lines"]))
    in_place = current_root is not None and current_root.rstrip("/") == out_root.rstrip("/")
    years = {r.year for r in updates.select(F.year("trade_date").alias("year")).distinct().collect()}
    merged = updates
    if current_root:
        if not in_place:
            years |= set(year_folders(spark, current_root))
        merged = stocks.merge_daily_prices(read_years(spark, current_root, updates.schema, sorted(years)), updates)
    return write_years(spark, out_root, merged, "trade_date", ["symbol", "trade_date"], sorted(years), keep_others=in_place)


def read_merged_prices(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """The newest merged daily prices under ``root``, of all years or some."""
    schema = stocks.latest_daily_prices(valid_rows(classify_price_lines(spark.createDataFrame([], LINE_SCHEMA)),
                                                   TYPED_COLUMNS["price_lines"])).schema
    return read_years(spark, root, schema, years)


def dedupe_records_job(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """Keyed records without re-delivered copies, written as Parquet under a new version."""
    v = new_version(out_root)
    write_parquet(records.dedupe_keyed_records(spark, base_dir), f"{v}/keyed_records", "snappy")
    mark_done(spark, v)
    return v
