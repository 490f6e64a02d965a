"""Every version of each day's price with the time it was valid, kept by year and merged delivery by delivery.

Deliveries correct earlier ones, so a report of last month can only be reproduced with the
prices that were known then. The stored table has one row for each arrival of a (symbol, day), with
the moment at which a row with other values took its place. Rows that repeat the values before them are
stored as well, unlisted: only with them does a delivery that is merged late end up in its right place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions import trim_control
from linesmith.operators import first_per_group
from linesmith.plans.inputs import classified
from linesmith.plans.stocks import price_rows
from linesmith.session import fresh_output_dir
from linesmith.sinks.versions import latest_version
from linesmith.sinks.years import read_years, write_years
from linesmith.sources.lines import HEADER, REJECTED

PRICE_VALUES = ["exchange", "open", "high", "low", "close", "volume", "adj_close"]
_KEY = ["symbol", "trade_date"]
_ARRIVAL = [*_KEY, "arrived_at", "file_name", "line_no"]
STORED_SCHEMA = ("symbol string, trade_date date, arrived_at timestamp, file_name string, line_no bigint, exchange string, open double, "
                 "high double, low double, close double, volume bigint, adj_close double, changed boolean, valid_to timestamp")
HISTORY_COLUMNS = ["symbol", "trade_date", "valid_from", "valid_to", *PRICE_VALUES]


def one_per_arrival(prices: DataFrame) -> DataFrame:
    """Of the rows of a (trimmed symbol, day) that arrived together, the last in input order."""
    keyed = prices.withColumn("symbol", trim_control("symbol"))
    return first_per_group(keyed, [*_KEY, "arrived_at"], [F.col("file_name"), F.col("line_no")],
                           ["file_name", "line_no", *PRICE_VALUES], largest=True)


def with_validity(arrivals: DataFrame) -> DataFrame:
    """Mark the arrivals that changed a day's values, and when the next change ended each of them."""
    day = Window.partitionBy(*_KEY).orderBy("arrived_at")
    values = F.struct(*PRICE_VALUES)
    later = day.rowsBetween(1, Window.unboundedFollowing)
    return (arrivals.withColumn("changed", F.coalesce(F.lag(values).over(day) != values, F.lit(True)))
            .withColumn("valid_to", F.min(F.when(F.col("changed"), F.col("arrived_at"))).over(later)))


def merge_into_history(spark: SparkSession, prices: DataFrame, store: str) -> str:
    """Merge typed price rows into the history under ``store``; returns the folder of its newest version.

    Only years with arrivals that the history lacks are read in full and written again. Within them, days
    that the delivery doesn't touch pass by an anti-join with its few keys. Merging a delivery twice,
    or deliveries in another order, gives the same history.
    """
    stored = read_years(spark, store, spark.createDataFrame([], STORED_SCHEMA).schema)
    arrivals = one_per_arrival(prices)
    fresh = arrivals.join(stored.select(*_ARRIVAL), _ARRIVAL, "left_anti")
    years = sorted(r.year for r in fresh.select(F.year("trade_date").alias("year")).distinct().collect())
    if not years:
        return latest_version(spark, store) if not stored.isEmpty() else write_years(spark, store, stored, "trade_date", _KEY, [])
    stored = read_years(spark, store, stored.schema, years)
    arrivals = arrivals.where(F.year("trade_date").isin(years))
    touched = arrivals.select(*_KEY).distinct()
    contested = stored.join(touched, _KEY, "left_semi").select(*_ARRIVAL, *PRICE_VALUES).unionByName(arrivals)
    merged = with_validity(one_per_arrival(contested)).select(*stored.columns)
    return write_years(spark, store, stored.join(touched, _KEY, "left_anti").select(*stored.columns).unionByName(merged),
                       "trade_date", _KEY, years)


def read_history(spark: SparkSession, store: str, years: list[int] | None = None) -> DataFrame:
    """The versions in the history under ``store``, one row each."""
    rows = read_years(spark, store, spark.createDataFrame([], STORED_SCHEMA).schema, years)
    return rows.where("changed").withColumn("valid_from", F.col("arrived_at")).select(*HISTORY_COLUMNS)


def prices_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The daily prices that were current at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*_KEY, *PRICE_VALUES)


def daily_price_history(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every version of each symbol's daily price.

    The deliveries are merged into the history under ``store``; a new store is filled with all but the latest
    delivery first, which is then merged as any later one will be.
    """
    prices = price_rows(spark, base_dir)
    if store is None:
        store = fresh_output_dir(spark, "daily_price_history")
        latest = prices.agg(F.max("arrived_at")).first()[0]
        merge_into_history(spark, prices.where(F.col("arrived_at") < F.lit(latest)), store)
        prices = prices.where(F.col("arrived_at") == F.lit(latest))
    merge_into_history(spark, prices, store)
    return read_history(spark, store)


def price_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered price file: its lines, and how many days it brought, revised or only repeated.

    A day is compared with the latest earlier delivery that had it, so a return to older values is a revision.
    """
    delivery = ["arrived_at", "file_name"]
    lines = classified(spark, base_dir, "price_lines").groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == REJECTED).alias("rejected_lines"))
    days = first_per_group(price_rows(spark, base_dir).withColumn("symbol", trim_control("symbol")), [*_KEY, *delivery],
                           [F.col("line_no")], PRICE_VALUES, largest=True)
    values = F.struct(*PRICE_VALUES)
    before = F.lag(values).over(Window.partitionBy(*_KEY).orderBy(*delivery))
    counts = days.select(*delivery, before.isNull().alias("new"), (before == values).alias("same")).groupBy(*delivery).agg(
        F.count_if("new").alias("new_days"), F.count_if(~F.col("new") & ~F.col("same")).alias("revised_days"),
        F.count_if("same").alias("repeated_days"))
    return lines.join(counts, delivery, "left").na.fill(0, ["new_days", "revised_days", "repeated_days"])
