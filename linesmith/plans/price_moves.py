"""Price moves around dividends, and trading activity with totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions import trim_control
from linesmith.plans.stocks import dividend_rows, latest_daily_prices, price_rows

WINDOW_DAYS = 10


def prices_around_dividends(spark: SparkSession, base_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Each dividend payment with every merged price at most ``days`` days before or after it.

    Time is cut into bins as long as a window. A window lies in one or two of them, so payments and prices
    meet by symbol and bin, and a symbol with very many prices is spread over its bins.
    """
    width = 2 * days + 1
    number = lambda day: F.floor(F.unix_date(day) / F.lit(width))
    prices = latest_daily_prices(price_rows(spark, base_dir), ["close"]).withColumn("bin", number(F.col("trade_date")))
    paid = dividend_rows(spark, base_dir).withColumn("symbol", trim_control("symbol"))
    bins = F.array_distinct(F.array(number(F.date_sub("pay_date", days)), number(F.date_add("pay_date", days))))
    offset = F.date_diff("trade_date", "pay_date")
    pairs = (paid.withColumn("bin", F.explode(bins)).join(prices, ["symbol", "bin"])
             .withColumn("day_offset", offset).where(F.abs("day_offset") <= days))
    # A payment has one merged price a day, so its window holds a few rows.
    last_before = F.max(F.when(F.col("day_offset") < 0, F.struct("trade_date", "close"))).over(Window.partitionBy("line_id"))
    return (pairs.withColumn("base", last_before["close"])
            .select("line_id", "symbol", "pay_date", "dividend", "trade_date", "day_offset", "close",
                    F.when(F.col("base") > 0, F.col("close") / F.col("base") - 1).alias("change")))


def price_activity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols, price days, volume and traded value per exchange, year and month, with totals at five higher levels.

    Prices are first combined to one row per exchange, symbol and month; only those few rows are copied
    for every level. Columns that a level doesn't group by are null.
    """
    prices = latest_daily_prices(price_rows(spark, base_dir), ["exchange", "close", "volume"])
    monthly = prices.groupBy("exchange", "symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")).agg(
        F.count(F.lit(1)).alias("price_days"), F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"),
        F.sum(F.col("close") * F.col("volume")).alias("value"))
    exchange, year, month = F.col("exchange"), F.col("year"), F.col("month")
    levels = [[exchange, year, month], [exchange, year], [exchange], [year, month], [year], []]
    return monthly.groupingSets(levels, exchange, year, month).agg(
        F.count_distinct("symbol").alias("symbols"), F.sum("price_days").alias("price_days"),
        F.sum("volume").cast("decimal(38,0)").alias("total_volume"), F.sum("value").alias("traded_value"))
