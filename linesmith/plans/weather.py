"""Weather jobs over fixed-width station observations and daily readings.

An observation *counts* when its line is valid and its temperature is not
the missing marker; year_month, station_id, obs_date and obs_time are the
raw character ranges of the line.  Temperatures are tenths of a degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.operators import (
    first_per_group,
    positions_within_groups,
    secondary_sort,
    sorted_list_per_group,
)
from linesmith.plans.inputs import classified
from linesmith.sources.lines import read_line_table, rejected_rows, valid_rows
from linesmith.sources.weather import READING_COLUMNS, STATION_COLUMNS

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01
DEFAULT_MAX_DELAY_DAYS = 500
MICROS_PER_DAY = 86_400_000_000


# ---- station observations ---------------------------------------------------

def observation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid observations (missing temperatures kept as null) with arrival time."""
    return valid_rows(classified(spark, base_dir, "station_lines"),
                      [*STATION_COLUMNS, "file_name", "line_no", "arrived_at"])


def counted_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid observations with a temperature (the missing marker excluded)."""
    return observation_rows(spark, base_dir).where(F.col("temperature").isNotNull())


def ingest_station_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation table: one row per valid line, missing temperatures null."""
    return valid_rows(classified(spark, base_dir, "station_lines"), STATION_COLUMNS)


def rejected_station_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather lines too short or with an unreadable temperature, with the reason."""
    return rejected_rows(classified(spark, base_dir, "station_lines"))


def monthly_minimum(observations: DataFrame) -> DataFrame:
    """Lowest temperature per month of the given observations."""
    return observations.groupBy("year_month").agg(F.min("temperature").alias("temperature"))


def monthly_min_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest air temperature per month."""
    return monthly_minimum(counted_observations(spark, base_dir))


def monthly_min_temperature_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """'yyyyMM<TAB>temperature' text lines of the monthly minimum."""
    m = monthly_min_temperature(spark, base_dir)
    return m.select(F.concat_ws("\t", "year_month", F.col("temperature").cast("string")).alias("line"))


def monthly_temperature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, extremes and mean temperature per month."""
    return (counted_observations(spark, base_dir).groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_t"),
                 F.max("temperature").alias("max_t"), F.avg("temperature").alias("mean_t")))


def station_monthly_min_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (station, month); partial aggregation keeps a dominant station cheap."""
    return (counted_observations(spark, base_dir).groupBy("station_id", "year_month")
            .agg(F.min("temperature").alias("temperature"), F.count(F.lit(1)).alias("readings")))


def daily_station_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest temperature and reading count per station and day."""
    return (counted_observations(spark, base_dir).groupBy("station_id", "obs_date")
            .agg(F.min("temperature").alias("min_t"), F.max("temperature").alias("max_t"),
                 F.count(F.lit(1)).alias("readings")))


def monthly_coldest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coldest observation per month; ties to smallest (station, date, time, line_id)."""
    order = [F.col(c) for c in ["temperature", "station_id", "obs_date", "obs_time", "line_id"]]
    return first_per_group(counted_observations(spark, base_dir), ["year_month"], order,
                           ["temperature", "station_id", "obs_date", "obs_time", "line_id"])


def monthly_temperature_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted observation's 1-based place in its month by (temperature, line_id)."""
    obs = counted_observations(spark, base_dir).select("line_id", "year_month", "temperature")
    return positions_within_groups(obs, ["year_month"], "temperature", ["line_id"])


def monthly_observations_secondary_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted observation by month, coldest first.

    Rows are in (year_month, temperature, line_id) order within and across
    partitions, so a consumer can stream a month in temperature order.  A
    large month spans several neighbouring partitions, each sorted by a task
    of its own.
    """
    obs = counted_observations(spark, base_dir).select("year_month", "temperature", "station_id",
                                                        "obs_date", "obs_time", "line_id")
    return secondary_sort(obs, ["year_month"], ["temperature", "line_id"])


def late_station_lines(spark: SparkSession, base_dir: str,
                       max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> DataFrame:
    """Observations that arrived more than ``max_delay_days`` whole days after their date."""
    d = F.col("obs_date")
    iso = F.concat_ws("-", F.substring(d, 1, 4), F.substring(d, 5, 2), F.substring(d, 7, 2))
    observed = F.when(d.rlike(r"\A[0-9]{8}\z"), iso.try_cast("date"))
    elapsed = F.unix_micros("arrived_at") - F.unix_date("obs_day").cast("bigint") * MICROS_PER_DAY
    # Whole days, rounded down (exact integer floor division).
    days = ((elapsed - F.pmod(elapsed, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    return (observation_rows(spark, base_dir)
            .withColumn("obs_day", observed)
            .where(F.col("obs_day").isNotNull())
            .select("line_id", "station_id", F.col("obs_day").alias("obs_date"), "arrived_at",
                    days.alias("delay_days"))
            .where(F.col("delay_days") > max_delay_days))


def repeated_station_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line texts delivered at least twice, with copies and distinct files.

    Texts are counted by a 64-bit hash first.  Only lines whose hash occurs
    again are then grouped, by their exact text, so lines that were delivered
    once never take part in that shuffle.
    """
    lines = read_line_table(spark, base_dir, "station_lines").select(
        "line", "file_name", F.xxhash64("line").alias("_hash"))
    again = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    per_file = lines.join(again, "_hash", "left_semi").groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy("line")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
            .where(F.col("copies") >= 2))


def monthly_temperature_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each station's monthly mean lies from its normal for that calendar month.

    The normal is the mean of the station's monthly means over the years.
    Lines delivered again count once; they are told apart by a 256-bit digest,
    which is shorter to shuffle than the line.
    """
    once = (valid_rows(classified(spark, base_dir, "station_lines"), ["station_id", "year_month", "temperature", "line"])
            .where(F.col("temperature").isNotNull())
            .select("station_id", "year_month", "temperature", F.unhex(F.sha2("line", 256)).alias("_text")).distinct())
    same_month = Window.partitionBy("station_id", F.right("year_month", F.lit(2)))
    return (once.groupBy("station_id", "year_month").agg(F.avg("temperature").alias("month_mean"))
            .withColumn("years", F.count(F.lit(1)).over(same_month))
            .withColumn("normal_mean", F.avg("month_mean").over(same_month))
            .withColumn("anomaly", F.round(F.col("month_mean") - F.col("normal_mean"), 6)))


def approx_monthly_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per month."""
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (counted_observations(spark, base_dir).groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("year_month", "readings", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_stations_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of reporting stations per month (HyperLogLog)."""
    return (counted_observations(spark, base_dir).groupBy("year_month")
            .agg(F.approx_count_distinct("station_id", DISTINCT_RSD).cast("bigint").alias("stations")))


# ---- daily readings ----------------------------------------------------------

def reading_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid daily readings (missing temperatures null)."""
    return valid_rows(classified(spark, base_dir, "reading_lines"), READING_COLUMNS)


def ingest_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily readings: one row per valid line, repeats kept."""
    return reading_rows(spark, base_dir)


def rejected_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reading lines that could not be parsed, with the reason."""
    return rejected_rows(classified(spark, base_dir, "reading_lines"))


def kept_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a temperature, keyed by 'yyyyMM' (zero-padded year and month)."""
    return (reading_rows(spark, base_dir)
            .where(F.col("temperature").isNotNull())
            .withColumn("year_month", F.format_string("%04d%02d", "year", "month")))


def monthly_sorted_temperatures(spark: SparkSession, base_dir: str,
                                descending: bool = False) -> DataFrame:
    """Every kept reading of each month as one sorted list (ascending by default)."""
    return sorted_list_per_group(kept_readings(spark, base_dir), ["year_month"], "temperature",
                                 descending=descending, list_col="temperatures")


def monthly_sorted_temperatures_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly reading lists in descending order."""
    return monthly_sorted_temperatures(spark, base_dir, descending=True)


def sorted_temperature_lines(lists: DataFrame) -> DataFrame:
    """'yyyy-MM<TAB>t1,t2,...' per month."""
    ym = F.col("year_month")
    label = F.concat(F.substring(ym, 1, 4), F.lit("-"), F.expr("substring(year_month, 5)"))
    text = F.array_join(F.col("temperatures").cast("array<string>"), ",")
    return lists.select(F.concat(label, F.lit("\t"), text).alias("line"))


def monthly_sorted_temperatures_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ascending monthly reading lists as 'yyyy-MM<TAB>t1,t2,...' lines."""
    return sorted_temperature_lines(monthly_sorted_temperatures(spark, base_dir))


def reading_month_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coldest and warmest reading and reading count per month."""
    return (kept_readings(spark, base_dir).groupBy("year_month")
            .agg(F.min("temperature").alias("min_t"), F.max("temperature").alias("max_t"),
                 F.count(F.lit(1)).alias("readings")))
