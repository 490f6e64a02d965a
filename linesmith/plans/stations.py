"""Station records over long spans: outages, mergeable monthly summaries, level shifts and a layout by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions import int_or_null
from linesmith.operators import first_per_group, sorted_value_counts
from linesmith.plans.inputs import classified
from linesmith.plans.weather import counted_observations, monthly_temperature_anomalies
from linesmith.session import fresh_output_dir
from linesmith.sinks import write_parquet
from linesmith.sinks.versions import latest_version, mark_done, new_version
from linesmith.sources.lines import valid_rows

OUTAGE_DAYS = 7
SHIFT_MONTHS = 12
#: Size of the station counters as a power of two: about 0.8 % standard error.
COUNTER_BITS = 14
MINUTES_PER_DAY = 1440
#: Bits for each of latitude, longitude and month in the order of the layout by area.
PLACE_BITS = 10
AREA_COLUMNS = ["line_id", "station_id", "latitude", "longitude", "obs_date", "obs_time", "temperature"]


# ---- outages ---------------------------------------------------------------------

def observation_minute(date: Column, time: Column) -> Column:
    """Minutes since 1970 of a 'yyyyMMdd' date and 'HHmm' time in UTC; null unless both are real."""
    iso = F.concat_ws("-", F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2))
    day = F.when(date.rlike(r"\A[0-9]{8}\z"), iso.try_cast("date"))
    minute = F.when(time.rlike(r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"),
                    F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 3, 2).cast("int"))
    return F.unix_date(day).cast("bigint") * MINUTES_PER_DAY + minute


def station_outages(spark: SparkSession, base_dir: str, min_days: int = OUTAGE_DAYS) -> DataFrame:
    """Breaks of more than ``min_days`` days (1 or more) between two temperatures of a station.

    Time is cut into spans of ``min_days``. No outage fits inside a span, so the first and the last
    observation of each span tell all. They are combined before the shuffle, so a station with very many
    lines costs no more than any other.
    """
    length = min_days * MINUTES_PER_DAY
    seen = (counted_observations(spark, base_dir)
            .select("station_id", observation_minute(F.col("obs_date"), F.col("obs_time")).alias("minute"))
            .where("minute is not null"))
    spans = seen.groupBy("station_id", F.floor(F.col("minute") / F.lit(length)).alias("span")).agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"))
    following = F.lead("first").over(Window.partitionBy("station_id").orderBy("span"))
    moment = lambda name: F.timestamp_seconds(F.col(name) * 60).alias(name)
    return (spans.select("station_id", F.col("last").alias("last_seen"), following.alias("next_seen"))
            .withColumn("minutes", F.col("next_seen") - F.col("last_seen")).where(F.col("minutes") > length)
            .select("station_id", moment("last_seen"), moment("next_seen"), "minutes"))


# ---- monthly summaries -------------------------------------------------------------

def monthly_summaries(observations: DataFrame) -> DataFrame:
    """One small summary per month: how often each temperature occurs, and a counter of stations.

    Temperatures are four-digit numbers, so a summary has a bounded size however many lines it stands for.
    """
    counts = sorted_value_counts(observations, ["year_month"], "temperature", list_col="temperatures")
    stations = observations.groupBy("year_month").agg(F.hll_sketch_agg("station_id", COUNTER_BITS).alias("stations"))
    return counts.join(stations, "year_month")


def merged_summaries(summaries: DataFrame, groups: list[str]) -> DataFrame:
    """Add summaries up over ``groups``; the result is what all their lines at once would give."""
    values = (summaries.select(*groups, F.inline("temperatures"))
              .groupBy(*groups, "value").agg(F.sum("count").alias("count")))
    counts = values.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("temperatures"))
    return counts.join(summaries.groupBy(*groups).agg(F.hll_union_agg("stations").alias("stations")), groups)


def add_to_summaries(spark: SparkSession, observations: DataFrame, store: str) -> str:
    """Add a delivery to the summaries under ``store`` without reading earlier lines; returns the new version.

    A delivery must be added once.
    """
    summaries = monthly_summaries(observations)
    try:
        summaries = merged_summaries(read_summaries(spark, store).unionByName(summaries), ["year_month"])
    except FileNotFoundError:
        pass
    version = new_version(store)
    write_parquet(summaries, f"{version}/months", "snappy")
    mark_done(spark, version)
    return version


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The newest summaries under ``store``, one row per month."""
    return spark.read.parquet(f"{latest_version(spark, store)}/months")


def summaries_of_spans(summaries: DataFrame, spans: list[tuple[str, str]] | None = None) -> DataFrame:
    """Readings, stations and temperature quantiles of each span of months, from the stored summaries alone.

    A span is a first and a last month, compared as text. By default there is one for each year and one
    for all months.
    """
    month = F.col("year_month")
    span = lambda first, last: F.struct(first.alias("first_month"), last.alias("last_month"))
    if spans is None:
        ends = summaries.agg(F.min(month), F.max(month)).first()
        year = F.substring(month, 1, 4)
        asked = [span(F.concat(year, F.lit("01")), F.concat(year, F.lit("12"))), span(*map(F.lit, ends))]
    else:
        asked = [span(F.lit(first), F.lit(last)) for first, last in spans]
    within = F.filter(F.array_distinct(F.array(*asked)), lambda s: month.between(s["first_month"], s["last_month"]))
    merged = merged_summaries(summaries.select(F.inline(within), "temperatures", "stations"), ["first_month", "last_month"])

    readings = F.aggregate("temperatures", F.lit(0).cast("bigint"), lambda n, t: n + t["count"])

    def quantile(tenths: int) -> Column:
        """The temperature at position ceil(tenths / 10 * readings)."""
        position = F.floor((F.col("readings") * tenths + 9) / 10)
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("int").alias("found"))
        return F.aggregate("temperatures", start, lambda at, t: F.struct(
            (at["n"] + t["count"]).alias("n"),
            F.when((at["n"] < position) & (at["n"] + t["count"] >= position), t["value"]).otherwise(at["found"]).alias("found")))["found"]

    return merged.withColumn("readings", readings).select(
        "first_month", "last_month", "readings", F.hll_sketch_estimate("stations").alias("stations"),
        quantile(1).alias("p10"), quantile(5).alias("p50"), quantile(9).alias("p90"))


def temperature_sketches(spark: SparkSession, base_dir: str, spans: list[tuple[str, str]] | None = None) -> DataFrame:
    """Temperature quantiles and station counts of spans of months, from one stored summary per month.

    The latest delivery is added to the summaries of all earlier ones.
    """
    store = fresh_output_dir(spark, "temperature_sketches")
    observations = counted_observations(spark, base_dir)
    latest = F.lit(observations.agg(F.max("arrived_at")).first()[0])
    add_to_summaries(spark, observations.where(F.col("arrived_at") < latest), store)
    add_to_summaries(spark, observations.where(F.col("arrived_at") == latest), store)
    return summaries_of_spans(read_summaries(spark, store), spans)


# ---- level shifts -------------------------------------------------------------------

def temperature_shifts(spark: SparkSession, base_dir: str, min_months: int = SHIFT_MONTHS) -> DataFrame:
    """The month in which each station's temperature level most likely changed for good, and how clearly.

    Every split of a station's months with ``min_months`` on both sides is scored from running
    sums: how far the means of the two sides lie from the mean of all, in standard deviations.
    """
    station = Window.partitionBy("station_id")
    by_month = station.orderBy("year_month")
    value, n, k = F.col("anomaly"), F.col("n"), F.col("k")
    exact = value.cast("decimal(18,6)")  # sums of rounded values don't depend on their order
    splits = monthly_temperature_anomalies(spark, base_dir).select(
        "station_id", F.lead("year_month").over(by_month).alias("shift_month"), F.row_number().over(by_month).alias("k"),
        F.count(F.lit(1)).over(station).alias("n"), F.sum(exact).over(station).alias("total"),
        F.sum(exact).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.stddev_pop(value).over(station).alias("deviation"), (F.min(value).over(station) < F.max(value).over(station)).alias("varied"))
    mean_before, mean_after, mean = F.col("before") / k, (F.col("total") - F.col("before")) / (n - k), F.col("total") / n
    off = lambda side: F.pow((side - mean).cast("double"), F.lit(2))
    score = (k * off(mean_before) + (n - k) * off(mean_after)) / F.pow("deviation", F.lit(2))
    scored = splits.where((k >= min_months) & (n - k >= min_months) & F.col("varied")).select(
        "station_id", "shift_month", "k", F.round(mean_before, 6).cast("double").alias("mean_before"), F.round(mean_after, 6).cast("double").alias("mean_after"),
        F.round(score, 6).alias("score"))
    return first_per_group(scored, ["station_id"], [-F.col("score"), k], ["shift_month", "mean_before", "mean_after", "score"])


# ---- layout by area -----------------------------------------------------------------

def located_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid observations with latitude and longitude in thousandths of a degree (null when garbled)."""
    columns = ["line_id", "station_id", "obs_date", "obs_time", "temperature", "line"]
    return valid_rows(classified(spark, base_dir, "station_lines"), columns).select(
        "line_id", "station_id", int_or_null(F.substring("line", 29, 6)).alias("latitude"),
        int_or_null(F.substring("line", 35, 7)).alias("longitude"), "obs_date", "obs_time", "temperature")


def _near_key() -> Column:
    """A number that is close for observations close in latitude, longitude and month: their bits take turns."""
    month = F.coalesce(F.substring("obs_date", 1, 4).try_cast("int") * 12 + F.substring("obs_date", 5, 2).try_cast("int"), F.lit(0))
    cells = 1 << PLACE_BITS
    scaled = [F.floor((F.col("latitude") + 90_000) * cells / 180_001), F.floor((F.col("longitude") + 180_000) * cells / 360_001),
              month - 1900 * 12 - cells // 4]
    bounded = [F.greatest(F.least(c, F.lit(cells - 1)), F.lit(0)).cast("bigint") for c in scaled]
    bits = [F.shiftleft(F.shiftright(c, bit).bitwiseAND(1), 3 * bit + place) for place, c in enumerate(bounded) for bit in range(PLACE_BITS)]
    return sum(bits[1:], bits[0])


def write_by_area(spark: SparkSession, observations: DataFrame, root: str) -> str:
    """Write observations so that those near in place and time share files, with a list of what each file spans.

    Every run writes a new version, which replaces all earlier output for readers.
    """
    version = new_version(root)
    order = [F.col("latitude").isNull() | F.col("longitude").isNull(), _near_key(), F.col("obs_date"), F.col("line_id")]
    write_parquet(observations.repartitionByRange(*order).sortWithinPartitions(*order), f"{version}/rows", "snappy")
    written = spark.read.schema(observations.schema).parquet(f"{version}/rows")
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in ("latitude", "longitude", "obs_date") for f in (F.min, F.max)]
    write_parquet(written.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file")).agg(*ranges).coalesce(1),
                  f"{version}/files", "snappy")
    mark_done(spark, version)
    return version


def read_area(spark: SparkSession, root: str, south: int | None = None, north: int | None = None, west: int | None = None,
              east: int | None = None, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Observations within all given bounds, themselves included; files that lie outside are not opened."""
    version = latest_version(spark, root)
    files, rows = spark.read.parquet(f"{version}/files"), spark.read.parquet(f"{version}/rows")
    within, overlaps = F.lit(True), F.lit(True)
    for column, low, high in (("latitude", south, north), ("longitude", west, east), ("obs_date", first_date, last_date)):
        if low is not None:
            within, overlaps = within & (F.col(column) >= low), overlaps & (F.col(f"max_{column}") >= low)
        if high is not None:
            within, overlaps = within & (F.col(column) <= high), overlaps & (F.col(f"min_{column}") <= high)
    if all(b is None for b in (south, north, west, east, first_date, last_date)):
        return rows
    names = [r.file for r in files.where(overlaps).select("file").collect()]
    if not names:
        return rows.limit(0)
    return spark.read.schema(rows.schema).parquet(*(f"{version}/rows/{name}" for name in names)).where(within)


def station_lines_by_area(spark: SparkSession, base_dir: str, **bounds) -> DataFrame:
    """Weather observations written by place and time, and those within the bounds of ``read_area`` read back."""
    root = fresh_output_dir(spark, "station_lines_by_area")
    write_by_area(spark, located_observations(spark, base_dir), root)
    return read_area(spark, root, **bounds).select(*AREA_COLUMNS)
