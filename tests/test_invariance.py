"""Results do not depend on the number of shuffle partitions or on adaptive re-planning."""

import pytest

from linesmith.plans import records, scores, stocks, weather
from tests.compare import data_dir, spark_rows

QUERIES = [stocks.stock_yearly_report, stocks.company_name_lookup, stocks.upsert_daily_prices,
           stocks.peak_volume_day_per_symbol_year, scores.top_scorer_by_band,
           scores.top_k_scorers_by_band, weather.monthly_coldest_observation,
           weather.monthly_temperature_positions, weather.monthly_sorted_temperatures,
           records.keyed_records_key_counts]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_under_other_partitioning(spark, query):
    base = data_dir("odd")
    reference = spark_rows(query(spark, base))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for partitions, adaptive in (("1", "true"), ("13", "false")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            assert spark_rows(query(spark, base)) == reference
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
