"""Temporary views over the typed tables and reports, for SQL users.

    register_views(spark, "/data/in")
    spark.sql("SELECT symbol, year, max_price FROM stock_yearly_report WHERE year = 2010")

Views are lazy: each query over a view runs the same plan as the function
behind it, so filters and column choices still reach the scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from linesmith.plans import quality, records, scores, stocks, weather

VIEWS = {
    "prices": stocks.ingest_price_lines,
    "dividends": stocks.ingest_dividend_lines,
    "company_names": stocks.company_name_lookup,
    "daily_prices": stocks.upsert_daily_prices,
    "stock_yearly_report": stocks.stock_yearly_report,
    "scores": scores.ingest_score_lines,
    "top_scorers": scores.top_scorer_by_band,
    "observations": weather.ingest_station_lines,
    "monthly_min_temperature": weather.monthly_min_temperature,
    "readings": weather.ingest_reading_lines,
    "monthly_sorted_temperatures": weather.monthly_sorted_temperatures,
    "keyed_records": records.scan_keyed_records,
    "input_quality": quality.input_quality_summary,
}


def register_views(spark: SparkSession, base_dir: str, prefix: str = "") -> list[str]:
    """Create or replace one temporary view per entry of ``VIEWS``; returns their names."""
    names = []
    for name, query in VIEWS.items():
        view = f"{prefix}{name}"
        query(spark, base_dir).createOrReplaceTempView(view)
        names.append(view)
    return names
