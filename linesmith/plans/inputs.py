"""Classified raw inputs, read from a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesmith.sources import scores, stocks, weather
from linesmith.sources.lines import read_line_table

PARSERS = {
    "price_lines": stocks.classify_price_lines,
    "dividend_lines": stocks.classify_dividend_lines,
    "company_lines": stocks.classify_company_lines,
    "score_lines": scores.classify_score_lines,
    "station_lines": weather.classify_station_lines,
    "reading_lines": weather.classify_reading_lines,
}


def classified(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Every line of a raw line table with its outcome, reason and typed values."""
    return PARSERS[table](read_line_table(spark, base_dir, table))
