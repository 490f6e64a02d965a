"""Data-quality summary of the raw line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.plans.inputs import PARSERS, classified
from linesmith.sources.lines import HEADER, REJECTED, VALID


def outcome_counts(lines: DataFrame, table_name: str) -> DataFrame:
    """One row: lines read, header lines skipped, valid lines and rejected lines."""
    outcome = F.col("outcome")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == HEADER).alias("header_lines"),
        F.count_if(outcome == VALID).alias("valid_lines"),
        F.count_if(outcome == REJECTED).alias("rejected_lines"),
    ).select(F.lit(table_name).alias("table_name"), "lines", "header_lines", "valid_lines",
             "rejected_lines")


def input_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, headers skipped, valid and rejected lines of each raw line table."""
    parts = [outcome_counts(classified(spark, base_dir, t), t) for t in PARSERS]
    return reduce(DataFrame.unionByName, parts)
