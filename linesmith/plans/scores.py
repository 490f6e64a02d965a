"""Score jobs: top scorers per age band and gender, and score statistics.

Ages fall in bands by inclusive upper bounds (0: up to 20, 1: 21-50, 2: above
50; negative ages are band 0).  Gender is grouped exactly as written.  Ties
on score go to the line first in input order, the smallest
(file_name, line_no), so the result never depends on how input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import age_band, first_per_group, top_k_per_group
from linesmith.plans.inputs import classified
from linesmith.sources.lines import rejected_rows, valid_rows
from linesmith.sources.scores import SCORE_COLUMNS

GROUP = ["band", "gender"]
DEFAULT_TOP_K = 3


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid score lines with their input position (file_name, line_no)."""
    return valid_rows(classified(spark, base_dir, "score_lines"), SCORE_COLUMNS)


def ingest_score_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed score table: one row per valid line, repeats kept."""
    return score_rows(spark, base_dir)


def rejected_score_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score lines that could not be parsed, with the reason."""
    return rejected_rows(classified(spark, base_dir, "score_lines"))


def banded(scores: DataFrame) -> DataFrame:
    """Score rows with their age band."""
    return scores.withColumn("band", age_band(F.col("age")))


def best_per_band(scores: DataFrame) -> DataFrame:
    """Highest score per (band, gender); ties to the earliest line in input order."""
    order = [-F.col("score").cast("bigint"), F.col("file_name"), F.col("line_no"), F.col("line_id")]
    return first_per_group(banded(scores), GROUP, order, ["name", "age", "score", "line_id"])


def top_scorer_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top scorer per age band and gender; ties go to the earliest line."""
    return best_per_band(score_rows(spark, base_dir))


def scorer_lines(winners: DataFrame) -> DataFrame:
    """Text line per winner: name, 'age- <age>', gender, 'score-<score>', tab-separated."""
    line = F.concat_ws("\t", F.col("name"), F.concat(F.lit("age- "), F.col("age").cast("string")),
                       F.col("gender"), F.concat(F.lit("score-"), F.col("score").cast("string")))
    return winners.select("band", "gender", line.alias("line"))


def top_scorer_by_band_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top scorers as text lines, with their band."""
    return scorer_lines(top_scorer_by_band(spark, base_dir)).select("band", "line")


def top_k_scorers_by_band(spark: SparkSession, base_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k best scorers per age band and gender, ranked; ties by input order."""
    order = [F.col("score").desc(), F.col("file_name").asc(), F.col("line_no").asc(),
             F.col("line_id").asc()]
    ranked = top_k_per_group(banded(score_rows(spark, base_dir)), GROUP, order, k)
    return ranked.select("band", "gender", F.col("rank").cast("int").alias("rank"), "line_id",
                         "name", "age", "score")


def top_scorers_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line whose score equals the best of its (band, gender).

    The per-group maxima form a small table (one row per group); adaptive
    execution broadcasts it, so the large side is never shuffled by a key
    that may hold most of the rows.
    """
    rows = banded(score_rows(spark, base_dir))
    best = rows.groupBy(*GROUP).agg(F.max("score").alias("score"))
    return (rows.join(best, [*GROUP, "score"], "left_semi")
            .select("line_id", "band", "gender", "name", "age", "score"))


def band_gender_score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, extremes and mean score per age band and gender."""
    return (banded(score_rows(spark, base_dir)).groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("people"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), F.avg("score").alias("avg_score")))
