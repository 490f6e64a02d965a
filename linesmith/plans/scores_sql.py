"""DuckDB reference SQL for the score queries."""

from __future__ import annotations

from linesmith.plans.sql_fragments import classified_sql, int_sql, rejected_sql, valid_sql

SCORE_LINES_CLASSIFIED_SQL = classified_sql(
    "score_lines", r"string_split(regexp_replace(line, '\r$', ''), chr(9))", "false",
    checks=[("field_count", "len(f) < 4"), ("bad_age", "age IS NULL"), ("bad_score", "score IS NULL")],
    values={"name": "f[1]", "age": int_sql("f[2]"), "gender": "f[3]", "score": int_sql("f[4]")},
)

INGEST_SCORE_LINES_SQL = valid_sql(SCORE_LINES_CLASSIFIED_SQL, [
    "line_id", "file_name", "line_no", "name", "age", "gender", "score"])
REJECTED_SCORE_LINES_SQL = rejected_sql(SCORE_LINES_CLASSIFIED_SQL)

_BANDED = f"""
SELECT *, CAST(CASE WHEN age <= 20 THEN 0 WHEN age <= 50 THEN 1 ELSE 2 END AS INTEGER) AS band
FROM ({INGEST_SCORE_LINES_SQL})"""

TOP_SCORER_BY_BAND_SQL = f"""
SELECT band, gender, name, age, score, line_id FROM ({_BANDED})
QUALIFY row_number() OVER (PARTITION BY band, gender
                           ORDER BY score DESC, file_name, line_no, line_id) = 1"""

TOP_SCORER_BY_BAND_LINES_SQL = f"""
SELECT band, name || chr(9) || 'age- ' || CAST(age AS VARCHAR) || chr(9) || gender || chr(9)
             || 'score-' || CAST(score AS VARCHAR) AS line
FROM ({TOP_SCORER_BY_BAND_SQL})"""

TOP_K_SCORERS_BY_BAND_SQL = f"""
SELECT band, gender, CAST(row_number() OVER (PARTITION BY band, gender
                     ORDER BY score DESC, file_name, line_no, line_id) AS INTEGER) AS rank,
       line_id, name, age, score
FROM ({_BANDED})
QUALIFY rank <= 3"""

TOP_SCORERS_WITH_TIES_SQL = f"""
SELECT line_id, band, gender, name, age, score FROM ({_BANDED})
QUALIFY score = max(score) OVER (PARTITION BY band, gender)"""

BAND_GENDER_SCORE_STATS_SQL = f"""
SELECT band, gender, count(*) AS people, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS avg_score
FROM ({_BANDED}) GROUP BY band, gender"""
