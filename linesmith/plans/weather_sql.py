"""DuckDB reference SQL for the weather queries."""

from __future__ import annotations

from linesmith.plans.sql_fragments import SQL_INT, classified_sql, int_sql, rejected_sql

_TEMP = f"trim(substr(line, 88, 5), ' ')"

STATION_LINES_CLASSIFIED_SQL = classified_sql(
    "station_lines", "NULL", "false",
    checks=[("too_short", "length(line) < 92"), ("bad_temperature", "raw_temp IS NULL")],
    values={"station_id": "substr(line, 5, 11)", "obs_date": "substr(line, 16, 8)",
            "obs_time": "substr(line, 24, 4)", "year_month": "substr(line, 16, 6)",
            "raw_temp": f"(CASE WHEN regexp_full_match({_TEMP}, '{SQL_INT}') "
                        f"THEN TRY_CAST({_TEMP} AS INTEGER) END)"},
)

_OBS = f"""
SELECT line_id, file_name, line_no, arrived_at, station_id, obs_date, obs_time, year_month,
       CASE WHEN raw_temp <> 9999 THEN raw_temp END AS temperature
FROM ({STATION_LINES_CLASSIFIED_SQL}) WHERE outcome = 'valid'"""

_COUNTED = f"SELECT * FROM ({_OBS}) WHERE temperature IS NOT NULL"

INGEST_STATION_LINES_SQL = f"""
SELECT line_id, station_id, obs_date, obs_time, year_month, temperature FROM ({_OBS})"""
REJECTED_STATION_LINES_SQL = rejected_sql(STATION_LINES_CLASSIFIED_SQL)

MONTHLY_MIN_TEMPERATURE_SQL = f"""
SELECT year_month, min(temperature) AS temperature FROM ({_COUNTED}) GROUP BY year_month"""

MONTHLY_MIN_TEMPERATURE_LINES_SQL = f"""
SELECT year_month || chr(9) || CAST(temperature AS VARCHAR) AS line
FROM ({MONTHLY_MIN_TEMPERATURE_SQL})"""

MONTHLY_TEMPERATURE_STATS_SQL = f"""
SELECT year_month, count(*) AS readings, min(temperature) AS min_t, max(temperature) AS max_t,
       avg(temperature) AS mean_t
FROM ({_COUNTED}) GROUP BY year_month"""

STATION_MONTHLY_MIN_TEMPERATURE_SQL = f"""
SELECT station_id, year_month, min(temperature) AS temperature, count(*) AS readings
FROM ({_COUNTED}) GROUP BY 1, 2"""

DAILY_STATION_TEMPERATURE_RANGE_SQL = f"""
SELECT station_id, obs_date, min(temperature) AS min_t, max(temperature) AS max_t, count(*) AS readings
FROM ({_COUNTED}) GROUP BY 1, 2"""

MONTHLY_COLDEST_OBSERVATION_SQL = f"""
SELECT year_month, temperature, station_id, obs_date, obs_time, line_id FROM ({_COUNTED})
QUALIFY row_number() OVER (PARTITION BY year_month
                           ORDER BY temperature, station_id, obs_date, obs_time, line_id) = 1"""

MONTHLY_TEMPERATURE_POSITIONS_SQL = f"""
SELECT line_id, year_month, temperature,
       row_number() OVER (PARTITION BY year_month ORDER BY temperature, line_id) AS position
FROM ({_COUNTED})"""

MONTHLY_OBSERVATIONS_SECONDARY_SORTED_SQL = f"""
SELECT year_month, temperature, station_id, obs_date, obs_time, line_id FROM ({_COUNTED})"""

LATE_STATION_LINES_SQL = f"""
SELECT * FROM (
  SELECT line_id, station_id, obs_day AS obs_date, arrived_at,
         CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(obs_day AS TIMESTAMP))) / 86400000000.0)
              AS INTEGER) AS delay_days
  FROM (SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{{8}}')
                       THEN TRY_CAST(substr(obs_date, 1, 4) || '-' || substr(obs_date, 5, 2) || '-'
                                     || substr(obs_date, 7, 2) AS DATE) END AS obs_day
        FROM ({_OBS}))
  WHERE obs_day IS NOT NULL)
WHERE delay_days > 500"""

REPEATED_STATION_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM station_lines GROUP BY line HAVING count(*) >= 2"""

_READINGS_CLASSIFIED = classified_sql(
    "reading_lines", r"string_split(regexp_replace(line, ',+$', ''), ',')",
    "trim(split_part(line, ',', 1), ' ') = 'year'",
    checks=[("field_count", "len(f) <> 4"),
            ("bad_number", "year IS NULL OR month IS NULL OR day IS NULL OR raw_temp IS NULL")],
    values={"year": int_sql("f[1]"), "month": int_sql("f[2]"), "day": int_sql("f[3]"),
            "raw_temp": int_sql("f[4]")},
)
READING_LINES_CLASSIFIED_SQL = _READINGS_CLASSIFIED

INGEST_READING_LINES_SQL = f"""
SELECT line_id, year, month, day, CASE WHEN raw_temp <> 9999 THEN raw_temp END AS temperature
FROM ({_READINGS_CLASSIFIED}) WHERE outcome = 'valid'"""
REJECTED_READING_LINES_SQL = rejected_sql(_READINGS_CLASSIFIED)

_KEPT = f"""
SELECT printf('%04d%02d', year, month) AS year_month, temperature
FROM ({INGEST_READING_LINES_SQL}) WHERE temperature IS NOT NULL"""

MONTHLY_SORTED_TEMPERATURES_SQL = f"""
SELECT year_month, list(temperature ORDER BY temperature) AS temperatures FROM ({_KEPT}) GROUP BY 1"""

MONTHLY_SORTED_TEMPERATURES_DESC_SQL = f"""
SELECT year_month, list(temperature ORDER BY temperature DESC) AS temperatures
FROM ({_KEPT}) GROUP BY 1"""

MONTHLY_SORTED_TEMPERATURES_LINES_SQL = f"""
SELECT substr(year_month, 1, 4) || '-' || substr(year_month, 5) || chr(9)
       || array_to_string(temperatures, ',') AS line
FROM ({MONTHLY_SORTED_TEMPERATURES_SQL})"""

READING_MONTH_EXTREMES_SQL = f"""
SELECT year_month, min(temperature) AS min_t, max(temperature) AS max_t, count(*) AS readings
FROM ({_KEPT}) GROUP BY 1"""

MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH once AS (
  SELECT DISTINCT line, substr(line, 5, 11) AS station_id, year_month, raw_temp
  FROM ({STATION_LINES_CLASSIFIED_SQL}) WHERE outcome = 'valid' AND raw_temp <> 9999
), months AS (
  SELECT station_id, year_month, avg(raw_temp) AS month_mean FROM once GROUP BY 1, 2
), normals AS (
  SELECT *, count(*) OVER w AS years, avg(month_mean) OVER w AS normal_mean
  FROM months WINDOW w AS (PARTITION BY station_id, right(year_month, 2))
)
SELECT *, round(month_mean - normal_mean, 6) AS anomaly FROM normals"""
