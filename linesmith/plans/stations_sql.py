"""DuckDB reference SQL for the queries over long station records."""

from __future__ import annotations

from linesmith.plans.weather_sql import MONTHLY_TEMPERATURE_ANOMALIES_SQL as _ANOMALIES
from linesmith.plans.weather_sql import STATION_LINES_CLASSIFIED_SQL

STATION_OUTAGES_SQL = rf"""
WITH moments AS (
  SELECT DISTINCT station_id, TRY_CAST(substr(line, 16, 4) || '-' || substr(line, 20, 2) || '-' || substr(line, 22, 2) || ' '
                                       || substr(line, 24, 2) || ':' || substr(line, 26, 2) || ':00' AS TIMESTAMP) AS moment
  FROM ({STATION_LINES_CLASSIFIED_SQL}) WHERE outcome = 'valid' AND raw_temp <> 9999
    AND regexp_full_match(substr(line, 16, 12), '[0-9]{{12}}') AND substr(line, 24, 2) < '24' AND substr(line, 26, 2) < '60'
), gaps AS (
  SELECT station_id, moment AS last_seen, lead(moment) OVER (PARTITION BY station_id ORDER BY moment) AS next_seen
  FROM moments WHERE moment IS NOT NULL
)
SELECT station_id, last_seen, next_seen, date_diff('minute', last_seen, next_seen) AS minutes
FROM gaps WHERE date_diff('minute', last_seen, next_seen) > 7 * 1440"""

TEMPERATURE_SHIFTS_SQL = f"""
WITH months AS (
  SELECT station_id, year_month, anomaly, row_number() OVER w AS k, count(*) OVER s AS n, avg(anomaly) OVER s AS mean,
         stddev_pop(anomaly) OVER s AS deviation, avg(anomaly) OVER w AS mean_before,
         avg(anomaly) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS mean_after, lead(year_month) OVER w AS shift_month
  FROM (SELECT station_id, year_month, CAST(anomaly AS DECIMAL(18, 6)) AS anomaly FROM ({_ANOMALIES})) WINDOW s AS (PARTITION BY station_id), w AS (PARTITION BY station_id ORDER BY year_month)
), scored AS (
  SELECT *, round((k * (mean_before - mean) ** 2 + (n - k) * (mean_after - mean) ** 2) / deviation ** 2, 6) AS score
  FROM months WHERE k >= 12 AND n - k >= 12 AND deviation > 0
)
SELECT station_id, shift_month, round(mean_before, 6) AS mean_before, round(mean_after, 6) AS mean_after, score FROM scored
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY score DESC, k) = 1"""

STATION_LINES_BY_AREA_SQL = rf"""
SELECT line_id, station_id,
       CASE WHEN regexp_full_match(trim(substr(line, 29, 6), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(line, 29, 6), ' ') AS INTEGER) END AS latitude,
       CASE WHEN regexp_full_match(trim(substr(line, 35, 7), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(line, 35, 7), ' ') AS INTEGER) END AS longitude,
       obs_date, obs_time, CASE WHEN raw_temp <> 9999 THEN raw_temp END AS temperature
FROM ({STATION_LINES_CLASSIFIED_SQL}) WHERE outcome = 'valid'"""
