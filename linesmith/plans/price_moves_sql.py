"""DuckDB reference SQL for price moves around dividends and the activity totals."""

from __future__ import annotations

from linesmith.plans.sql_fragments import trim_control_sql
from linesmith.plans.stocks_sql import INGEST_DIVIDEND_LINES_SQL as _DIVIDENDS
from linesmith.plans.stocks_sql import UPSERT_DAILY_PRICES_SQL as _DAILY_PRICES

PRICES_AROUND_DIVIDENDS_SQL = f"""
WITH paid AS (
  SELECT line_id, {trim_control_sql('symbol')} AS symbol, pay_date, dividend FROM ({_DIVIDENDS})
), pairs AS (
  SELECT paid.*, p.trade_date, CAST(date_diff('day', pay_date, p.trade_date) AS INTEGER) AS day_offset, p.close
  FROM paid JOIN ({_DAILY_PRICES}) p ON p.symbol = paid.symbol AND abs(date_diff('day', pay_date, p.trade_date)) <= 10
), bases AS (
  SELECT line_id, arg_max(close, trade_date) AS base FROM pairs WHERE day_offset < 0 GROUP BY 1
)
SELECT pairs.*, CASE WHEN base > 0 THEN close / base - 1 END AS change FROM pairs LEFT JOIN bases USING (line_id)"""

PRICE_ACTIVITY_ROLLUP_SQL = f"""
SELECT exchange, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(DISTINCT symbol) AS symbols,
       count(*) AS price_days, CAST(sum(CAST(volume AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS total_volume,
       sum(close * volume) AS traded_value
FROM (SELECT *, year(trade_date) AS year, month(trade_date) AS month FROM ({_DAILY_PRICES}))
GROUP BY GROUPING SETS ((exchange, year, month), (exchange, year), (exchange), (year, month), (year), ())"""
