"""DuckDB reference SQL for the price history and the delivery report."""

from __future__ import annotations

from linesmith.plans.sql_fragments import trim_control_sql
from linesmith.plans.stocks_sql import PRICE_LINES_CLASSIFIED_SQL

_VALUES = "exchange, open, high, low, close, volume, adj_close"
_SYMBOL = trim_control_sql("symbol")

DAILY_PRICE_HISTORY_SQL = f"""
WITH arrivals AS (
  SELECT {_SYMBOL} AS symbol, trade_date, arrived_at, {_VALUES}, row({_VALUES}) AS own
  FROM ({PRICE_LINES_CLASSIFIED_SQL}) WHERE outcome = 'valid'
  QUALIFY row_number() OVER (PARTITION BY {_SYMBOL}, trade_date, arrived_at ORDER BY file_name DESC, line_no DESC) = 1
), versions AS (
  SELECT * FROM arrivals
  QUALIFY own IS DISTINCT FROM lag(own) OVER (PARTITION BY symbol, trade_date ORDER BY arrived_at)
)
SELECT symbol, trade_date, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY symbol, trade_date ORDER BY arrived_at) AS valid_to, {_VALUES}
FROM versions"""

PRICE_DELIVERY_REPORT_SQL = f"""
WITH lines AS (
  SELECT arrived_at, file_name, count(*) AS lines, count(*) FILTER (outcome = 'rejected') AS rejected_lines
  FROM ({PRICE_LINES_CLASSIFIED_SQL}) GROUP BY ALL
), days AS (
  SELECT {_SYMBOL} AS symbol, trade_date, arrived_at, file_name, row({_VALUES}) AS own
  FROM ({PRICE_LINES_CLASSIFIED_SQL}) WHERE outcome = 'valid'
  QUALIFY row_number() OVER (PARTITION BY {_SYMBOL}, trade_date, arrived_at, file_name ORDER BY line_no DESC) = 1
), compared AS (
  SELECT *, lag(own) OVER (PARTITION BY symbol, trade_date ORDER BY arrived_at, file_name) AS before FROM days
), counts AS (
  SELECT arrived_at, file_name, count(*) FILTER (before IS NULL) AS new_days,
         count(*) FILTER (before IS NOT NULL AND before <> own) AS revised_days, count(*) FILTER (before = own) AS repeated_days
  FROM compared GROUP BY ALL
)
SELECT arrived_at, file_name, lines, rejected_lines, coalesce(new_days, 0), coalesce(revised_days, 0), coalesce(repeated_days, 0)
FROM lines LEFT JOIN counts USING (arrived_at, file_name)"""
