"""DuckDB reference SQL for stocks that move together."""

from __future__ import annotations

from linesmith.plans.stocks_sql import UPSERT_DAILY_PRICES_SQL as _DAILY_PRICES

SYMBOLS_MOVING_TOGETHER_SQL = f"""
WITH returns AS (
  SELECT symbol, trade_date, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS change
  FROM ({_DAILY_PRICES}) WHERE adj_close > 0
), pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.change, b.change) AS correlation
  FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  WHERE a.change IS NOT NULL AND b.change IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 60 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) <= 5"""
