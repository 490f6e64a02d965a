"""DuckDB reference SQL for the stock queries."""

from __future__ import annotations

from linesmith.plans.sql_fragments import (
    classified_sql,
    date_sql,
    decimal_sql,
    int_sql,
    rejected_sql,
    trim_control_sql,
    valid_sql,
)

_COMMA_FIELDS = r"string_split(regexp_replace(line, ',+$', ''), ',')"
_EXCHANGE_HEADER = trim_control_sql("split_part(line, ',', 1)") + " = 'exchange'"

PRICE_LINES_CLASSIFIED_SQL = classified_sql(
    "price_lines", _COMMA_FIELDS, _EXCHANGE_HEADER,
    checks=[("field_count", "len(f) <> 9"),
            ("bad_date", "trade_date IS NULL"),
            ("bad_number", "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL "
                           "OR volume IS NULL OR adj_close IS NULL")],
    values={"exchange": "f[1]", "symbol": "f[2]", "trade_date": date_sql("f[3]"),
            "open": decimal_sql("f[4]"), "high": decimal_sql("f[5]"), "low": decimal_sql("f[6]"),
            "close": decimal_sql("f[7]"), "volume": int_sql("f[8]", "BIGINT"),
            "adj_close": decimal_sql("f[9]")},
)

DIVIDEND_LINES_CLASSIFIED_SQL = classified_sql(
    "dividend_lines", _COMMA_FIELDS, _EXCHANGE_HEADER,
    checks=[("field_count", "len(f) <> 4"),
            ("bad_date", "pay_date IS NULL"),
            ("bad_number", "dividend IS NULL")],
    values={"exchange": "f[1]", "symbol": "f[2]", "pay_date": date_sql("f[3]"),
            "dividend": decimal_sql("f[4]")},
)

COMPANY_LINES_CLASSIFIED_SQL = classified_sql(
    "company_lines", r"string_split(regexp_replace(line, '\t+$', ''), chr(9))", "false",
    checks=[("field_count", "len(f) <> 2")],
    values={"symbol": trim_control_sql("f[1]"), "company_name": "f[2]"},
)

INGEST_PRICE_LINES_SQL = valid_sql(PRICE_LINES_CLASSIFIED_SQL, [
    "line_id", "exchange", "symbol", "trade_date", "open", "high", "low", "close", "volume",
    "adj_close"])
REJECTED_PRICE_LINES_SQL = rejected_sql(PRICE_LINES_CLASSIFIED_SQL)
INGEST_DIVIDEND_LINES_SQL = valid_sql(DIVIDEND_LINES_CLASSIFIED_SQL, [
    "line_id", "exchange", "symbol", "pay_date", "dividend"])
REJECTED_DIVIDEND_LINES_SQL = rejected_sql(DIVIDEND_LINES_CLASSIFIED_SQL)
INGEST_COMPANY_LINES_SQL = valid_sql(COMPANY_LINES_CLASSIFIED_SQL, [
    "line_id", "file_name", "line_no", "symbol", "company_name"])
REJECTED_COMPANY_LINES_SQL = rejected_sql(COMPANY_LINES_CLASSIFIED_SQL)

_PRICES = valid_sql(PRICE_LINES_CLASSIFIED_SQL, [
    "line_id", "file_name", "line_no", "arrived_at", "exchange", "symbol", "trade_date", "open",
    "high", "low", "close", "volume", "adj_close"])
_DIVIDENDS = INGEST_DIVIDEND_LINES_SQL

COMPANY_NAME_LOOKUP_SQL = f"""
SELECT symbol, company_name FROM ({INGEST_COMPANY_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY file_name DESC, line_no DESC) = 1"""

COMPANY_NAME_CHANGES_SQL = f"""
SELECT symbol, names, names[len(names)] AS current_name FROM (
  SELECT symbol, list(company_name ORDER BY file_name, line_no) AS names,
         count(DISTINCT company_name) AS distinct_names
  FROM ({INGEST_COMPANY_LINES_SQL}) GROUP BY symbol)
WHERE distinct_names >= 2"""

STOCK_YEARLY_REPORT_SQL = f"""
WITH u AS (
  SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, high, low, CAST(NULL AS DOUBLE) AS dividend
  FROM ({_PRICES})
  UNION ALL
  SELECT symbol, CAST(year(pay_date) AS INTEGER), NULL, NULL, dividend FROM ({_DIVIDENDS})
), agg AS (
  SELECT symbol, year, max(high) AS max_price, min(low) AS min_price,
         avg(dividend) AS avg_dividend
  FROM u GROUP BY symbol, year
), names AS ({COMPANY_NAME_LOOKUP_SQL})
SELECT agg.symbol, agg.year, names.company_name, max_price, min_price,
       avg_dividend
FROM agg LEFT JOIN names ON {trim_control_sql('agg.symbol')} = names.symbol"""

STOCK_YEARLY_REPORT_BY_YEAR_SQL = f"""
SELECT symbol, year, 'year=' || year AS folder, company_name, max_price, min_price, avg_dividend
FROM ({STOCK_YEARLY_REPORT_SQL})"""

UPSERT_DAILY_PRICES_SQL = f"""
SELECT {trim_control_sql('symbol')} AS symbol, trade_date, exchange, open, high, low, close, volume,
       adj_close, line_id
FROM ({_PRICES})
QUALIFY row_number() OVER (PARTITION BY {trim_control_sql('symbol')}, trade_date
                           ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1"""

STOCK_YEARLY_ACTIVITY_SQL = f"""
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS trading_days,
       CAST(sum(volume) AS BIGINT) AS total_volume, min(trade_date) AS first_date,
       max(trade_date) AS last_date
FROM ({UPSERT_DAILY_PRICES_SQL}) GROUP BY 1, 2"""

PEAK_VOLUME_DAY_PER_SYMBOL_YEAR_SQL = f"""
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, trade_date, volume, close
FROM ({UPSERT_DAILY_PRICES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, year(trade_date)
                           ORDER BY volume DESC, trade_date ASC) = 1"""

SYMBOL_YEAR_CLOSE_LISTS_SQL = f"""
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS days,
       list(close ORDER BY trade_date) AS closes
FROM ({UPSERT_DAILY_PRICES_SQL}) GROUP BY 1, 2"""

SYMBOL_YEAR_PERFORMANCE_SQL = f"""
WITH days AS (
  SELECT symbol, trade_date, CAST(year(trade_date) AS INTEGER) AS year, adj_close,
         lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
  FROM ({UPSERT_DAILY_PRICES_SQL}) WHERE adj_close > 0
), falls AS (
  SELECT *, adj_close / max(adj_close) OVER (PARTITION BY symbol, year ORDER BY trade_date) AS fall FROM days
)
SELECT symbol, year, count(*) AS days,
       arg_max(adj_close, trade_date) / arg_min(coalesce(before, adj_close), trade_date) AS growth,
       stddev_samp(adj_close / before - 1) AS volatility, min(fall) AS deepest_fall
FROM falls GROUP BY symbol, year"""

DIVIDEND_YIELD_AT_PAYMENT_SQL = f"""
WITH paid AS (
  SELECT line_id, {trim_control_sql('symbol')} AS symbol, pay_date, dividend FROM ({_DIVIDENDS})
), closes AS (SELECT symbol, trade_date, close FROM ({UPSERT_DAILY_PRICES_SQL}))
SELECT line_id, paid.symbol, pay_date, dividend, trade_date AS price_date, close,
       CASE WHEN close > 0 THEN dividend / close END AS dividend_yield
FROM paid ASOF LEFT JOIN closes ON paid.symbol = closes.symbol AND paid.pay_date >= closes.trade_date"""

STOCK_MONTHLY_HIGH_LOW_SQL = f"""
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       max(high) AS max_high, min(low) AS min_low, count(*) AS price_rows
FROM ({_PRICES}) GROUP BY 1, 2, 3"""

STOCK_YEARLY_DIVIDEND_SUMMARY_SQL = f"""
SELECT symbol, CAST(year(pay_date) AS INTEGER) AS year, count(*) AS payments,
       sum(dividend) AS total_dividend,
       max(dividend) AS max_dividend
FROM ({_DIVIDENDS}) GROUP BY 1, 2"""

TOP_RANGE_SYMBOLS_PER_YEAR_SQL = f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY relative_range DESC, symbol ASC)
                  AS INTEGER) AS rank,
       symbol, max_high, min_low, relative_range
FROM (
  SELECT CAST(year(trade_date) AS INTEGER) AS year, symbol, max(high) AS max_high, min(low) AS min_low,
         (max(high) - min(low)) / min(low) AS relative_range
  FROM ({_PRICES}) GROUP BY 1, 2 HAVING min(low) > 0)
QUALIFY rank <= 10"""

UNMATCHED_PRICE_SYMBOLS_SQL = f"""
SELECT p.symbol, p.price_rows FROM (
  SELECT {trim_control_sql('symbol')} AS symbol, count(*) AS price_rows FROM ({_PRICES}) GROUP BY 1) p
WHERE NOT EXISTS (SELECT 1 FROM ({COMPANY_NAME_LOOKUP_SQL}) c WHERE c.symbol = p.symbol)"""

DIVIDEND_ONLY_SYMBOL_YEARS_SQL = f"""
SELECT d.symbol, d.year, d.payments FROM (
  SELECT symbol, CAST(year(pay_date) AS INTEGER) AS year, count(*) AS payments
  FROM ({_DIVIDENDS}) GROUP BY 1, 2) d
WHERE NOT EXISTS (SELECT 1 FROM ({_PRICES}) p
                  WHERE p.symbol = d.symbol AND year(p.trade_date) = d.year)"""

PRICE_RANGE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT line_id, symbol, trade_date, open, high, low, close,
         CASE WHEN low > high THEN 'low_above_high'
              WHEN open < low OR open > high THEN 'open_outside'
              WHEN close < low OR close > high THEN 'close_outside' END AS violation
  FROM ({_PRICES}))
WHERE violation IS NOT NULL"""

DUPLICATE_PRICE_KEYS_SQL = f"""
SELECT {trim_control_sql('symbol')} AS symbol, trade_date, count(*) AS copies,
       count(DISTINCT close) AS closes, count(DISTINCT file_name) AS files
FROM ({_PRICES}) GROUP BY 1, 2 HAVING count(*) >= 2"""
