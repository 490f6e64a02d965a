"""DuckDB reference SQL for the data-quality summary."""

from linesmith.plans.scores_sql import SCORE_LINES_CLASSIFIED_SQL
from linesmith.plans.stocks_sql import (
    COMPANY_LINES_CLASSIFIED_SQL,
    DIVIDEND_LINES_CLASSIFIED_SQL,
    PRICE_LINES_CLASSIFIED_SQL,
)
from linesmith.plans.weather_sql import READING_LINES_CLASSIFIED_SQL, STATION_LINES_CLASSIFIED_SQL

_TABLES = {
    "price_lines": PRICE_LINES_CLASSIFIED_SQL,
    "dividend_lines": DIVIDEND_LINES_CLASSIFIED_SQL,
    "company_lines": COMPANY_LINES_CLASSIFIED_SQL,
    "score_lines": SCORE_LINES_CLASSIFIED_SQL,
    "station_lines": STATION_LINES_CLASSIFIED_SQL,
    "reading_lines": READING_LINES_CLASSIFIED_SQL,
}

INPUT_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'header') AS header_lines,
       count(*) FILTER (WHERE outcome = 'valid') AS valid_lines,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected_lines
FROM ({sql})""" for name, sql in _TABLES.items())
