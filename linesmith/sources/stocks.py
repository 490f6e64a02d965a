"""Parsers for the stock inputs: daily prices, dividends and the company list.

Prices and dividends are comma-separated with no quoting; a line whose first
field (control characters trimmed) is 'exchange' is a header, wherever it
occurs.  Trailing commas are dropped before the field count is checked.  The
company list is tab-separated, symbol then name, without a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions import (
    decimal_or_null,
    field,
    long_or_null,
    split_fields,
    strip_trailing,
    trim_control,
    ymd_date_or_null,
)
from linesmith.sources.lines import LineClassifier

PRICE_FIELDS = 9
DIVIDEND_FIELDS = 4
COMPANY_FIELDS = 2
HEADER_TOKEN = "exchange"

PRICE_COLUMNS = ["line_id", "exchange", "symbol", "trade_date", "open", "high", "low",
                 "close", "volume", "adj_close"]
DIVIDEND_COLUMNS = ["line_id", "exchange", "symbol", "pay_date", "dividend"]
COMPANY_COLUMNS = ["line_id", "file_name", "line_no", "symbol", "company_name"]


def _comma_fields(line):
    return split_fields(strip_trailing(line, ","), ",")


def _is_header(line):
    return trim_control(F.substring_index(line, ",", 1)) == HEADER_TOKEN


def _price_parser() -> dict:
    """Price lines: exchange, symbol, date, open, high, low, close, volume, adj_close."""
    f = F.col("_f")
    any_bad_number = F.lit(False)
    for name in ["open", "high", "low", "close", "volume", "adj_close"]:
        any_bad_number = any_bad_number | F.col(name).isNull()
    return dict(
        prepare={"_f": _comma_fields(F.col("line"))},
        header=_is_header(F.col("line")),
        checks=[("field_count", F.col("_n") != PRICE_FIELDS),
                ("bad_date", F.col("trade_date").isNull()),
                ("bad_number", any_bad_number)],
        values={"_n": F.size(f), "exchange": field(f, 0), "symbol": field(f, 1),
                "trade_date": ymd_date_or_null(field(f, 2)),
                "open": decimal_or_null(field(f, 3)), "high": decimal_or_null(field(f, 4)),
                "low": decimal_or_null(field(f, 5)), "close": decimal_or_null(field(f, 6)),
                "volume": long_or_null(field(f, 7)), "adj_close": decimal_or_null(field(f, 8))},
    )


def _dividend_parser() -> dict:
    """Dividend lines: exchange, symbol, date, dividend."""
    f = F.col("_f")
    return dict(
        prepare={"_f": _comma_fields(F.col("line"))},
        header=_is_header(F.col("line")),
        checks=[("field_count", F.col("_n") != DIVIDEND_FIELDS),
                ("bad_date", F.col("pay_date").isNull()),
                ("bad_number", F.col("dividend").isNull())],
        values={"_n": F.size(f), "exchange": field(f, 0), "symbol": field(f, 1),
                "pay_date": ymd_date_or_null(field(f, 2)), "dividend": decimal_or_null(field(f, 3))},
    )


def _company_parser(delimiter: str) -> dict:
    """Company-list lines: symbol (control characters trimmed) and name as written."""
    f = F.col("_f")
    return dict(
        prepare={"_f": split_fields(strip_trailing(F.col("line"), delimiter), delimiter)},
        header=None,
        checks=[("field_count", F.col("_n") != COMPANY_FIELDS)],
        values={"_n": F.size(f), "symbol": trim_control(field(f, 0)), "company_name": field(f, 1)},
    )


classify_price_lines = LineClassifier(_price_parser)
classify_dividend_lines = LineClassifier(_dividend_parser)
_company_classifiers: dict[str, LineClassifier] = {}


def classify_company_lines(lines: DataFrame, delimiter: str = "\t") -> DataFrame:
    """Classify company-list lines: symbol (control characters trimmed) and name as written."""
    if delimiter not in _company_classifiers:
        _company_classifiers[delimiter] = LineClassifier(lambda: _company_parser(delimiter))
    return _company_classifiers[delimiter](lines)
