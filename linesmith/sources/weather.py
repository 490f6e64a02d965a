"""Parsers for weather inputs: fixed-width station observations and daily readings.

Station lines are fixed width.  Zero-based character offsets used here:
[4,15) station id (USAF + WBAN), [15,23) date yyyyMMdd, [15,21) its month
yyyyMM, [23,27) time HHmm, [87,92) air temperature in tenths of a degree C
(sign and four digits).  A line needs at least 92 characters.  The value
9999 marks a missing temperature; -9999 is an ordinary value.

Daily readings are 'year,month,day,temp' with an optional header whose first
field is 'year'; 9999 marks a missing temperature there too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions import field, int_or_null, split_fields, strip_trailing, trim_spaces
from linesmith.sources.lines import LineClassifier

MISSING_TEMPERATURE = 9999
MIN_STATION_LINE = 92
READING_FIELDS = 4
READING_HEADER = "year"

STATION_COLUMNS = ["line_id", "station_id", "obs_date", "obs_time", "year_month", "temperature"]
READING_COLUMNS = ["line_id", "year", "month", "day", "temperature"]


def _chars(line: Column, start: int, end: int) -> Column:
    """Characters [start, end) by zero-based offsets."""
    return F.substring(line, start + 1, end - start)


def _station_parser() -> dict:
    line = F.col("line")
    temp = F.col("_temp")
    return dict(
        prepare={"_temp": int_or_null(_chars(line, 87, 92)), "_len": F.length(line)},
        header=None,
        checks=[("too_short", F.col("_len") < MIN_STATION_LINE),
                ("bad_temperature", temp.isNull())],
        values={"station_id": _chars(line, 4, 15),
                "obs_date": _chars(line, 15, 23),
                "obs_time": _chars(line, 23, 27),
                "year_month": _chars(line, 15, 21),
                "temperature": F.when(temp != MISSING_TEMPERATURE, temp),
                "_temp": temp, "_len": F.col("_len")},
    )


def _reading_parser() -> dict:
    line = F.col("line")
    f = F.col("_f")
    names = ["year", "month", "day", "_temp"]
    any_bad = F.lit(False)
    for name in names:
        any_bad = any_bad | F.col(name).isNull()
    parsed = {name: int_or_null(field(f, i)) for i, name in enumerate(names)}
    temp = F.col("_temp")
    values = {"_n": F.size(f), "year": F.col("year"), "month": F.col("month"), "day": F.col("day"),
              "_temp": temp, "temperature": F.when(temp != MISSING_TEMPERATURE, temp)}
    return dict(
        prepare=[{"_f": split_fields(strip_trailing(line, ","), ",")}, parsed],
        header=trim_spaces(F.substring_index(line, ",", 1)) == READING_HEADER,
        checks=[("field_count", F.col("_n") != READING_FIELDS),
                ("bad_number", any_bad)],
        values=values,
    )


classify_station_lines = LineClassifier(_station_parser)
classify_reading_lines = LineClassifier(_reading_parser)
