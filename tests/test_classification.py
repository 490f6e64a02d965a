"""Every raw line lands in exactly one of header, valid or rejected, whatever its content."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from linesmith.sources.lines import LINE_SCHEMA
from linesmith.sources.scores import classify_score_lines
from linesmith.sources.stocks import classify_company_lines, classify_price_lines
from linesmith.sources.weather import classify_reading_lines, classify_station_lines

REASONS = {
    classify_price_lines: {"field_count", "bad_date", "bad_number"},
    classify_company_lines: {"field_count"},
    classify_score_lines: {"field_count", "bad_age", "bad_score"},
    classify_station_lines: {"too_short", "bad_temperature"},
    classify_reading_lines: {"field_count", "bad_number"},
}

# Junk made up for the test: fragments of real-looking fields mixed with
# separators, signs, spaces, control characters and non-ASCII text.
PIECES = st.sampled_from(["exchange", "year", "X", "AAA", " ", ",", "\t", "\r", "-", "+", ".", "1", "20",
                          "2010-2-8", "2007-02-30", "+0022", "9999", "1e2", "oops", "é", "\x00", "0" * 60])
LINES = st.lists(st.lists(PIECES, max_size=14).map("".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_each_line_has_exactly_one_outcome(spark, lines):
    rows = [(i, "f.txt", i + 1, dt.datetime(2020, 1, 1), text) for i, text in enumerate(lines)]
    table = spark.createDataFrame(rows, LINE_SCHEMA)
    for classify, reasons in REASONS.items():
        got = classify(table).select("line_id", "outcome", "reason").collect()
        assert sorted(r.line_id for r in got) == list(range(len(lines)))
        for r in got:
            assert r.outcome in {"header", "valid", "rejected"}
            assert (r.reason is not None) == (r.outcome == "rejected")
            assert r.reason is None or r.reason in reasons
