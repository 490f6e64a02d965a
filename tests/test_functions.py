import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from linesmith.functions import (
    decimal_or_null,
    int_or_null,
    java_double_text,
    long_or_null,
    trim_control,
    ymd_date_or_null,
)


def _col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_control_removes_tabs_cr_and_spaces_but_not_inner(spark):
    got = _col_values(spark, [" \tAB C\r\n", "\x00X\x1f", "plain", "", " nbsp"], trim_control)
    assert got == ["AB C", "X", "plain", "", " nbsp"]


def test_strict_integers(spark):
    got = _col_values(spark, ["12", " -4 ", "+0022", "100.5", "1e2", "abc", "", "2147483648", "-2147483648"],
                      int_or_null)
    assert got == [12, -4, 22, None, None, None, None, None, -2147483648]
    assert _col_values(spark, ["3000000000", "9223372036854775808"], long_or_null) == [3000000000, None]


def test_strict_decimals(spark):
    got = _col_values(spark, ["12.5", " 81.97 ", "12.5.1", "oops", "", "-", "0.0005", "NaN", "1e3", ".5"],
                      decimal_or_null)
    assert got == [12.5, 81.97, None, None, None, None, 0.0005, None, None, 0.5]


def test_calendar_dates(spark):
    got = _col_values(spark, ["2010-2-8", "2007-02-30", "2009-13-01", "n/a", "2010", "20100208",
                              " 2020-01-02 ", "2010-01-01T00"], ymd_date_or_null)
    assert [str(d) if d else None for d in got] == [
        "2010-02-08", None, None, None, None, None, "2020-01-02", None]


def _java_layout(x: float) -> str:
    """Java Double.toString layout over Python's shortest repr digits."""
    if math.isnan(x):
        return "NaN"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    d = Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    e = d.adjusted()
    if 1e-3 <= abs(x) < 1e7:
        if e >= 0:
            text = digits[:e + 1].ljust(e + 1, "0") + "." + (digits[e + 1:] or "0")
        else:
            text = "0." + "0" * (-e - 1) + digits
    else:
        text = digits[0] + "." + (digits[1:] or "0") + "E" + str(e)
    return ("-" if x < 0 else "") + text


def test_double_text_examples(spark):
    values = [14.0, 0.00026, 1e7, 9.5, 1.7976931348623157e308, 0.001, 0.5, -0.0, 1e23, 5e-4,
              123456.789, 9999999.0]
    got = _col_values(spark, values, java_double_text, "double")
    assert got == ["14.0", "2.6E-4", "1.0E7", "9.5", "1.7976931348623157E308", "0.001", "0.5",
                   "-0.0", "1.0E23", "5.0E-4", "123456.789", "9999999.0"]
    assert _col_values(spark, [None, float("nan")], java_double_text, "double") == [None, "NaN"]


def test_double_text_is_shortest_round_trip(spark):
    rnd = random.Random(7)
    values = [round(rnd.uniform(0, 1000), 2) for _ in range(500)]
    values += [rnd.uniform(0, 1) / rnd.choice([3, 7, 11]) for _ in range(500)]
    values += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(62)))[0] for _ in range(30_000)]
    got = _col_values(spark, values, java_double_text, "double")
    assert [(v, g) for v, g in zip(values, got) if g != _java_layout(v)] == []


def test_decimal_check_agrees_with_pattern(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from linesmith.functions.parse import DECIMAL_PATTERN
    import re

    alphabet = st.sampled_from(list("0123456789.+-eE nN"))
    samples = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet, max_size=8))
    def collect(s):
        samples.append(s)

    collect()
    samples += ["1.", ".5", "+.5", "-0", "1e5", "..", "+", "5-", "0.0.", "007", " 1 "]
    got = _col_values(spark, samples, decimal_or_null)
    pattern = re.compile(DECIMAL_PATTERN.replace(r"\A", "^").replace(r"\z", "$"))
    for text, value in zip(samples, got):
        stripped = text.strip(" ")
        expected = float(stripped) if pattern.match(stripped) and "\n" not in stripped else None
        assert value == expected, (text, value, expected)


def test_integer_check_agrees_with_pattern(spark):
    import re

    from linesmith.functions.parse import INT_PATTERN

    samples = ["0", "-0", "+7", "007", "+-1", "1-", "-", "+", "", " 12 ", "1 2", "12a", "1.0", "1e2",
               "2147483647", "2147483648", "-2147483648", "-2147483649", "--5", "5+"]
    got = _col_values(spark, samples, int_or_null)
    pattern = re.compile(INT_PATTERN.replace(r"\A", "^").replace(r"\z", "$"))
    for text, value in zip(samples, got):
        s = text.strip(" ")
        expected = int(s) if pattern.match(s) and -2**31 <= int(s) < 2**31 else None
        assert value == expected, (text, value, expected)
