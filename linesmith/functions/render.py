"""Rendering values as text the way the report formats expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles print in plain notation when 1e-3 <= |x| < 1e7, otherwise as a
# mantissa, 'E' and a signed exponent ('2.6E-4', '1.0E7').
_PLAIN_LOW = 1e-3
_PLAIN_HIGH = 1e7
# A double needs at most 17 significant digits to read back exactly.
_MAX_DIGITS = 17


def _frac_or_zero(s: Column) -> Column:
    return F.when(s == "", F.lit("0")).otherwise(s)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _layout(a: Column, sci: Column) -> Column:
    """Java layout of a positive double from its shortest '%.Ne' text."""
    lead = F.substring(sci, 1, 1)
    rest = F.regexp_extract(sci, r"^[0-9]\.([0-9]*)e", 1)
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    digits = F.concat(lead, rest)
    plain_big = F.concat(
        F.rpad(digits, exp + 1, "0"), F.lit("."),
        _frac_or_zero(F.substring(digits, exp + 2, _MAX_DIGITS + 1)),
    )
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(lead, F.lit("."), _frac_or_zero(rest), F.lit("E"), exp.cast("string"))
    return (F.when((a >= _PLAIN_LOW) & (a < _PLAIN_HIGH) & (exp >= 0), plain_big)
            .when((a >= _PLAIN_LOW) & (a < _PLAIN_HIGH), plain_small)
            .otherwise(scientific))


def _shortened(a: Column, sci: Column) -> Column:
    """The '%.Ne' text one digit shorter where that reads back to the same double too, else ``sci``.

    The formatter rounds twice in rare cases, so its text of the right length can be
    one off in the last digit: both neighbours of that text are tried.
    """
    digits = F.length(F.substring_index(sci, "e", 1)) - 1
    rounded = F.call_function("format_string", F.concat(F.lit("%."), F.greatest(digits - 2, F.lit(0)).cast("string"), F.lit("e")), a)

    def neighbours(text: Column) -> Column:
        number = F.replace(F.substring_index(text, "e", 1), F.lit("."), F.lit("")).cast("bigint")
        exponent = F.substring_index(text, "e", -1)
        return F.transform(F.array(number - 1, number + 1), lambda n: F.concat(
            F.substring(n.cast("string"), 1, 1), F.lit("."), F.substring(n.cast("string"), 2, _MAX_DIGITS), F.lit("e"), exponent))

    shorter = F.filter(_let(rounded, neighbours), lambda text: text.cast("double") == a)
    return F.when(digits < 2, sci).otherwise(F.coalesce(F.get(shorter, F.lit(0)), sci))


def java_double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in Java's layout.

    The digits are the fewest significant digits that read back to the same
    double: candidates with 1..17 digits are formatted and the first one that
    casts back to the value wins, or one digit less where a neighbour of that text
    does.  The layout follows ``Double.toString``:
    at least one digit after the point, plain notation for magnitudes in
    [1e-3, 1e7) and computerized scientific notation elsewhere.  Null stays
    null; NaN and infinities print as 'NaN', 'Infinity' and '-Infinity'.
    """
    a = F.abs(x)
    formats = F.transform(F.sequence(F.lit(0), F.lit(_MAX_DIGITS - 1)),
                          lambda p: F.concat(F.lit("%."), p.cast("string"), F.lit("e")))
    candidates = F.transform(formats, lambda fmt: F.call_function("format_string", fmt, a))
    sci = F.element_at(F.filter(candidates, lambda c: c.cast("double") == a), 1)
    body = F.when(a == 0, F.lit("0.0")).otherwise(_let(_let(sci, lambda s: _shortened(a, s)), lambda s: _layout(a, s)))
    negative = x.cast("string").startswith("-")
    signed = F.when(negative, F.concat(F.lit("-"), body)).otherwise(body)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .otherwise(signed)
    )
