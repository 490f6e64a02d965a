"""Symbols that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import trim_control


def one_deletion(text: Column) -> Column:
    """The text itself and every text left by deleting one of its characters.

    Two texts at most one inserted, deleted or replaced character apart share at least one of these.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def one_edit_apart(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Every pair of rows whose texts are exactly one inserted, deleted or replaced character apart.

    Texts meet by what one deletion leaves of them, so no text is compared with all others. Rows should be
    distinct by their text; null texts pair with nothing.
    """
    key = "_remaining"
    pairs = (left.withColumn(key, F.explode(one_deletion(F.col(left_text))))
             .join(right.withColumn(key, F.explode(one_deletion(F.col(right_text)))), key)
             .where(F.levenshtein(F.col(left_text), F.col(right_text)) == 1))
    return pairs.drop(key).dropDuplicates([left_text, right_text])


def misspelt_symbols(prices: DataFrame, names: DataFrame) -> DataFrame:
    """Priced symbols missing from the company list, each with every listed symbol one character away.

    ``prices`` are valid price rows, ``names`` the current company names. ``price_rows`` tells how many rows
    carry the unlisted symbol.
    """
    unlisted = (prices.groupBy(trim_control("symbol").alias("symbol")).agg(F.count(F.lit(1)).alias("price_rows"))
                .join(names, "symbol", "left_anti"))
    return one_edit_apart(unlisted, names.withColumnRenamed("symbol", "listed_symbol"), "symbol", "listed_symbol").select(
        "symbol", "price_rows", "listed_symbol", "company_name")
