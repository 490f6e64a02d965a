import random
from itertools import product

from linesmith.plans import symbols


def one_edit(a: str, b: str) -> bool:
    """Whether replacing, deleting or inserting one character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_are_those_of_comparing_every_text_with_every_other(spark):
    rng = random.Random(3)
    texts = lambda: {"", "A", "AA", "É", "ÉA", *("".join(rng.choices("ABÉ", k=rng.randint(0, 5))) for _ in range(60))}
    left, right = texts(), texts()
    found = symbols.one_edit_apart(spark.createDataFrame([(t,) for t in [*left, None]], "a string"),
                                   spark.createDataFrame([(t,) for t in [*right, None]], "b string"), "a", "b").collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a, b in product(left, right) if one_edit(a, b))


def test_unlisted_symbols_come_with_each_listed_one_that_is_one_character_away(spark):
    prices = spark.createDataFrame([("ABCD",), ("ABCX",), (" ABCX",), ("ABC",), ("ZZZZ",), ("abcd",)], "symbol string")
    names = spark.createDataFrame([("ABCD", "First"), ("ABCE", None), ("QQQQ", "Other")], "symbol string, company_name string")
    found = symbols.misspelt_symbols(prices, names)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("ABCX", 2, "ABCD", "First"), ("ABCX", 2, "ABCE", None), ("ABC", 1, "ABCD", "First"), ("ABC", 1, "ABCE", None)]))
    assert symbols.misspelt_symbols(prices.limit(0), names).count() == 0
