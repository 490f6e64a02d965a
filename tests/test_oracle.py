"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from tests.compare import data_dir, diff

MODULES = ["stocks", "price_history", "price_moves", "comovement", "scores", "weather", "stations", "records", "quality"]


def _pairs():
    for mod in MODULES:
        sql_module = importlib.import_module(f"linesmith.plans.{mod}_sql")
        for name in sorted(dir(sql_module)):
            if name.endswith("_SQL") and not name.startswith("_") and not name.endswith("CLASSIFIED_SQL"):
                yield mod, name[:-4].lower(), getattr(sql_module, name)


PAIRS = list(_pairs())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,query,sql", PAIRS, ids=[q for _, q, _ in PAIRS])
def test_query_matches_reference_sql(spark, mod, query, sql, scale):
    base = data_dir(scale)
    plan = importlib.import_module(f"linesmith.plans.{mod}")
    problem = diff(getattr(plan, query)(spark, base), base, sql)
    assert not problem, problem
