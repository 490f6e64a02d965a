"""Physical plan properties: no Python evaluation, partial aggregation, pruned scans."""

import inspect

import pytest

from linesmith.plans import quality, records, scores, stocks, weather
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _queries():
    for module in (stocks, scores, weather, records, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and len(params) >= 2
                    and [p.name for p in params[:2]] == ["spark", "base_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and not name.startswith("parquet_")):
                yield name, fn


QUERIES = list(_queries())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", QUERIES, ids=[n for n, _ in QUERIES])
def test_no_python_in_plan(spark, name, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_scorer_is_a_partial_aggregate_not_a_window(spark):
    plan = _plan(scores.top_scorer_by_band(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert "partial_min_by" in plan or "partial_min" in plan


def test_top_k_trims_before_the_shuffle(spark):
    plan = _plan(scores.top_k_scorers_by_band(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_yearly_report_shuffles_once_before_the_lookup(spark):
    df = stocks.stock_yearly_report(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
    assert "partial_max" in final and "partial_avg" in final


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(stocks.stock_yearly_report(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan
