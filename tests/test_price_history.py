"""The price history, delivery by delivery. All price lines are made up for these tests."""

import datetime as dt
import glob
import os

from linesmith.plans import price_history, price_moves
from linesmith.plans.stocks import price_rows
from tests.lines import line_table, tables

DAY = [dt.datetime(2020, 1, d) for d in range(1, 10)]


def _delivered(spark, out_dir, name: str, arrival: dt.datetime, lines: list[str]):
    folder = f"{out_dir}/{name}"
    line_table(spark, f"{folder}/price_lines.parquet", {f"{name}.csv": lines}, arrivals={f"{name}.csv": arrival})
    return price_rows(spark, folder)


def _price(close, day="2019-05-01", symbol="AAA"):
    return f"X,{symbol},{day},1,9,1,{close},10,{close}"


def _versions(spark, store):
    rows = price_history.read_history(spark, store).where("symbol = 'AAA' and trade_date = '2019-05-01'").orderBy("valid_from")
    return [(r.close, r.valid_from, r.valid_to) for r in rows.collect()]


def test_a_correction_closes_the_version_before_it_in_any_order_of_merging(spark, out_dir):
    first = _delivered(spark, out_dir, "a", DAY[0], [_price(2), _price(5, "2018-01-02")])
    fix = _delivered(spark, out_dir, "b", DAY[2], [_price(3), _price(3, symbol=" AAA ")])
    back = _delivered(spark, out_dir, "c", DAY[4], [_price(2)])
    again = _delivered(spark, out_dir, "d", DAY[6], [_price(2)])
    expected = [(2.0, DAY[0], DAY[2]), (3.0, DAY[2], DAY[4]), (2.0, DAY[4], None)]
    for number, order in enumerate([(first, fix, back, again), (again, first, back, fix, first)]):
        for delivery in order:
            price_history.merge_into_history(spark, delivery, f"{out_dir}/store{number}")
        assert _versions(spark, f"{out_dir}/store{number}") == expected
    history = price_history.read_history(spark, f"{out_dir}/store0")
    known = lambda moment: {str(r.trade_date): r.close for r in price_history.prices_as_of(history, moment).collect()}
    assert known(DAY[1]) == {"2018-01-02": 5.0, "2019-05-01": 2.0} and known(DAY[2])["2019-05-01"] == 3.0


def test_a_merge_writes_only_the_years_it_touches_and_nothing_the_second_time(spark, out_dir):
    store = f"{out_dir}/store"
    price_history.merge_into_history(spark, _delivered(spark, out_dir, "a", DAY[0], [_price(2), _price(5, "2018-01-02")]), store)
    fix = _delivered(spark, out_dir, "b", DAY[2], [_price(3)])
    second = price_history.merge_into_history(spark, fix, store)
    assert [os.path.basename(f) for f in glob.glob(f"{second}/rows/year=*")] == ["year=2019"]
    assert price_history.merge_into_history(spark, fix, store) == second
    assert price_history.read_history(spark, store, [2018]).count() == 1


def test_delivery_report_tells_new_revised_and_repeated_days(spark, out_dir):
    files = {"a": [_price(2), _price(4, "2019-05-02"), "X,AAA"], "b": [_price(3), _price(3), _price(4, "2019-05-02")], "c": [_price(2), "junk"],
             "d": ["exchange,symbol"]}
    tables(spark, out_dir, price_lines=files)
    report = price_history.price_delivery_report(spark, out_dir).orderBy("file_name").collect()
    assert [tuple(r)[1:] for r in report] == [("a", 3, 1, 2, 0, 0), ("b", 3, 0, 0, 1, 1), ("c", 2, 1, 0, 1, 0), ("d", 1, 0, 0, 0, 0)]


def test_prices_in_overlapping_windows_belong_to_both_payments(spark, out_dir):
    tables(spark, out_dir, price_lines={"p": [_price(4, "2019-05-01"), _price(5, "2019-05-03"), _price(6, "2019-05-05")]},
           dividend_lines={"d": ["X,AAA,2019-05-03,1", "X,AAA,2019-05-05,1", "X,AAA,2019-05-01,1", "X,BBB,2019-05-03,1"]})
    rows = price_moves.prices_around_dividends(spark, out_dir, days=2).orderBy("line_id", "trade_date").collect()
    assert [(r.line_id, r.day_offset, r.change) for r in rows] == [
        (1, -2, 0.0), (1, 0, 0.25), (1, 2, 0.5), (2, -2, 0.0), (2, 0, 6 / 5 - 1), (3, 0, None), (3, 2, None)]
