"""For each stock, the other stocks whose daily returns moved most closely with its own."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.operators import top_k_per_group
from linesmith.plans.stocks import latest_daily_prices, price_rows

PEERS = 5
MIN_DAYS = 60
#: Symbols in one block; a task compares two blocks.
BLOCK_SYMBOLS = 250
_PAIRS = "symbol string, peer string, common_days bigint, correlation double"


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each symbol's adjusted close since its trading day before."""
    before = F.lag("adj_close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return (latest_daily_prices(price_rows(spark, base_dir), ["adj_close"]).where("adj_close > 0")
            .select("symbol", "trade_date", (F.col("adj_close") / before - 1).alias("return")).where("return is not null"))


def _common(a: np.ndarray, b: np.ndarray) -> tuple[int, float | None]:
    """Days on which both have a return, and the correlation there; none where one side never changes."""
    both = ~np.isnan(a) & ~np.isnan(b)
    a, b = a[both], b[both]
    if not len(a) or a.min() == a.max() or b.min() == b.max():
        return len(a), None
    a, b = a - a.mean(), b - b.mean()
    return len(a), float(np.clip(a @ b / np.sqrt((a @ a) * (b @ b)), -1, 1))


def closest_peers(rows: np.ndarray, names: list[str], left: np.ndarray, right: np.ndarray, k: int, min_days: int) -> list[tuple]:
    """For each symbol in ``left`` its ``k`` closest ones in ``right``; ``rows`` has a return or NaN for each day.

    Matrix products give the sums of all pairs at once. The figures of the chosen ones are then computed
    from their own common days.
    """
    there, values = (~np.isnan(rows)).astype(np.float64), np.nan_to_num(rows)
    a, b, in_a, in_b = values[left], values[right], there[left], there[right]
    days = in_a @ in_b.T
    n = np.maximum(days, 1)
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    spread = np.maximum(a ** 2 @ in_b.T - sum_a ** 2 / n, 0) * np.maximum(in_a @ (b ** 2).T - sum_b ** 2 / n, 0)
    closeness = np.where(days >= min_days, (a @ b.T - sum_a * sum_b / n) / np.sqrt(np.maximum(spread, 1e-300)), -np.inf)
    found = []
    for i, own in enumerate(left):
        counted = []
        for j in np.argsort(-closeness[i], kind="stable"):
            # Those almost as close as the last one chosen are looked at too: rounding may have put them behind it.
            if closeness[i, j] == -np.inf or (len(counted) >= k and closeness[i, j] < sorted(counted, reverse=True)[k - 1][0] - 1e-9):
                break
            if right[j] != own:
                common, correlation = _common(rows[own], rows[right[j]])
                if correlation is not None:
                    counted.append((correlation, names[right[j]], common))
        found += [(names[own], peer, common, correlation) for correlation, peer, common in
                  sorted(counted, key=lambda c: (-c[0], c[1].encode()))[:k]]
    return found


def symbols_moving_together(spark: SparkSession, base_dir: str, k: int = PEERS, min_days: int = MIN_DAYS) -> DataFrame:
    """The ``k`` symbols with the highest correlation of daily returns over at least ``min_days`` common days.

    Symbols are dealt into blocks, and each task compares two blocks by matrix products. It passes on only the
    closest peers of each symbol, never all pairs. A symbol's returns are bounded by its trading days.
    """
    series = daily_returns(spark, base_dir).groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "return")).alias("days"))
    blocks = 1 + series.select("symbol").count() // BLOCK_SYMBOLS
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("block", own).withColumn("other", other).select(
        "symbol", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        F.col("days.day").alias("day"), F.col("days.return").alias("return"))

    def compare(group: pa.Table) -> pa.Table:
        names, block = group["symbol"].to_pylist(), group["block"].to_numpy()
        lengths = np.concatenate([c.value_lengths().to_numpy() for c in group["day"].chunks])
        day, value = (np.concatenate([c.flatten().to_numpy() for c in group[name].chunks]) for name in ("day", "return"))
        days, column = np.unique(day, return_inverse=True)
        rows = np.full((len(names), len(days)), np.nan)
        rows[np.repeat(np.arange(len(names)), lengths), column] = value
        first, second = group["first"][0].as_py(), group["second"][0].as_py()
        sides = [np.flatnonzero(block == first), np.flatnonzero(block == second)]
        found = closest_peers(rows, names, *sides, k, min_days)
        if first != second:
            found += closest_peers(rows, names, *sides[::-1], k, min_days)
        kinds = (pa.string(), pa.string(), pa.int64(), pa.float64())
        return pa.table([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)],
                        names=["symbol", "peer", "common_days", "correlation"])

    closest = dealt.groupBy("first", "second").applyInArrow(compare, _PAIRS)
    return top_k_per_group(closest, ["symbol"], [F.desc("correlation"), F.col("peer")], k).drop("rank")
