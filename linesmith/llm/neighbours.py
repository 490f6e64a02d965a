"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a bounded sample is cut into partitions of equal size that
break few of its links. A small network learns in which partitions the neighbours of
a vector lie. Every vector is stored in its most probable partition, and every query
searches its most probable ones, where exact inner products decide.

Equal vectors have equal scores, so only the smallest ids of each group of copies can
be among the nearest: the others are left out before the search, and equal queries are
searched once. A large partition is searched in blocks.

Defined results for odd rows: vectors that are null, zero, of another length than most, or
that hold null or non-finite numbers take no part, neither do null ids; a repeated row counts
once; equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from linesmith.llm.storage import stored

#: Bound on the vectors that are brought together to learn the partitions.
SAMPLE_VECTORS = 10_000
PARTITION_VECTORS = 1024
#: Share of the sample's links that a search must reach; it sets how many partitions a query visits.
REACHED = 0.96
BLOCK_VECTORS = 20_000
LINKS = 10
HIDDEN = 128
EPOCHS = 40


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each vector the rows with the largest inner products, itself left out."""
    found = np.zeros((len(vectors), min(links, len(vectors) - 1)), np.int64)
    for start in range(0, len(vectors), 1000):
        near = vectors[start:start + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found[start:start + 1000] = np.argpartition(-near, found.shape[1] - 1, axis=1)[:, :found.shape[1]]
    return found


def balanced_partitions(graph: np.ndarray, levels: int, seed: int = 3) -> np.ndarray:
    """Halve the graph ``levels`` times; both halves have the same size and few links between them."""
    rng = np.random.default_rng(seed)
    part = np.zeros(len(graph), np.int64)
    for level in range(levels):
        for which in range(1 << level):
            own = np.flatnonzero(part == which)
            part[own] = 2 * which + _halves(graph, own, rng)
    return part


def _halves(graph: np.ndarray, own: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Order rows by a vector that changes slowly along links, cut it in the middle, then swap what gains."""
    place = np.full(len(graph), -1)
    place[own] = np.arange(len(own))
    links = place[graph[own]]
    inside = links >= 0
    degree = np.maximum(inside.sum(1), 1)
    source, target = np.repeat(np.arange(len(own)), links.shape[1])[inside.ravel()], links[inside]

    def spread(values: np.ndarray) -> np.ndarray:
        out = np.bincount(source, values[target], len(own)) + np.bincount(target, values[source], len(own))
        return out / (degree + np.bincount(target, minlength=len(own)))

    slow = rng.normal(size=len(own))
    for _ in range(60):
        slow = slow + spread(slow)
        slow -= slow.mean()
        slow /= max(np.abs(slow).max(), 1e-12)
    half = len(own) // 2
    side = np.zeros(len(own), np.int64)
    side[np.argsort(slow, kind="stable")[half:]] = 1
    for _ in range(10):
        gain = spread(2.0 * side - 1) * (1 - 2 * side)
        ones, zeros = np.flatnonzero(side == 1), np.flatnonzero(side == 0)
        ones, zeros = ones[np.argsort(-gain[ones])][:len(zeros)], zeros[np.argsort(-gain[zeros])][:len(ones)]
        better = np.flatnonzero(gain[ones[:len(zeros)]] + gain[zeros[:len(ones)]] > 0.2)[:max(1, len(own) // 20)]
        if not len(better):
            break
        side[ones[better]], side[zeros[better]] = 0, 1
    return side


class Router:
    """A network with one hidden layer that gives the partitions' probabilities for a vector."""

    def __init__(self, vectors: np.ndarray, graph: np.ndarray, part: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        parts = int(part.max()) + 1 if len(part) else 1
        self.scale = float(np.sqrt((vectors ** 2).sum(1).mean())) or 1.0
        self.layers = [rng.normal(0, np.sqrt(2 / vectors.shape[1]), (vectors.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)]
        if parts == 1:
            return
        count = len(vectors)
        targets = np.zeros((count, parts))
        np.add.at(targets, (np.arange(count)[:, None], part[np.column_stack([np.arange(count), graph])]), 1)
        targets /= targets.sum(1, keepdims=True)
        first, second, step = [np.zeros_like(x) for x in self.layers], [np.zeros_like(x) for x in self.layers], 0
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(count), max(1, count // 256)):
                given = vectors[rows] / self.scale
                hidden = np.maximum(given @ self.layers[0] + self.layers[1], 0)
                error = (_shares(hidden @ self.layers[2] + self.layers[3]) - targets[rows]) / len(rows)
                inner = error @ self.layers[2].T * (hidden > 0)
                step += 1
                for k, slope in enumerate([given.T @ inner, inner.sum(0), hidden.T @ error, error.sum(0)]):
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope ** 2 - second[k])
                    self.layers[k] -= 0.003 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def probes(self, vectors: np.ndarray, graph: np.ndarray, learned: int) -> int:
        """The fewest partitions to visit so that ``REACHED`` of the links from rows that weren't learned are found."""
        if not graph.size:
            return 1
        ranked = self.nearest_parts(vectors, len(self.layers[3]))
        visit = np.argsort(ranked[learned:], axis=1)
        needed = np.take_along_axis(visit, ranked[graph[learned:], 0], axis=1)
        return 1 + int(np.quantile(needed, REACHED, method="higher"))

    def nearest_parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The most probable partitions of each vector, most probable first."""
        hidden = np.maximum(vectors / self.scale @ self.layers[0] + self.layers[1], 0)
        return np.argsort(-(hidden @ self.layers[2] + self.layers[3]), axis=1, kind="stable")[:, :count]


def _shares(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def block_neighbours(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its nearest vectors, equal products by smaller id."""
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ vectors.T
        for query, row in zip(queries[start:start + 256], rough):
            least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
            near = np.flatnonzero(row >= least - 1e-9 * max(1.0, abs(least)))
            exact = (vectors[near] * query).sum(1)
            best = np.lexsort((ids[near], -exact))[:count]
            yield ids[near[best]], exact[best]


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20) -> DataFrame:
    """The nearest ``count`` other rows found for each row where the column ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; the result ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    sound = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(sound & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id", "embedding"]))
    rows = stored(rows, "sound-vectors")
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["length"])
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = rows.withColumn("copy", copy).where(F.col("copy") <= count + 1).select("vec_id", "embedding")
    candidates = stored(candidates, "distinct-vectors")
    wanted = rows.where("is_query").groupBy("embedding").agg(F.min("vec_id").alias("group_id"))

    total = candidates.count()
    levels = max(0, int(np.log2(max(total, 1) / PARTITION_VECTORS))) if total > PARTITION_VECTORS else 0
    levels = min(levels, int(np.log2(SAMPLE_VECTORS / 64)))
    sample = _matrix(candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()["embedding"])
    graph = neighbour_graph(sample, LINKS) if levels else np.zeros((len(sample), 0), np.int64)
    part = balanced_partitions(graph, levels)
    learned = len(sample) * 4 // 5
    probes = Router(sample[:learned], graph[:learned], part).probes(sample, graph, learned)
    router = Router(sample, graph, part)

    def route(probes: int):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    parts = router.nearest_parts(_matrix(batch.column("embedding")), probes)
                    yield batch.append_column("parts", pa.array(parts.tolist(), pa.list_(pa.int32())))
        return add

    placed = candidates.mapInArrow(route(1), "vec_id long, embedding array<double>, parts array<int>")
    placed = stored(placed.select("vec_id", "embedding", F.col("parts")[0].alias("part")), "placed-vectors")
    sizes = {r.part: r["count"] for r in placed.groupBy("part").count().collect()}
    blocks = F.array(*(F.lit(-(-sizes.get(p, 0) // BLOCK_VECTORS)) for p in range(1 << levels)))[F.col("part")]
    stores = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    asked = (wanted.mapInArrow(route(probes), "embedding array<double>, group_id long, parts array<int>")
             .select("group_id", "embedding", F.explode("parts").alias("part"))
             .where(blocks > 0).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))

    def search(queries: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(own):
            found = list(block_neighbours(_matrix(queries["embedding"]), _matrix(own["embedding"]), own["vec_id"].to_numpy(), count + 1))
        groups = np.repeat(queries["group_id"].to_numpy()[:len(found)], [len(i) for i, _ in found])
        return pa.table({"group_id": pa.array(groups, pa.int64()),
                         "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(i for i, _ in found)]), pa.int64()),
                         "score": pa.array(np.concatenate([np.zeros(0), *(s for _, s in found)]), pa.float64())})

    near = (asked.groupBy("part", "block").cogroup(stores.groupBy("part", "block"))
            .applyInArrow(search, "group_id long, vec_id long, score double"))
    order = [F.desc("score"), "vec_id"]
    near = (near.withColumn("place", F.row_number().over(Window.partitionBy("group_id").orderBy(*order)))
            .where(F.col("place") <= count + 1).drop("place"))
    members = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(wanted, "embedding")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (members.select("query_id", "group_id").join(near, "group_id").where("vec_id != query_id")
            .withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
