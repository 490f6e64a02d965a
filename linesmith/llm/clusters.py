"""Centroid clustering over a vector-approximation file.

Every vector is also stored in short form: four bits for each of its dimensions, which name one of 16
cells. For a centroid, a small table tells how near and how far the values of each cell can
be, so a sum over the cells gives an interval for its distance. Where one centroid's interval
lies below all others, the vector belongs to it, and the vector itself is not read. It is
fetched from a mapped file only where intervals overlap, or where it moves from one cluster to another,
as the clusters' sums change by such vectors alone. All arithmetic is exact, in integers.

The files lie in the shared folder, in parts of bounded size with cells of their own. Each round is one
Spark job over the parts; sums of the clusters are all that reaches the driver.

Defined results for odd rows: vectors of another length, with null or non-finite components or with
components over ``LARGEST`` take no part; rows with one id are clustered one by one; with fewer vectors than
centroids there are as many clusters as vectors; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T

from linesmith.llm.arrays import MappedArrays, array_folder, save_array
from linesmith.llm.storage import stored

CENTROIDS, ROUNDS, DIMENSIONS = 16, 3, 64
#: Largest integer component, so that squared distances fit 64 bits.
LARGEST = 1 << 27
CELLS = 16
#: Vectors in one part of the files, and vectors whose intervals are held at once.
PART_VECTORS = 200_000
_AT_ONCE = 10_000


def cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell number of each component, two to a byte, and the least and largest value in every cell of each dimension.

    Cells of a dimension hold about equally many values; an empty one has the range of the first.
    """
    count, dimensions = vectors.shape
    numbers = np.zeros((count, dimensions + dimensions % 2), np.uint8)
    low, high = np.zeros((2, dimensions, CELLS), np.int64)
    for d in range(dimensions):
        cuts = np.quantile(vectors[:, d], np.arange(1, CELLS) / CELLS, method="lower")
        numbers[:, d] = np.searchsorted(cuts, vectors[:, d], side="left")
        order = np.argsort(numbers[:, d], kind="stable")
        used, first = np.unique(numbers[order, d], return_index=True)
        low[d], high[d] = vectors[:, d].min(), vectors[:, d].max()
        low[d, used] = np.minimum.reduceat(vectors[order, d], first)
        high[d, used] = np.maximum.reduceat(vectors[order, d], first)
    return numbers[:, ::2] << 4 | numbers[:, 1::2], low, high


def intervals(packed: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector and centroid, the least and the largest squared distance that the cells allow."""
    below = low[:, :, None] - centroids.T[:, None, :]
    above = high[:, :, None] - centroids.T[:, None, :]
    most = np.maximum(np.abs(below), np.abs(above)) ** 2
    least = np.where((below <= 0) & (above >= 0), 0, np.minimum(np.abs(below), np.abs(above)) ** 2)
    near, far = np.zeros((2, len(packed), len(centroids)), np.int64)
    for d in range(len(low)):
        cell = packed[:, d // 2] & 15 if d % 2 else packed[:, d // 2] >> 4
        near += least[d][cell]
        far += most[d][cell]
    return near, far


def nearest(packed: np.ndarray, low: np.ndarray, high: np.ndarray, vectors: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of each vector, the smaller number of equals, and how many vectors had to be read."""
    chosen, read = np.zeros(len(packed), np.int16), 0
    for start in range(0, len(packed), _AT_ONCE):
        near, far = intervals(packed[start:start + _AT_ONCE], low, high, centroids)
        possible = near <= far.min(1)[:, None]
        own = np.argmax(possible, axis=1)
        unclear = np.flatnonzero(possible.sum(1) > 1)
        if len(unclear):
            full = vectors[start + unclear].astype(np.int64)
            distances = np.stack([((full - c) ** 2).sum(1) for c in centroids], axis=1)
            own[unclear] = np.argmin(distances, axis=1)
            read += len(unclear)
        chosen[start:start + _AT_ONCE] = own
    return chosen, read


def _changes(part: str, vectors: np.ndarray, before: np.ndarray, after: np.ndarray, count: int) -> pa.RecordBatch:
    """What each cluster gains: vectors and component sums of those that joined, less those that left."""
    moved = np.flatnonzero(before != after)
    gained = np.zeros((count, 1 + vectors.shape[1]), np.int64)
    for start in range(0, len(moved), _AT_ONCE):
        rows = moved[start:start + _AT_ONCE]
        values = np.concatenate([np.ones((len(rows), 1), np.int64), vectors[rows].astype(np.int64)], axis=1)
        np.add.at(gained, after[rows], values)
        left = before[rows] >= 0
        np.subtract.at(gained, before[rows][left], values[left])
    rows, columns = np.nonzero(gained)
    return pa.RecordBatch.from_arrays([pa.array([part] * (len(rows) + 1)), pa.array(np.append(rows, -1)), pa.array(np.append(columns, 0)),
                                       pa.array(np.append(gained[rows, columns], 0))], ["part", "cluster", "dimension", "gained"])


_CHANGES = "part string, cluster long, dimension long, gained long"


def _gained(changes: DataFrame, totals: np.ndarray) -> np.ndarray:
    summed = changes.where("cluster >= 0").groupBy("cluster", "dimension").agg(F.sum("gained").alias("gained")).collect()
    totals = totals.copy()
    for row in summed:
        totals[row.cluster, row.dimension] += row.gained
    return totals


def whole_vectors(embedding: Column, dimensions: int, scale: int) -> Column:
    """Components times ``scale``, rounded down, as integers; null for a vector that takes no part."""
    values = embedding.cast("array<double>")
    fits = F.forall(values, lambda x: F.coalesce(F.floor(x * scale).between(-LARGEST, LARGEST) & ~F.isnan(x), F.lit(False)))
    return F.when((F.size(values) == dimensions) & fits, F.transform(values, lambda x: F.floor(x * scale).cast("int")))


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``vector`` array<int>) from the centroids ``first``; also gives the final centroids.

    Every round assigns all vectors and replaces each centroid by its vectors' mean, rounded down;
    then all are assigned once more. One row per vector: ``vec_id``, ``cluster`` and squared ``distance``.
    """
    vectors = vectors.select("vec_id", "vector")
    id_field, dimensions = vectors.schema["vec_id"], first.shape[1]
    folder = array_folder(vectors.sparkSession, "vector-cells")
    shown = T.StructType([id_field, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0

        def saved() -> pa.RecordBatch:
            nonlocal number
            part, number = f"{TaskContext.get().partitionId()}-{number}", number + 1
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            full = np.concatenate([c.flatten().to_numpy() for c in table["vector"].chunks]).reshape(-1, dimensions)
            packed, low, high = cells(full)
            own, _ = nearest(packed, low, high, full, first)
            for name, values in (("vector", full), ("cell", packed), ("low", low), ("high", high), ("near-0", own)):
                save_array(folder, f"{name}-{part}", values)
            with pa.OSFile(f"{folder}/id-{part}.arrow", "wb") as file, pa.ipc.new_file(file, table.select(["vec_id"]).schema) as out:
                out.write_table(table.select(["vec_id"]))
            return _changes(part, full, np.full(len(full), -1), own, len(first))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= PART_VECTORS:
                yield saved()
        if held:
            yield saved()

    changes = stored(vectors.mapInArrow(build, _CHANGES), "cluster-changes")
    parts = changes.where("cluster < 0").select("part")
    spread = stored(parts.repartition(max(1, parts.count())), "vector-parts")
    totals, centroids = _gained(changes, np.zeros((len(first), 1 + dimensions), np.int64)), first

    def opened(part: str) -> list[np.ndarray]:
        arrays = MappedArrays(folder)
        return [arrays[f"{name}-{part}"] for name in ("cell", "low", "high", "vector")]

    def moved(number: int, centroids: np.ndarray):
        def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch.column("part").to_pylist():
                    files = opened(part)
                    own, _ = nearest(*files, centroids)
                    save_array(folder, f"near-{number}-{part}", own)
                    yield _changes(part, files[3], np.load(f"{folder}/near-{number - 1}-{part}.npy"), own, len(centroids))
        return reassign

    for number in range(1, rounds + 1):
        filled = totals[:, 0] > 0
        centroids = np.where(filled[:, None], totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids)
        if number < rounds:
            totals = _gained(spread.mapInArrow(moved(number, centroids), _CHANGES), totals)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("part").to_pylist():
                files = opened(part)
                own, _ = nearest(*files, centroids)
                with pa.OSFile(f"{folder}/id-{part}.arrow") as file:
                    ids = pa.ipc.open_file(file).read_all()["vec_id"].combine_chunks()
                for start in range(0, len(own), _AT_ONCE):
                    near = own[start:start + _AT_ONCE]
                    distance = ((files[3][start:start + _AT_ONCE].astype(np.int64) - centroids[near]) ** 2).sum(1)
                    yield pa.RecordBatch.from_arrays([ids.slice(start, len(near)), pa.array(near.astype(np.int32)), pa.array(distance)],
                                                     shown.names)

    return spread.mapInArrow(last, shown), centroids


def first_centroids(vectors: DataFrame, order: Column, count: int = CENTROIDS) -> np.ndarray:
    """The ``count`` vectors that come first in ``order``."""
    found = vectors.orderBy(order, "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in found], np.int64).reshape(len(found), -1)


def embedding_clusters(spark, base_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` with its cluster, its squared distance and the sums and centroid of the cluster."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    vectors = rows.select("vec_id", whole_vectors(F.col("embedding"), DIMENSIONS, 64).alias("vector")).where("vector is not null")
    first = first_centroids(vectors, F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
    totals = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(first):
        return spark.createDataFrame([], f"vec_id long, cluster int, distance long, {totals.split(', ', 1)[1]}")
    found, centroids = cluster_vectors(vectors, first)
    found = stored(found, "clusters")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(k, v, sum(sums.values()), digests[k]) for k, v in sums.items()], totals)
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
