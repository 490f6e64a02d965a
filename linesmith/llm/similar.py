"""Groups of texts whose sets of five-word shingles are alike, by T-occurrence search.

Two texts link when their sets' Jaccard similarity is at least 75 %. Then each text shares
at least 75 % of its own shingles with the other, and a part of the shingles with the
lowest hashes. So most texts drop out first: too few of their low shingles occur in
any different text. The sets of the others are stored as arrays in the shared folder.

Texts that share one of their rarer low shingles meet in the group of the first text that has
it. There an inverted index of the group is searched by DivideSkip: the short lists
of the wanted shingles are merged, texts that occur often enough in them are looked up in the
long lists by binary search, and those that reach the required overlap are linked.

Near copies need no comparison of all pairs. At first only the group's first text is searched.
That already connects most near copies; then the texts outside the group's largest component are
searched, since of two texts in different components at least one is among them.

Defined results for odd rows: a text without words has no shingles and no links, and is its own
group; texts with equal sets are one group; a null id links like any other but never names
a group unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from linesmith.llm.arrays import MappedArrays, array_folder, save_array, shared_hashes
from linesmith.llm.components import connected
from linesmith.llm.storage import stored
from linesmith.llm.texts import TextBytes, mix, slices, text_rows, windows

SHINGLE_WORDS = 5
PERCENT = 75
#: Texts whose sets one task searches at a time; a larger group is dealt to several tasks.
BLOCK_TEXTS = 1000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, counts = TextBytes(texts).words(fold=True)
    shingles, at = windows(words, counts, SHINGLE_WORDS)
    ends = np.cumsum(counts)
    cuts = np.searchsorted(at, np.column_stack([ends - counts, ends]))
    for count, end, (low, high) in zip(counts, ends, cuts):
        if 0 < count < SHINGLE_WORDS:
            whole = np.uint64(count)
            for word in words[end - count:end]:
                whole = mix(np.asarray([whole ^ word]))[0]
            yield np.asarray([whole], np.uint64)
        else:
            yield np.unique(shingles[low:high])


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set, as a signed integer."""
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))).astype(np.int64)) if len(shingles) else 0


def required(size: int, percent: int = PERCENT) -> int:
    """The least overlap of a set of this size with any set that is alike."""
    return -(-size * percent // 100)


def low_overlap(size: int) -> int:
    """How many shingles two alike sets of at least this size have in common among their low ones."""
    return max(1, size // 12, min(size // 4, 16))


def low_shingles(shingles: np.ndarray) -> np.ndarray:
    """The shingles with the lowest hashes, so many that ``low_overlap`` holds."""
    return shingles[:len(shingles) - required(len(shingles)) + low_overlap(len(shingles))]


class InvertedIndex:
    """The lists of texts that have each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.asarray([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.texts = np.repeat(np.arange(len(sets)), self.sizes)[order]
        shingles = shingles[order]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        self.shingles, self.bounds = shingles[first], np.append(first, len(shingles))

    def overlaps(self, wanted: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts that share at least ``percent`` of a set's shingles, and how many they share.

        DivideSkip: of n lists, the longest ones, fewer than the required overlap T, are only probed.
        """
        at = np.minimum(np.searchsorted(self.shingles, wanted), len(self.shingles) - 1)
        at = at[self.shingles[at] == wanted]
        least = required(len(wanted), percent)
        if len(at) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = self.bounds[at + 1] - self.bounds[at]
        order = at[np.argsort(lengths, kind="stable")]
        probed = min(least - 1, int(least / (np.log2(lengths.max() + 1) + 1)))
        short, long = order[:len(order) - probed], order[len(order) - probed:]
        merged = np.concatenate([self.texts[self.bounds[k]:self.bounds[k + 1]] for k in short])
        counts = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(counts >= max(1, least - probed))
        counts = counts[found]
        for left, k in zip(range(len(long), 0, -1), long):
            own = self.texts[self.bounds[k]:self.bounds[k + 1]]
            counts += own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found
            if left % 64 == 0:  # drop those that can't reach the overlap any more
                found, counts = found[counts + left > least], counts[counts + left > least]
        return found[counts >= least], counts[counts >= least]


def alike(overlap: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Whether the Jaccard similarity reaches ``PERCENT``."""
    return 100 * overlap >= PERCENT * (size + sizes - overlap)


def _measure(docs: DataFrame, folder: str) -> DataFrame:
    """Size and hash of every text's set; for texts that may have links also where the set is stored and
    which of its lowest shingles other texts share."""
    def low_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
        low = [low_shingles(s) for s in sets]
        owners = np.repeat(np.asarray([set_hash(s) for s in sets], np.int64), [len(x) for x in low])
        return np.concatenate([np.zeros(0, np.uint64), *low]), owners

    shared = shared_hashes(docs, low_hashes, "shared-shingles")
    names = ["n_shingles", "set_hash", "file", "at"]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in names),
                           T.StructField("low", T.ArrayType(T.LongType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, held, rows = TaskContext.get().partitionId() << 24, [], []

        def written() -> pa.RecordBatch:
            nonlocal file
            save_array(folder, f"sets-{file}", np.concatenate([np.zeros(0, np.uint64), *held]))
            columns = [pa.concat_arrays([r[0] for r in rows]), *(np.concatenate([r[k] for r in rows]) for k in range(1, 5)),
                       [x for r in rows for x in r[5]]]
            held.clear(), rows.clear()
            file += 1
            return pa.RecordBatch.from_arrays([columns[0], *map(pa.array, columns[1:5]), pa.array(columns[5], pa.list_(pa.int64()))],
                                              schema.names)

        for batch in batches:
            for piece in slices(batch, "text"):
                sets = list(shingle_sets(piece.column("text")))
                low = [low_shingles(s) for s in sets]
                known = np.split(shared.found(np.concatenate([np.zeros(0, np.uint64), *low])), np.cumsum([len(x) for x in low]))
                at, shown = np.full(len(sets), -1), []
                for k, (own, lowest, there) in enumerate(zip(sets, low, known)):
                    if len(own) and there.sum() >= low_overlap(required(len(own))):
                        at[k] = sum(map(len, held))
                        held.append(own)
                        shown.append(lowest[there].view(np.int64))
                    else:
                        shown.append(None)
                rows.append((piece.column("doc_id"), np.asarray([len(s) for s in sets]), np.asarray([set_hash(s) for s in sets]),
                             np.full(len(sets), file), at, shown))
                if sum(map(len, held)) > 4_000_000 or len(rows) > 100:
                    yield written()
        if rows:
            yield written()

    return stored(docs.mapInArrow(measure, schema), "shingle-sets")


def _search(rows: DataFrame, folder: str) -> DataFrame:
    """Search indexes of stored sets. Rows with a null ``wanted`` are the index of their ``group`` and ``block``;
    the others are searched there. Gives the alike pairs ``a``, ``b`` of different components.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored_sets, current, members, index = MappedArrays(folder), None, [], None

        def own(row: tuple) -> np.ndarray:
            return np.asarray(stored_sets[f"sets-{row[4]}"][row[5]:row[5] + row[6]])

        for batch in batches:
            pairs: list[tuple[int, int]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != current:
                    current, members, index = row[:2], [], None
                if not row[2]:
                    members.append(row)
                    continue
                if index is None and members:
                    index = InvertedIndex([own(m) for m in members])
                if index is not None:
                    found, overlap = index.overlaps(own(row), PERCENT)
                    found = found[alike(overlap, row[6], index.sizes[found])]
                    met = {members[k][7]: members[k][3] for k in found if members[k][7] != row[7]}
                    pairs.extend((row[3], other) for other in met.values())
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    keys = ["group", "block", "wanted"]
    rows = rows.select(*keys, "set_hash", "file", "at", "n_shingles", "component")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, much work: don't coalesce
    return rows.repartition(tasks, "group", "block").sortWithinPartitions(*keys, "set_hash").mapInArrow(find, "a long, b long")


def rare_shingles(nodes: DataFrame) -> DataFrame:
    """``set_hash`` and ``shingle`` for the low shingles of each set without its most frequent ones.

    Alike sets share several low shingles. If each set leaves out fewer than that, and always the most
    frequent, the rarest one that they share stays in both. So common passages bring few texts together.
    """
    every = nodes.select("set_hash", "n_shingles", F.explode("low").alias("shingle"))
    frequent = every.groupBy("shingle").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("set_hash").orderBy(F.desc("texts"), "shingle"))
    least = F.ceil(F.col("n_shingles") * PERCENT / 100)
    shared = F.greatest(F.lit(1), F.floor(least / 12), F.least(F.floor(least / 4), F.lit(16)))
    return (every.join(frequent.where("texts > 1"), "shingle").withColumn("place", place)
            .where(F.col("place") >= shared).select("set_hash", "shingle"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of every document."""
    docs = text_rows(docs, "doc_id", "text")
    folder = array_folder(docs.sparkSession, "sets")
    sets = _measure(docs, folder)
    place = ["set_hash", "file", "at", "n_shingles"]
    nodes = sets.where("low is not null").dropDuplicates(["set_hash"])
    nodes = stored(nodes.select(*place, "low"), "distinct-sets")
    postings = rare_shingles(nodes)
    firsts = postings.groupBy("shingle").agg(F.min("set_hash").alias("group"), F.max("set_hash").alias("last"))
    members = postings.join(firsts.where("group != last"), "shingle").where("set_hash != group").select("group", "set_hash").distinct()
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("set_hash"), F.col("blocks")).alias("block")
    members = stored(members.join(sizes, "group").select("group", "set_hash", block, "blocks").join(nodes.drop("low"), "set_hash"), "groups")

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    rows = lambda found, wanted: found.select("group", "block", F.lit(wanted).alias("wanted"), *place, "component")
    own = members.withColumn("component", F.col("set_hash"))
    first = (sizes.join(nodes.drop("low"), sizes["group"] == nodes["set_hash"]).select("group", every_block, *place)
             .withColumn("component", F.col("set_hash")))
    links = stored(_search(rows(own, False).union(rows(first, True)), folder), "links")

    named = connected(links).withColumnRenamed("node", "set_hash")
    own = members.join(named, "set_hash", "left").withColumn("component", F.coalesce("component", "set_hash"))
    own = stored(own, "connected-groups")
    counts = own.groupBy("group", "component").count()
    largest = counts.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
    own = own.join(largest.where("parts > 1"), "group")
    outside = own.where("component != largest").drop("block").select("*", every_block)
    more = stored(_search(rows(own, False).union(rows(outside, True)), folder), "links")

    named = stored(connected(links.union(more)).withColumnRenamed("node", "set_hash"), "components")
    # a text without words has no set: its own id, or else a number of its own, keeps it apart
    alone = F.struct(F.lit(None).cast("long").alias("set"), F.coalesce("doc_id", F.monotonically_increasing_id()).alias("id"))
    joined = sets.select("doc_id", "n_shingles", "set_hash", "at").join(named, "set_hash", "left")
    key = F.when(F.col("n_shingles") == 0, alone).otherwise(F.struct(F.coalesce("component", "set_hash").alias("set"), F.lit(None).cast("long").alias("id")))
    joined = stored(joined.select("doc_id", "n_shingles", key.alias("key")), "keyed-documents")
    ids = joined.groupBy("key").agg(F.min("doc_id").alias("component_id"))
    return joined.join(ids, "key").select("doc_id", "n_shingles", "component_id")


def document_groups(spark, base_dir: str) -> DataFrame:
    """The group of near copies of every document in ``documents``."""
    return similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
