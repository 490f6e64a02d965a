"""Quality rules: word and line statistics of a document, and an isolation forest over them.

Some documents fail a plain rule (too few words, or too many inside repeated
five-word windows). The others are judged by an isolation forest: rows that
random splits separate early, and so have short paths, are unusual. Rows
labelled good or bad decide how short a path may be.

Defined results for odd rows: a null or blank text has no words and fails the
plain rule; a null id is kept as a row; rows with equal ids are judged one by
one; without labels of both kinds only the plain rule counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from linesmith.llm.storage import gathered, stored
from linesmith.llm.texts import TextBytes, slices, text_rows, windows

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

#: Bound on the labelled rows that are brought together to grow the trees.
FOREST_ROWS = 20_000
TREES = 200
ROWS_PER_TREE = 256
#: Largest share of the rows labelled good that the threshold may reject.
GOOD_LOSS = 0.002
PATH_STEPS = 100
STEADY_WORDS = 20

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_upper", "n_marks"]
_KIND = {name: i for i, name in enumerate(["other", "space", "symbol", "upper", "mark", "inner"])}
_BYTE_KIND = np.zeros(256, np.uint8)
_BYTE_KIND[128:192] = _KIND["inner"]
_BYTE_KIND[[9, 10, 11, 12, 13, 32]] = _KIND["space"]
_BYTE_KIND[list(SYMBOLS)] = _KIND["symbol"]
_BYTE_KIND[65:91] = _KIND["upper"]
_BYTE_KIND[list(b"!\"'()+,-./:;=?@[\\]^_`{}~")] = _KIND["mark"]


def repeated_words(words: np.ndarray, counts: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """Per text, the words inside a window of ``width`` words that the text has twice or more."""
    covered = np.zeros(len(words) + 1, np.int64)
    hashes, at = windows(words, counts, width)
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(at):
        keys = hashes ^ (owner[at].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        covered += np.bincount(at[twice], minlength=len(covered))
        covered -= np.bincount(at[twice] + width, minlength=len(covered))
    return np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=len(counts))


def _slice_statistics(texts: pa.Array) -> list[np.ndarray]:
    raw = TextBytes(texts)
    words, word_counts = raw.words(fold=False)
    lines, worded, line_counts = raw.lines()
    owner = np.repeat(np.arange(len(texts)), line_counts)[worded]
    worded_lines = np.bincount(owner, minlength=len(texts))
    keys = lines[worded] ^ (owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    _, first = np.unique(keys, return_index=True)
    kinds = _BYTE_KIND[raw.data]
    count = {k: raw.per_text(np.flatnonzero(kinds == _KIND[k])) for k in ("space", "symbol", "upper", "mark", "inner")}
    return [word_counts, np.diff(raw.offsets) - count["space"] - count["inner"], count["symbol"],
            worded_lines - np.bincount(owner[first], minlength=len(texts)),
            repeated_words(words, word_counts), worded_lines, count["upper"], count["mark"]]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``STATISTICS`` per document, over its whole text."""
    docs = text_rows(docs, doc_id, text)
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in STATISTICS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = _slice_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(v, pa.int64()) for v in values)],
                                                 ["doc_id", *STATISTICS])

    return docs.mapInArrow(measure, schema)


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Rates that hardly depend on a document's length, one row per document.

    ``STEADY_WORDS`` more words in each denominator keep one odd word in a
    short text from making the whole text odd.
    """
    s = {k: np.asarray(stats[k], np.float64) for k in STATISTICS}
    words = s["n_words"] + STEADY_WORDS
    rates = [s["n_symbols"] / words, s["n_repeat_words"] / words, s["n_upper"] / words / 4, s["n_marks"] / words / 2]
    return np.sqrt(np.minimum(np.stack(rates, axis=1), 1))


class IsolationForest:
    """Random splits of small samples; the mean path length of a row tells how usual it is.

    Splits fall anywhere in the range of ``every_row``, not only between the
    ``usual`` rows that the trees hold: so rows beyond those separate early.
    """

    def __init__(self, usual: np.ndarray, every_row: np.ndarray, seed: int = 7):
        rows, low, high = usual, every_row.min(0), every_row.max(0)
        rng = np.random.default_rng(seed)
        size = min(ROWS_PER_TREE, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.zeros((TREES, nodes), np.int64)
        self.split = np.full((TREES, nodes), np.inf)
        self.length = np.zeros((TREES, nodes))
        for tree in range(TREES):
            self._grow(tree, 0, 0, rows[rng.choice(len(rows), size, replace=False)], low, high, rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
              rng: np.random.Generator) -> None:
        varied = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) < 2 or not len(varied):
            length = depth + _mean_path(len(rows))
            while True:  # a row that ends here goes on to the left, down to the last level
                self.length[tree, node] = length
                if depth == self.depth:
                    return
                node, depth = 2 * node + 1, depth + 1
        column = rng.choice(varied)
        cut = rng.uniform(low[column], high[column])
        self.feature[tree, node], self.split[tree, node] = column, cut
        left = rows[:, column] <= cut
        below, above = high.copy(), low.copy()
        below[column] = above[column] = cut
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], low, below, rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], above, high, rng)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree in range(TREES):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, self.feature[tree, node]] > self.split[tree, node])
            total += self.length[tree, node]
        return total / TREES


def _mean_path(count: int) -> float:
    """Mean depth of an unsuccessful search in a random tree of ``count`` rows."""
    return 0.0 if count < 2 else 2 * (np.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count


def shortest_good_path(counts: list[tuple[int, int, int]]) -> int | None:
    """The least path step to keep, from (step, label, rows): it rejects the most bad rows for the
    good rows lost, and no more than ``GOOD_LOSS`` of the good ones; None without rows of both labels.
    """
    good = sum(n for _, label, n in counts if label)
    bad = sum(n for _, label, n in counts if not label)
    if not good or not bad:
        return None
    best, chosen = 0.0, None
    for step in sorted({s for s, _, _ in counts}):
        lost = sum(n for s, label, n in counts if label and s < step) / good
        caught = sum(n for s, label, n in counts if not label and s < step) / bad
        if lost <= GOOD_LOSS and caught - lost > best:
            best, chosen = caught - lost, step
    return chosen


@dataclass
class Verdicts:
    """The plain rule, and the forest with its threshold where there were labels of both kinds."""

    forest: IsolationForest | None = None
    least: int | None = None

    def kept(self, stats: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of ``STATISTICS``: whether they fail the plain rule, whether they are kept, and their path lengths."""
        failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])
        if self.forest is None:
            return failed, ~failed, np.full(len(failed), np.nan)
        lengths = self.forest.path_lengths(features(stats))
        usual = True if self.least is None else np.floor(lengths * PATH_STEPS) >= self.least
        return failed, ~failed & usual, lengths


def learn_verdicts(stats: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> Verdicts:
    """Learn from stored statistics and labels which documents are usual.

    ``labels`` has ids with 1 for good and 0 for bad rows. The trees grow on
    the good ones of at most ``FOREST_ROWS`` labelled rows; the threshold counts all labelled rows.
    """
    marked = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label")))
    passed = (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * F.col("n_words"))
    labelled = stored(stats.where(passed).join(marked, "doc_id"), "labelled-statistics")
    place = F.xxhash64("doc_id")
    # Of many rows only those with low hashes are sorted, about twice as many as are needed.
    share = 2 * FOREST_ROWS / max(labelled.count(), 1)
    low = labelled if share >= 1 else labelled.where(place < int(-2**63 + share * 2**64))
    sample = low.orderBy(place, "doc_id", *STATISTICS).limit(FOREST_ROWS).select("label", *STATISTICS).toPandas()
    good = (sample["label"] == 1).to_numpy()
    if good.sum() < 2:
        return Verdicts()
    rules = Verdicts(IsolationForest(features(sample)[good], features(sample)))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = rules.kept({k: batch.column(k).to_numpy() for k in STATISTICS})[2]
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(lengths * PATH_STEPS).astype(np.int64)), batch.column("label")], ["step", "label"])

    counts = gathered(labelled.mapInArrow(steps, "step long, label int").groupBy("step", "label").count())
    rules.least = shortest_good_path([tuple(r) for r in counts])
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """Statistics, rule outcome (``base_failed``), ``path_length`` and verdict (``kept``) of every document."""
    stats = stored(document_statistics(docs, doc_id, text), "document-statistics")
    rules = learn_verdicts(stats, labels, doc_id, label)
    shown = {"base_failed": T.BooleanType(), "kept": T.BooleanType(), "path_length": T.DoubleType()}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rules.kept({k: batch.column(k).to_numpy() for k in STATISTICS})
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v, from_pandas=True) for v in found)], [*batch.schema.names, *shown])

    return stats.mapInArrow(judge, T.StructType([*stats.schema.fields, *(T.StructField(n, t) for n, t in shown.items())]))


def good_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, as they are; each is judged by its own text, whatever its id."""
    rules = learn_verdicts(stored(document_statistics(docs), "document-statistics"), labels)
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(rules.kept(dict(zip(STATISTICS, _slice_statistics(part.column("text")))))[1]))

    return docs.select(*columns).mapInArrow(keep, docs.schema)


def quality_verdicts(spark, base_dir: str) -> DataFrame:
    """Every document of ``documents`` with its statistics, rule outcome and verdict."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    return judge_quality(read("documents"), read("labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")
