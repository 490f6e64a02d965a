"""Language-model scores from interpolated modified Kneser-Ney word triples.

Spark counts words, pairs and triples of neighbouring words over all training texts. The
counts are stored as sorted arrays of hashes, one set of files for each part of the
hash range, in the folder that all workers share. Workers map those files into
memory, so a model larger than a worker's memory still answers, and pages that no
text needs are never read.

A text's tokens are its words, with A-Z as a-z, and one end. The first word follows
two start marks. Three discounts, for triples seen once, twice and more often, move mass
to the probability after one word. That counts the different words before a pair, is
discounted alike, and leaves mass for the continuation probability (in how many different
pairs a word comes second), which in turn leaves mass for words never seen.

Defined results for odd rows: a null or blank text is a lone end; rows with equal or
null ids are scored one by one; without training rows every token gets probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from linesmith.llm.arrays import MappedArrays, array_folder, by_part, range_part, text_parts, unpacked
from linesmith.llm.compact import find, save_index
from linesmith.llm.storage import gathered, stored
from linesmith.llm.texts import TextBytes, crc_remainder, mix, slices, text_rows

START, END = np.uint64(0x5157), np.uint64(0xE2D)
#: Text that one stored part stands for, and tokens that a task holds before it passes counts on.
PART_BYTES = 12 << 20
_HELD_TOKENS = 1_500_000
#: Counting passes over the texts. More need less disk for the shuffle and more time.
PASSES = 4
#: Figures kept of a word: its count, the different words before it, and of the pairs that it begins the different
#: words before them, in all and as the number of pairs with one, two and more.
WORD_FIELDS = 6
#: Taken off counts of 0, 1, 2 and more where no count is 1, so that something is left for what wasn't seen.
UNSEEN_DISCOUNTS = np.array([0, 0.5, 0.75, 1.0])


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes, each text's words then its end, and the number of tokens of each text."""
    words, counts = TextBytes(texts).words(fold=True)
    tokens = np.full(len(words) + len(counts), END, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return tokens, counts + 1


def contexts(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first token before each token; start marks before the first of a text."""
    first, middle = np.full(len(tokens), START), np.full(len(tokens), START)
    middle[1:], first[2:] = tokens[:-1], tokens[:-2]
    starts = np.cumsum(counts) - counts
    middle[starts] = first[starts] = START
    first[starts[counts > 1] + 1] = START
    return first, middle


def pair_hash(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, where each first occurs, and the totals of the values for each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    totals = [np.add.reduceat(v[order], first, dtype=v.dtype) if len(keys) else v[:0] for v in values]
    return keys[first], order[first], *totals


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off a count of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in seen)
    if not n1:  # every text was delivered twice, say
        return UNSEEN_DISCOUNTS
    share = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2 if n2 else 1.0, 3 - 4 * share * n4 / n3 if n3 else 1.5]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


@dataclass
class TripleModel:
    """Stored counts of words, pairs and triples.

    Triples and pairs lie in the pass of their middle (first) word, and there in the part of the hash of
    their first two words (of the pair).
    """

    arrays: MappedArrays
    parts: int
    documents: int = 0
    tokens: int = 0
    distinct: int = 0
    pairs: int = 0
    triple_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    #: Continuation mass that the word discounts leave for all words alike.
    spare: float = 1.0

    def log_probabilities(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: log10 probability after the two tokens before it, that of a smoothed count, and its count."""
        first, middle = contexts(tokens, counts)
        words, place = np.unique(np.append(tokens, START), return_inverse=True)
        own, ahead = place[:-1], np.roll(place, 1)[:-1]
        ahead[np.cumsum(counts) - counts] = place[-1]
        count, before, *after_word = find(self.arrays, "word", range_part(words, self.parts), words, WORD_FIELDS)
        single = np.maximum(before - _taken(self.word_discounts, before), 0) / max(self.pairs, 1) + self.spare / (self.distinct + 1)
        ahead_pair, own_pair = pair_hash(first, middle), pair_hash(middle, tokens)
        section = range_part(middle, PASSES) * self.parts
        own_part, ahead_part = section + range_part(own_pair, self.parts), section + range_part(ahead_pair, self.parts)
        different, = find(self.arrays, "pair", own_part, own_pair, 1)
        double = _interpolated(different, [x[ahead] for x in after_word], self.pair_discounts, single[own])
        together, = find(self.arrays, "triple", ahead_part, pair_hash(ahead_pair, tokens), 1)
        model = _interpolated(together, find(self.arrays, "context", ahead_part, ahead_pair, 4), self.triple_discounts, double)
        count[words == END] = self.documents
        plain = (count[own] + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        return np.log10(model), np.log10(plain), count[own]


def _taken(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, 3)]


def _interpolated(count: np.ndarray, context, discounts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """A discounted count's share of its context, whose discounts go to the probability after a shorter context."""
    total, once, twice, more = context
    left = discounts[1] * once + discounts[2] * twice + discounts[3] * more
    return np.where(total > 0, (np.maximum(count - _taken(discounts, count), 0) + left * shorter) / np.maximum(total, 1), shorter)


def _kinds(keys: np.ndarray, number: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each distinct key: the sum of its numbers, how many are 1, 2 and higher, and the sums of more values."""
    found, _, *sums = _sums(keys, *(v.astype(np.int64) for v in (number, number == 1, number == 2, number > 2, *more)))
    return found, *sums


def _figures(number: np.ndarray, part: int) -> bytes:
    return np.asarray([*((number == k).sum() for k in (1, 2, 3, 4)), part], np.int64).tobytes()


def _packed(parts: np.ndarray, near: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """Columns cut by part; inside, rows with equal ``near`` lie side by side, which takes little room."""
    order = np.argsort(parts.astype(np.uint64) << np.uint64(40) | near >> np.uint64(24))
    return list(by_part(parts[order], *(c[order] for c in columns)))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({n: pa.array(c, pa.int32() if n == "part" else pa.binary()) for n, c in zip(names, columns)})


def count_triples(texts: DataFrame) -> TripleModel:
    """Count the words, pairs and triples of every text (``text``) and store them for memory mapping.

    Each pass takes the triples of its middle words, so that only their share lies in the shuffle. A
    common word's triples are still spread over all parts, by their first two words and then by their last two.
    """
    parts = 1 + text_parts(texts, PART_BYTES) // PASSES
    folder = array_folder(texts.sparkSession, "word-triples")
    texts = texts.select(F.col("text").cast("string").alias("text"))
    triple_names, pair_names, word_names = ["part", "first", "middle", "last", "number"], ["part", "first", "last", "different", "number"], ["part", "word", "sums"]

    def schema(names: list[str]) -> str:
        return ", ".join(f"{n} {'int' if n == 'part' else 'binary'}" for n in names)

    def counting(section: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[tuple[np.ndarray, ...]] = []

            def passed_on() -> Iterator[pa.RecordBatch]:
                first, middle, last = (np.concatenate(c) for c in zip(*held))
                held.clear()
                ahead = pair_hash(first, middle)
                _, at, number = _sums(pair_hash(ahead, last), np.ones(len(last), np.uint32))
                first, middle, last, ahead = first[at], middle[at], last[at], ahead[at]
                return _table(_packed(range_part(ahead, parts), middle, first, middle, last, number), triple_names).to_batches()

            for batch in batches:
                for piece in slices(batch, "text"):
                    tokens, counts = text_tokens(piece.column("text"))
                    first, middle = contexts(tokens, counts)
                    own = range_part(middle, PASSES) == section
                    held.append((first[own], middle[own], tokens[own]))
                    if sum(len(h[0]) for h in held) >= _HELD_TOKENS:
                        yield from passed_on()
            if held:
                yield from passed_on()

        return count

    def storing_triples(section: int):
        def store(group: pa.Table) -> pa.Table:
            part = section * parts + group["part"][0].as_py()
            first, middle, last = (unpacked(group, c, np.uint64) for c in triple_names[1:4])
            ahead = pair_hash(first, middle)
            keys, at, number = _sums(pair_hash(ahead, last), unpacked(group, "number", np.uint32))
            save_index(folder, "triple", part, keys, number)
            save_index(folder, "context", part, *_kinds(ahead[at], number))
            middle, last = middle[at], last[at]
            pair, at, different, total = _sums(pair_hash(middle, last), np.ones(len(at), np.uint32), number)
            rows = _packed(range_part(pair, parts), middle[at], middle[at], last[at], different, total)
            return _table([(-1, b"", b"", b"", _figures(number, part)), *rows], pair_names)

        return store

    def storing_pairs(section: int):
        def store(group: pa.Table) -> pa.Table:
            if group["part"][0].as_py() < 0:
                return _table([(-1, b"", unpacked(group, "number", np.int64).tobytes())], word_names)
            part = section * parts + group["part"][0].as_py()
            first, last = unpacked(group, "first", np.uint64), unpacked(group, "last", np.uint64)
            pair, at, different, number = _sums(pair_hash(first, last), *(unpacked(group, c, np.uint32) for c in pair_names[3:]))
            save_index(folder, "pair", part, pair, different)
            ahead, *after, count = _kinds(first[at], different, number)
            words, _, before = _sums(last[at], np.ones(len(at), np.int64))
            none = np.zeros(len(ahead), np.int64), np.zeros(len(words), np.int64)
            sums = [np.concatenate(c) for c in ((count, none[1]), (none[0], before), *((a, none[1]) for a in after))]
            words, _, *sums = _sums(np.concatenate([ahead, words]), *sums)
            rows = [(p, w, b"".join(s)) for p, w, *s in by_part(range_part(words, parts), words, *sums)]
            return _table([(-2, b"", _figures(different, part)), *rows], word_names)

        return store

    def store_words(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        if part < 0:
            figures = unpacked(group, "sums", np.int64).reshape(-1, 5)
            return pa.table({"kind": [part], "figures": [figures[:, :4].sum(0)], "parts": [figures[:, 4]]})
        sums = np.concatenate([np.frombuffer(s.as_buffer(), np.int64).reshape(WORD_FIELDS, -1) for s in group["sums"]], axis=1)
        words, _, *sums = _sums(unpacked(group, "word", np.uint64), *sums)
        save_index(folder, "word", part, words, *sums)
        count, before = sums[:2]
        figures = [*((before == k).sum() for k in (1, 2, 3, 4)), (before > 0).sum(), before.sum(), count.sum(),
                   count[words == START].sum(), ((count > 0) & (words != START)).sum()]
        return pa.table({"kind": [0], "figures": [np.asarray(figures, np.int64)], "parts": [[part]]})

    passes = [stored(texts.mapInArrow(counting(k), schema(triple_names))
                     .groupBy("part").applyInArrow(storing_triples(k), schema(pair_names))
                     .groupBy("part").applyInArrow(storing_pairs(k), schema(word_names)), "word-sums") for k in range(PASSES)]
    counted = reduce(DataFrame.union, passes).groupBy("part").applyInArrow(store_words, "kind long, figures array<long>, parts array<long>")
    arrays, figures = MappedArrays(folder), {}
    sums = F.array(*(F.sum(F.get("figures", F.lit(k))) for k in range(9))).alias("figures")
    for row in gathered(counted.groupBy("kind").agg(sums, F.flatten(F.collect_list("parts")).alias("parts"))):
        figures[row.kind] = row.figures
        arrays.written |= dict.fromkeys({-1: ["triple", "context"], -2: ["pair"], 0: ["word"]}[row.kind], frozenset(row.parts))
    if not figures:
        return TripleModel(arrays, parts)
    once, twice, _, _, followers, pairs, tokens, documents, words = figures[0]
    discounts = _discounts(figures[0][:4])
    spare = (discounts[1] * once + discounts[2] * twice + discounts[3] * (followers - once - twice)) / pairs
    return TripleModel(arrays, parts, documents, tokens, words + 1, pairs, _discounts(figures[-1][:4]), _discounts(figures[-2][:4]),
                       discounts, spare)


def score_texts(docs: DataFrame, model: TripleModel) -> DataFrame:
    """Token counts and log10 probabilities of every document (``doc_id``, ``text``)."""
    docs = text_rows(docs, "doc_id", "text")
    names = ["n_tokens", "n_known", "base_score", "score"]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType() if n[0] == "n" else T.DoubleType()) for n in names)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                tokens, counts = text_tokens(piece.column("text"))
                own, plain, known = model.log_probabilities(tokens, counts)
                first = np.cumsum(counts) - counts
                sums = [counts, np.add.reduceat((known > 0).astype(np.int64), first),
                        np.add.reduceat(plain, first), np.add.reduceat(own, first)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, sums)], ["doc_id", *names])

    return docs.mapInArrow(score, schema)


def document_perplexity(spark, base_dir: str) -> DataFrame:
    """Log probability of every document; rows whose id hashes to remainder 1 of 5 are kept out of the counts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = crc_remainder("doc_id", 5) == 1
    model = count_triples(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
