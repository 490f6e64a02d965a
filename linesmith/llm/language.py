"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent runs of one to three characters, most frequent
first. A document takes the language whose profile is nearest by out-of-place
distance: the sum, over the document's own profile, of how many places each run
stands away from its place in the language's profile.

Defined results for odd rows: a null text, or one without a letter, is ``und`` with
score 0, and so is every text when no training row has a language; rows with equal
or null ids are predicted one by one; equal distances go to the language whose
name sorts first.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from linesmith.llm.texts import crc_remainder, slices, text_rows

PROFILE_LENGTH = 300
UNKNOWN = "und"
_CHAR_BITS = 21
#: Distinct runs that a task holds before it adds up equal ones.
_HELD_RUNS = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of one to three letters and word gaps, and how many columns each text has.

    All that is not a letter is a gap; neighbouring gaps count as one. A column has the
    runs that begin at one place, and 0 where there is none.
    """
    codes = _letters()[np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = codes != 0
    kept[1:] |= codes[:-1] != 0
    widths = np.diff(np.searchsorted(np.flatnonzero(kept), np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    one = codes[kept].astype(np.int64)
    runs = np.zeros((3, len(one)), np.int64)
    runs[0] = one
    runs[1, :-1] = one[:-1] | one[1:] << _CHAR_BITS
    runs[2, :-2] = runs[1, :-2] | one[2:] << 2 * _CHAR_BITS
    last = np.cumsum(widths)[widths > 0] - 1  # the gap that ends each text with a letter
    runs[1:, last] = runs[2, last - 1] = 0
    return runs, widths


def counted(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values above 0 in order, and how often each occurs."""
    runs = np.sort(runs, axis=None)
    runs = runs[np.searchsorted(runs, 1):]
    bounds = np.flatnonzero(np.concatenate([[len(runs) > 0], runs[1:] != runs[:-1], [True]]))
    return runs[bounds[:-1]], bounds[1:] - bounds[:-1]


def profile(runs: np.ndarray) -> np.ndarray:
    """The most frequent values, most frequent first, equal counts in order of value."""
    values, counts = counted(runs)
    if len(values) > PROFILE_LENGTH:
        least = np.partition(counts, -PROFILE_LENGTH)[-PROFILE_LENGTH]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:PROFILE_LENGTH]


class Profiles:
    """The languages' profiles, as one table of places."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.names = sorted(ranked)
        self.runs = np.unique(np.concatenate([np.zeros(0, np.int64), *(ranked[n] for n in self.names)]).astype(np.int64))
        self.places = np.full((len(self.names), len(self.runs) + 1), -1, np.int64)
        for places, name in zip(self.places, self.names):
            places[np.searchsorted(self.runs, ranked[name])] = np.arange(len(ranked[name]))

    def nearest(self, own: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
        """The language of each text with these profiles, and 1 for equal profiles down to 0 for disjoint ones."""
        lengths = np.array([len(runs) for runs in own], np.int64)
        names, scores, some = np.full(len(own), UNKNOWN, object), np.zeros(len(own)), np.flatnonzero(lengths)
        if not len(some) or not self.names:
            return names.tolist(), scores
        runs, starts = np.concatenate(own), (np.cumsum(lengths) - lengths)[some]
        rank = np.arange(len(runs)) - np.repeat(starts, lengths[some])
        at = np.searchsorted(self.runs, runs)
        at[self.runs[np.minimum(at, len(self.runs) - 1)] != runs] = len(self.runs)
        apart = np.empty((len(self.names), len(some)), np.int64)
        for total, ranked in zip(apart, self.places):
            places = ranked[at]
            total[:] = np.add.reduceat(np.where(places < 0, PROFILE_LENGTH, np.abs(places - rank)), starts)
        names[some] = np.array(self.names, object)[apart.argmin(0)]
        scores[some] = 1 - apart.min(0) / (PROFILE_LENGTH * lengths[some])
        return names.tolist(), scores


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Count the runs of every labelled row (``text``, ``lang``) and keep each language's most frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            values, inverse = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
            return values, np.bincount(inverse, np.concatenate([c for _, c in parts])).astype(np.int64)

        for batch in batches:
            for part in slices(batch, "text"):
                names, number = np.unique(part.column("lang").to_pylist(), return_inverse=True)
                texts = part.column("text")
                for which, language in enumerate(names.tolist()):
                    held[language].append(counted(character_runs(texts.filter(pa.array(number == which)).to_pylist())[0]))
                    if sum(len(v) for v, _ in held[language]) > _HELD_RUNS:
                        held[language] = [total(held[language])]
        for language, parts in held.items():
            values, counts = total(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values),
                                              pa.array(counts)], ["lang", "run", "count"])

    rows = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    totals = rows.mapInArrow(count, "lang string, run long, count long").groupBy("lang", "run").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "run"))
    ranked: dict[str, list[int]] = defaultdict(list)
    for row in totals.withColumn("place", place).where(F.col("place") <= PROFILE_LENGTH).orderBy("lang", "place").collect():
        ranked[row.lang].append(row.run)
    return Profiles(ranked)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document (``doc_id``, ``text``)."""
    docs = text_rows(docs, "doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, widths = character_runs([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum(widths)
                names, scores = profiles.nearest([profile(runs[:, end - n:end]) for end, n in zip(ends, widths)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document; rows whose id hashes to remainder 2 of 4 are kept out of the profiles."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc_remainder("doc_id", 4) == 2
    return (identify_languages(docs, learn_profiles(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
