"""Lines that many documents share, removed from all of them but one.

Each long line becomes a row with two hashes of its key, its document and its place. Spark
cuts these rows into ranges of hash, document and place and sorts each range, so that one
pass meets the documents of a line from the largest id down, keeps the first and
reports the rest. A line in very many documents fills several ranges. Only the first and
the last line of a range can reach into another one; their rows are settled afterwards,
with what little all ranges say about those lines.

The result is no text but a compressed bitmap of the lines to keep, for each
document that loses any. ``without_lines`` applies the bitmaps.

A line's key is the line without white space at both ends and with A-Z as a-z. Defined results
for odd rows: a null or empty text is one empty line, and stays; rows without an id count as one
document, smaller than all others; rows with one id count as one document too, but each keeps its own text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from linesmith.llm.shelf import shelved
from linesmith.llm.storage import stored
from linesmith.llm.texts import TextBytes, hash_runs, mix, slices, text_rows

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_NO_ID = -2**63
#: What a row of a range says: the line goes; another range decides; it only tells of the line's documents.
GOES, OPEN, TOLD = 0, 1, 2
_ORDER = ["key", "proof", "owner", "place"]


def long_lines(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line whose key has enough characters: its text, its number there and two hashes of the key."""
    raw = TextBytes(texts)
    owner, number, first, last = raw.trimmed_lines()
    heads = np.flatnonzero((raw.data & 0xC0) != 0x80)
    long = np.searchsorted(heads, last, side="right") - np.searchsorted(heads, first) >= min_chars
    owner, number, first, last = owner[long], number[long], first[long], last[long]
    covered = np.zeros(len(raw.data) + 1, np.int8)
    covered[first] += 1
    covered[last + 1] -= 1
    outside, data = np.cumsum(covered[:-1], dtype=np.int8) == 0, raw.folded()
    return owner, number, hash_runs(data, first, outside), hash_runs(data ^ 0x5A, first, outside) >> np.uint64(32)


def text_marks(texts: pa.Array) -> np.ndarray:
    """A 31-bit hash of each text, by which texts with one id are told apart."""
    return np.fromiter((zlib.crc32(t.as_buffer() or b"") >> 1 if t.is_valid else 0 for t in texts.cast(pa.large_binary())),
                       np.int64, len(texts))


def shelf_keys(ids: pa.Array, marks: np.ndarray) -> np.ndarray:
    """The key under which a document's bitmap is looked up."""
    return (mix(ids.fill_null(_NO_ID).to_numpy().astype(np.uint64)) ^ mix(marks.astype(np.uint64))).astype(np.int64)


def decided(batches: Iterator[dict[str, np.ndarray]], least: int) -> Iterator[dict[str, np.ndarray]]:
    """Stream the sorted rows of one range; for each line in ``least`` documents or more, all but its largest goes.

    Between batches it holds rows of one line only: those of fewer than ``least`` documents, or one
    row of each of ``least``.
    """
    begun, held = None, None
    for batch in batches:
        if not len(batch["key"]):
            continue
        rows = {c: np.concatenate([held[c], batch[c]]) if held else batch[c] for c in _ORDER}
        said = np.concatenate([held["said"] if held else np.zeros(0, bool), np.zeros(len(batch["key"]), bool)])
        begun = begun or (rows["key"][0], rows["proof"][0])
        new_line = np.append(True, (rows["key"][1:] != rows["key"][:-1]) | (rows["proof"][1:] != rows["proof"][:-1]))
        new_document = new_line | np.append(True, rows["owner"][1:] != rows["owner"][:-1])
        starts, seen = np.flatnonzero(new_line), np.cumsum(new_document)
        lengths = np.diff(starts, append=len(said))
        rank = seen - np.repeat(seen[starts] - 1, lengths)
        documents = np.repeat(rank[starts + lengths - 1], lengths)
        reaches_back = (rows["key"] == begun[0]) & (rows["proof"] == begun[1])
        out = ~said & np.where(reaches_back, True, (documents >= least) & (rank > 1))
        yield {c: v[out] for c, v in rows.items()} | {"state": np.where(reaches_back[out], OPEN, GOES)}
        last = np.arange(len(said)) >= starts[-1]
        settled = documents[-1] >= least
        keep = last & (new_document & (rank <= least) if settled else True)
        held = {c: v[keep] for c, v in rows.items()} | {"said": np.full(keep.sum(), settled or reaches_back[-1])}
    if held and (held["key"][0], held["proof"][0]) != begun:
        yield {c: held[c] for c in _ORDER} | {"state": np.where(held["said"], TOLD, OPEN)}


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """A keep bitmap for every document (``doc_id`` integer, ``text``) that loses lines.

    ``keep`` is compressed by zlib; its bits, highest first, stand for the lines up to the last one
    that goes, and all lines after it stay. ``text_mark`` tells texts with one id apart.
    """
    texts = text_rows(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = "key long, proof long, owner long, place long"

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, number, key, proof = long_lines(part.column("text"), min_chars)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                place = text_marks(part.column("text"))[text] << 32 | number
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (key, proof, ids[text], place)], _ORDER)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = ({c: b.column(c).to_numpy() for c in _ORDER} for b in batches)
        for rows in decided(arrays, min_documents):
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in rows.values()], list(rows))

    order = ["key", "proof", F.desc("owner"), "place"]
    ranges = texts.mapInArrow(keyed, schema).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ranges.mapInArrow(decide, f"{schema}, state long"), "repeated-lines")

    reaching = (rows.where(F.col("state") != GOES).groupBy("key", "proof")
                .agg(F.count_distinct("owner").alias("documents"), F.max("owner").alias("largest"))
                .where(F.col("documents") >= min_documents))
    # Two lines of each range at most, so the broadcast stays small.
    settled = rows.where(F.col("state") == OPEN).join(F.broadcast(reaching), ["key", "proof"]).where("owner != largest")
    gone = rows.where(F.col("state") == GOES).select("owner", "place").union(settled.select("owner", "place")).distinct()
    places = (gone.groupBy("owner", F.shiftright("place", 32).alias("text_mark"))
              .agg(F.collect_list(F.col("place").bitwiseAND((1 << 32) - 1)).alias("lines")))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for lines in batch.column("lines"):
                numbers = lines.values.to_numpy()
                bits = np.ones(numbers.max() // 8 * 8 + 8, bool)
                bits[numbers] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            counts = batch.column("lines").value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("owner"), batch.column("text_mark"), counts, pa.array(keep, pa.binary())],
                                             ["doc_id", "text_mark", "n_dropped", "keep"])

    found = places.mapInArrow(bitmaps, "doc_id long, text_mark long, n_dropped long, keep binary")
    return stored(found.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))), "keep-bitmaps")


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, lines before and dropped, and ``kept``: the lines that stay, joined by line feeds."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = shelf_keys(batch.column("doc_id"), batch.column("text_mark").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("keep")], ["key", "value"])

    shelf = shelved(bitmaps.select("doc_id", "text_mark", "keep").mapInArrow(keyed, "key long, value binary"), "keep-bitmaps-by-key")
    texts = text_rows(docs, "doc_id", "text")
    schema = T.StructType([texts.schema["doc_id"], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                           T.StructField("kept", T.StringType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text").fill_null("")
                raw = TextBytes(column)
                dropped, kept = np.zeros(len(column), np.int64), None
                ids = part.column("doc_id").cast(pa.int64())
                for row, keep in shelf.get(shelf_keys(ids, text_marks(part.column("text")))).items():
                    kept = kept or column.cast(pa.binary()).to_pylist()
                    gone = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)) == 0)
                    lines = kept[row].split(b"\n")
                    gone = gone[gone < len(lines)].tolist()
                    for number in gone:
                        lines[number] = None
                    dropped[row], kept[row] = len(gone), b"\n".join(line for line in lines if line is not None)
                texts_left = column if kept is None else pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(raw.per_text(np.flatnonzero(raw.data == 10)) + 1),
                                                  pa.array(dropped), texts_left], schema.names)

    return texts.mapInArrow(apply, schema)


def document_lines(spark, base_dir: str) -> DataFrame:
    """Every document of ``documents`` with its lines before, the number dropped and a digest of the text left."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return without_lines(docs, repeated_lines(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
