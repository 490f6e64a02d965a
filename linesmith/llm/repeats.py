"""Removal of strings that another document has already, by prefix-free parsing.

Every 50-byte string is governed by one trigger: the 24 bytes in it whose rolling hash is
least. Neighbouring strings with the same trigger make a phrase. The trigger is part of the string,
so equal strings have equal triggers, wherever they stand. That leaves little to compare, also in a large
corpus, as texts seldom share 24 bytes by chance; of shorter triggers ever more would be shared:

1. Phrases are gathered by their trigger. A trigger that only one document has governs nothing that
   repeats. A phrase that a smaller id has as well repeats as a whole.
2. The dictionary holds the different phrases that share a trigger, each once however often the
   corpus repeats it. They may agree in part. Sorting the suffixes of the dictionary by
   prefix doubling, to the depth of 50 bytes, brings equal strings together.
   A template in many documents can give one trigger any number of phrases. The strings of such a crowded trigger
   are spread by their own hashes instead, and the smallest id of each is found there.
3. Each document is read as its row of phrases again, and takes from the dictionary which of its strings
   repeat. Phrases overlap by 49 bytes, so no string reaches over two of them.

Defined results for odd rows: a null or short text loses nothing; copies lose all but the one with the
smallest id; rows with equal ids don't count as each other's copies; a null id is not smaller than any id,
and nothing is removed from its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from linesmith.llm.arrays import (STORED_PARTS, MappedArrays, array_folder, by_part, order_within, range_part, save_array, text_parts,
                                  unpacked)
from linesmith.llm.texts import _BASE, _BYTE_VALUE, TextBytes, mix, powers, slices, text_rows

STRING_BYTES = 50
TRIGGER_BYTES = 24
#: Bits of a trigger's rank that hold its place, so that the first of equal hashes is taken.
_PLACE_BITS = 28
_HELD_PHRASES = 3_000_000
#: Phrases that are looked up at a time, and bytes of the dictionary that a task holds before it passes them on.
_SOUGHT_PHRASES = 500_000
_HELD_BYTES = 8 << 20
#: Parts of the dictionary for each part of the phrase index.
_DICTIONARY_PARTS = 6
#: Phrases from which on a trigger is crowded.
CROWD = 20_000
#: What is known of a trigger that several documents have.
_DIFFERENT, _CROWDED, _SPREAD, _SHARED = 1, 2, 4, 8
_INVERSE = pow(_BASE, -1, 1 << 64)
_inverses = np.ones(1, np.uint64)


def _inverse_powers(count: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < count:
        _inverses = np.full(1 << int(count - 1).bit_length(), _INVERSE, np.uint64)
        _inverses[0] = 1
        _inverses = np.multiply.accumulate(_inverses)
    return _inverses


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


@dataclass
class Phrases:
    """The phrases of some texts in order: the first and last string start, the text's number, an id, and a key.

    The id is a hash of the whole phrase. The key comes from the trigger alone, so it is equal
    for all phrases that can have strings in common. Its upper half picks a part of the index, and its
    lower half tells triggers apart there.
    """

    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray
    ids: np.ndarray
    keys: np.ndarray


def string_hashes(raw: TextBytes, starts: np.ndarray) -> np.ndarray:
    """A hash of the string at each of some places."""
    sums = np.zeros(len(raw.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw.data] * powers(len(raw.data))[:len(raw.data)], out=sums[1:])
    return mix((sums[starts + STRING_BYTES] - sums[starts]) * _inverse_powers(len(sums))[starts])


def parse(raw: TextBytes) -> Phrases:
    """Cut texts into phrases; texts shorter than a string have none."""
    size = len(raw.data)
    if size < STRING_BYTES:
        return Phrases(*(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw.data] * powers(size)[:size], out=sums[1:])
    shift = _inverse_powers(size + 1)
    triggers = (sums[TRIGGER_BYTES:] - sums[:-TRIGGER_BYTES]) * shift[:size + 1 - TRIGGER_BYTES]
    triggers ^= triggers >> np.uint64(29)
    triggers *= np.uint64(0xBF58476D1CE4E5B9)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    ranks = (triggers & ~place) | np.arange(len(triggers), dtype=np.uint64)
    governing = (_least(ranks, STRING_BYTES - TRIGGER_BYTES + 1) & place).astype(np.int64)
    whole = np.repeat(raw.offsets[1:], np.diff(raw.offsets))[:len(governing)] - np.arange(len(governing)) >= STRING_BYTES
    edge = np.ones(len(governing) + 1, bool)
    edge[1:-1] = (governing[1:] != governing[:-1]) | (whole[1:] != whole[:-1])
    first, last = np.flatnonzero(edge[:-1] & whole), np.flatnonzero(edge[1:] & whole)
    trigger = governing[first]
    content = (sums[last + STRING_BYTES] - sums[first]) * shift[first]
    content = mix(content + (trigger - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (last - first).astype(np.uint64))
    return Phrases(first, last, np.searchsorted(raw.offsets, first, side="right") - 1, content, mix(triggers[trigger]))


def _first_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _ends(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Where each value stands with its smallest and with its largest document."""
    order = order_within(values, docs)
    first = _first_of(values[order])
    return order[np.unique(np.concatenate([first, np.append(first[1:], len(order)) - 1]))] if len(order) else order


def dealt(ids: np.ndarray, docs: np.ndarray, keys: np.ndarray, crowd: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which phrases go to their trigger's part, for how many each stands there, and which go to a part of their own hash.

    Of a trigger with more than ``crowd`` phrases at most four go to its part: those with the
    smallest and largest id and document.
    """
    order = np.argsort(keys, kind="stable")
    groups = _first_of(keys[order])
    lengths = np.diff(groups, append=len(order))
    many = order[np.repeat(lengths > crowd, lengths)]
    few = order[np.repeat(lengths <= crowd, lengths)]
    speakers = many[np.union1d(_ends(keys[many], ids[many]), _ends(keys[many], docs[many]))]
    speakers = speakers[np.argsort(keys[speakers], kind="stable")]
    stands_for = np.ones(len(speakers), np.uint32)
    stands_for[_first_of(keys[speakers])] = lengths[lengths > crowd]
    return np.concatenate([few, speakers]), np.concatenate([np.ones(len(few), np.uint32), stands_for]), many


def first_holders(ids: np.ndarray, docs: np.ndarray, keys: np.ndarray, counts: np.ndarray,
                  crowd: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases whose trigger several documents have, with the smallest document; these triggers, and what is known of them."""
    order = order_within(keys, ids)
    ids, docs, keys, counts = ids[order], docs[order], keys[order], counts[order]
    groups = _first_of(keys)
    if not len(groups):
        return ids, docs, keys, np.zeros(0, np.uint8)
    lengths = np.diff(groups, append=len(ids))
    several = np.minimum.reduceat(docs, groups) != np.maximum.reduceat(docs, groups)
    known = (ids[groups] != ids[groups + lengths - 1]) * _DIFFERENT | _SHARED
    known |= (np.add.reduceat(counts, groups, dtype=np.int64) > crowd) * _CROWDED
    known |= (np.maximum.reduceat(counts, groups) > 1) * _SPREAD
    first = _first_of(ids)
    least = np.minimum.reduceat(docs, first)
    kept = np.flatnonzero(np.repeat(several, lengths)[first])
    kept = kept[np.argsort(ids[first[kept]])]
    return ids[first[kept]], least[kept], keys[groups][several], known[several].astype(np.uint8)


def least_docs(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different hash in order, with its smallest document."""
    order = np.argsort(hashes)
    first = _first_of(hashes[order])
    return hashes[order][first], np.minimum.reduceat(docs[order], first) if len(first) else docs


def string_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the string at each byte among all of them, by prefix doubling: 8, 16, 32 and 50 bytes.

    Equal strings have equal ranks. Starts too near the end have no string and rank 0.
    """
    count = len(data) - STRING_BYTES + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ranks = np.zeros(len(data), np.uint64)
    for k in range(8):
        ranks = ranks << np.uint64(8) | padded[k:k + len(data)]
    ranks = np.unique(ranks, return_inverse=True)[1]
    for step in (8, 16, STRING_BYTES - 32):
        pairs = ranks[:-step] * (len(data) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
    return ranks[:count]


def repeated_starts(ids: np.ndarray, docs: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For phrases given with their text, a bit for each string that a smaller document has; ids with a bit only."""
    if not len(ids):
        return ids, np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    strings = lengths - STRING_BYTES + 1
    phrase = np.repeat(np.arange(len(ids)), strings)
    number = np.arange(len(phrase)) - np.repeat(np.cumsum(strings) - strings, strings)
    ranks = string_ranks(data)[starts[phrase] + number]
    order = np.argsort(ranks, kind="stable")
    groups = _first_of(ranks[order])
    least = np.repeat(np.minimum.reduceat(docs[phrase[order]], groups), np.diff(groups, append=len(order)))
    again = order[least < docs[phrase[order]]]
    bits = np.zeros(len(ids), np.uint64)
    np.bitwise_or.at(bits, phrase[again], np.uint64(1) << number[again].astype(np.uint64))
    by_id = np.argsort(ids)
    by_id = by_id[bits[by_id] > 0]
    return ids[by_id], bits[by_id]


def _packed(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, in which every column holds its values of that part; they are copied only once."""
    order = np.argsort(parts, kind="stable")
    first = _first_of(parts[order])
    ends = np.append(first, len(order))

    def binary(values: np.ndarray) -> pa.Array:
        offsets = (ends * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])])

    return pa.RecordBatch.from_arrays([pa.array(parts[order[first]], pa.int32()), *map(binary, columns.values())], ["part", *columns])


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Widen the removed bytes to whole UTF-8 characters."""
    heads = np.flatnonzero(data & 0xC0 != 0x80)
    if not len(heads):
        return gone
    return np.repeat(np.maximum.reduceat(gone.view(np.uint8), heads) > 0, np.diff(heads, append=len(data)))


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of some runs, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _strings_of(phrases: Phrases, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each string of some phrases starts, and the phrase it is from."""
    counts = phrases.last[some] - phrases.first[some] + 1
    return _runs(phrases.first[some], counts), np.repeat(some, counts)


def remove_repeats(docs: DataFrame, characters: bool = False, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``kept`` bytes and the removed ``spans`` (start, length) of every document.

    The column ``rest`` holds all other columns as they were. With ``characters`` a character that loses
    a byte goes as a whole, so that what is kept is text again. ``crowd`` changes only how the work is dealt out.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")), F.lit(0).alias("_"))
    docs = text_rows(docs.withColumn("_rest", rest), "doc_id", "text", F.col("_rest").alias("rest"))
    arrays = MappedArrays(array_folder(docs.sparkSession, "phrases"))
    numbered = docs.drop("rest").where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    parts = text_parts(docs)
    inner_parts = parts * _DICTIONARY_PARTS

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for piece in slices(batch, "text"):
                raw = TextBytes(piece.column("text"))
                yield piece, raw, parse(raw)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            ids, own, keys = (np.concatenate(c) for c in zip(*held))
            held.clear()
            ends = _ends(ids, own)  # of each phrase the smallest and the largest document are enough
            ids, own, keys = ids[ends], own[ends], keys[ends]
            together, counts, apart = dealt(ids, own, keys, max(1, crowd // 100))
            rows = np.concatenate([together, apart])
            return _packed(np.concatenate([range_part(keys[together], parts), parts + range_part(ids[apart], parts)]),
                           ids=ids[rows], docs=own[rows], keys=keys[rows].astype(np.uint32),
                           counts=np.concatenate([counts, np.ones(len(apart), np.uint32)]))

        for piece, _, phrases in parsed(batches):
            held.append((phrases.ids, piece.column("doc_id").to_numpy()[phrases.owner], phrases.keys))
            if sum(len(h[0]) for h in held) >= _HELD_PHRASES:
                yield passed_on()
        if held:
            yield passed_on()

    def store_phrases(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        ids, own = unpacked(group, "ids", np.uint64), unpacked(group, "docs", np.int64)
        if part >= parts:
            ids, first = least_docs(ids, own)
        else:
            ids, first, keys, known = first_holders(ids, own, unpacked(group, "keys", np.uint32), unpacked(group, "counts", np.uint32), crowd)
            save_array(arrays.folder, f"trigger-hash-{part}", keys)
            save_array(arrays.folder, f"trigger-known-{part}", known)
        kind, part = ("spread", part - parts) if part >= parts else ("phrase", part)
        for name, values in (("hash", ids), ("doc", first), ("there", np.ones(len(ids), bool))):
            save_array(arrays.folder, f"{kind}-{name}-{part}", values)
        kinds = [kind] if kind == "spread" else ["phrase", "trigger"]
        return pa.table({"kind": kinds, "part": [part] * len(kinds)})

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Texts with their phrases. Of each phrase: its document, what is known of its trigger, the smallest
        document that has it (its own, if no other is known), and a bit for each string that repeats.
        """
        held: list[tuple[pa.RecordBatch, TextBytes, Phrases, np.ndarray]] = []

        def found() -> Iterator[tuple]:
            ids, keys, own = (np.concatenate(c) for c in zip(*((p.ids, p.keys, docs) for _, _, p, docs in held)))
            known, = arrays.look_up("trigger", parts, keys, keys.astype(np.uint32), {"known": np.uint8})
            first, bits = own.copy(), np.zeros(len(ids), np.uint64)
            for kind, some in (("phrase", np.flatnonzero(known)), ("spread", np.flatnonzero(known & _SPREAD))):
                there, doc = arrays.look_up(kind, parts, (keys if kind == "phrase" else ids)[some], ids[some], {"there": bool, "doc": np.int64})
                first[some] = np.where(there, np.minimum(doc, first[some]), first[some])
            some = np.flatnonzero((known & _DIFFERENT > 0) & (first == own))
            bits[some], = arrays.look_up("string", inner_parts, keys[some], ids[some], {"bits": np.uint64})
            cuts = np.cumsum([len(docs) for *_, docs in held])[:-1]
            yield from ((*h, *own_values) for h, *own_values in zip(held, *(np.split(v, cuts) for v in (known, first, bits))))
            held.clear()

        for piece, raw, phrases in parsed(batches):
            held.append((piece, raw, phrases, piece.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy()[phrases.owner]))
            if sum(len(h[3]) for h in held) >= _SOUGHT_PHRASES:
                yield from found()
        if held:
            yield from found()

    def gather_dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        held_strings: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            if held_strings:
                hashes, least = (np.concatenate(c) for c in zip(*held_strings))
                ends = _ends(hashes, least)
                strings = _packed(inner_parts + range_part(hashes[ends], inner_parts), ids=hashes[ends], docs=least[ends])
                empty = pa.array([b""] * strings.num_rows, pa.binary())
                yield strings.append_column("lengths", empty).append_column("data", empty)
            if held:
                own_parts, ids, docs, lengths, data = (np.concatenate(c) for c in zip(*held))
                order = np.argsort(own_parts, kind="stable")
                at = _runs((np.cumsum(lengths) - lengths)[order], lengths[order])
                texts = [t for _, t in by_part(np.repeat(own_parts[order], lengths[order]), data[at])]
                yield _packed(own_parts, ids=ids, docs=docs, lengths=lengths).append_column("data", pa.array(texts, pa.binary()))
            held.clear(), held_strings.clear()

        for _, raw, phrases, own, known, first, _ in looked_up(batches):
            wanted = np.flatnonzero((known & _DIFFERENT > 0) & (first == own))
            wanted = wanted[np.unique(phrases.ids[wanted], return_index=True)[1]]
            crowded = known[wanted] & _CROWDED > 0
            if crowded.any():
                starts, phrase = _strings_of(phrases, wanted[crowded])
                held_strings.append((string_hashes(raw, starts), own[phrase]))
            wanted = wanted[~crowded]
            lengths = phrases.last[wanted] - phrases.first[wanted] + STRING_BYTES
            held.append((range_part(phrases.keys[wanted], inner_parts), phrases.ids[wanted], own[wanted], lengths,
                         raw.data[_runs(phrases.first[wanted], lengths)]))
            if sum(len(h[4]) for h in held) + 16 * sum(len(h[0]) for h in held_strings) >= _HELD_BYTES:
                yield from passed_on()
        yield from passed_on()

    def store_dictionary(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        if part >= inner_parts:
            hashes, least = least_docs(unpacked(group, "ids", np.uint64), unpacked(group, "docs", np.int64))
            for name, values in (("hash", hashes), ("doc", least), ("there", np.ones(len(hashes), bool))):
                save_array(arrays.folder, f"single-{name}-{part - inner_parts}", values)
            return pa.table({"kind": ["single"], "part": [part - inner_parts]})
        columns = [unpacked(group, n, k) for n, k in (("ids", np.uint64), ("docs", np.int64), ("lengths", np.int64), ("data", np.uint8))]
        ids, bits = repeated_starts(*columns)
        first = _first_of(ids)
        save_array(arrays.folder, f"string-hash-{part}", ids[first])
        save_array(arrays.folder, f"string-bits-{part}", bits[first])
        return pa.table({"kind": ["string"], "part": [part]})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, raw, phrases, own, triggers, first, bits in looked_up(batches):
            known = np.asarray(piece.column("doc_id").is_valid())[phrases.owner]
            earlier = known & (first < own)
            partly = np.flatnonzero(known & ~earlier & (bits > 0))
            crowded = np.flatnonzero(known & ~earlier & (triggers & _CROWDED > 0))
            change = np.zeros(len(raw.data) + 1, np.int64)
            np.add.at(change, phrases.first[earlier], 1)
            np.add.at(change, phrases.last[earlier] + STRING_BYTES, -1)
            if len(crowded):
                starts, phrase = _strings_of(phrases, crowded)
                hashes = string_hashes(raw, starts)
                there, least = arrays.look_up("single", inner_parts, hashes, hashes, {"there": bool, "doc": np.int64})
                starts = starts[there & (least < own[phrase])]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + STRING_BYTES, -1)
            for k in range(STRING_BYTES - TRIGGER_BYTES + 1):
                starts = phrases.first[partly[bits[partly] >> np.uint64(k) & np.uint64(1) > 0]] + k
                np.add.at(change, starts, 1)
                np.add.at(change, starts + STRING_BYTES, -1)
            gone = np.cumsum(change[:-1]) > 0
            gone = whole_characters(raw.data, gone) if characters else gone
            kept, spans = [], []
            for start, end in zip(raw.offsets[:-1], raw.offsets[1:]):
                own_gone = gone[start:end]
                kept.append(raw.data[start:end][~own_gone].tobytes())
                edges = np.flatnonzero(np.diff(own_gone, prepend=False, append=False)) if own_gone.any() else np.zeros(0, np.int64)
                spans.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(raw.offsets), pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), piece.column("rest")],
                ["doc_id", "n_bytes", "kept", "spans", "rest"])

    packed = "part int, ids binary, docs binary"
    arrays.store(numbered.mapInArrow(gather, f"{packed}, keys binary, counts binary")
                 .groupBy("part").applyInArrow(store_phrases, STORED_PARTS))
    arrays.store(numbered.mapInArrow(gather_dictionary, f"{packed}, lengths binary, data binary")
                 .groupBy("part").applyInArrow(store_dictionary, STORED_PARTS))
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))
    return docs.mapInArrow(remove, T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                                                 T.StructField("kept", T.BinaryType()), T.StructField("spans", span), docs.schema["rest"]]))


def document_repeats(spark, base_dir: str) -> DataFrame:
    """What every document in ``documents`` keeps once the strings of documents before it are removed."""
    found = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
