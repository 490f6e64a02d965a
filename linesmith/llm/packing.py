"""Packing documents into token sequences of one length by Karmarkar-Karp differencing.

A document's tokens are its text's ids and one end mark. Each whole multiple of the
sequence length fills sequences of its own. What remains is packed in blocks: partial
partitions into the same number of windows are merged, always the two whose windows
differ most, the fullest windows of one with the emptiest of the other, until one
partition with nearly equal windows is left. The number of windows rises as soon as
the tokens exceed their capacity. What still lies over the capacity of a window is cut
off and moved to windows with room, so that a block wastes less than one sequence.

Defined results for odd rows: a null or empty text is a lone end mark; rows with equal
or null ids are packed one by one; an empty table gives no sequences.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from linesmith.llm.texts import slices, text_rows
from linesmith.llm.tokens import SPLIT_PATTERN

SEQUENCE_TOKENS = 2048
END_MARK = 1
#: Windows in a block, and bits of a sequence id that number the sequences of one task.
BLOCK_WINDOWS = 384
#: Remainders shorter than this part of a window are joined before differencing, whose memory grows with the items.
_TINY_PART = 16
_TASK_BITS = 33


def byte_level_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte-level tokens as bytes; their files write each byte as a visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items()}


class TokenizerIds:
    """Ids by a tokenizer file of the ``tokenizers`` library, without special tokens.

    Files of plain byte-level BPE, whose ids rise in the order of the merges, are run by
    ``tiktoken``: it gives the same ids in a third of the time.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        special = {t["content"] for t in spec["added_tokens"]}
        ids = {t: i for t, i in model["vocab"].items() if t not in special} if model["type"] == "BPE" else {}
        merged = [ids.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model.get("merges", ())]
        plain = (spec["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not model.get("ignore_merges") and not model.get("dropout")
                 and len(ids) == 256 + len(merged) and merged == sorted(set(merged)))
        if plain:
            from tiktoken import Encoding

            own = Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=byte_level_ranks(ids), special_tokens={})
            # the other methods of Encoding look for special tokens at every character
            self.text_ids = lambda text: array("I", own.encode_ordinary(text)).tobytes()
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            other = Tokenizer.from_file(path)
            other.encode_special_tokens = True
            self.text_ids = lambda text: np.asarray(other.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@cache
def tokenizer(name: str) -> TokenizerIds:
    """The tokenizer of a file that was added to the Spark context, once for each worker."""
    return TokenizerIds(SparkFiles.get(name))


def even_windows(sizes: np.ndarray, count: int) -> list[list[int]]:
    """Deal items into ``count`` windows of nearly equal sums by multiway differencing."""
    items, children, heap = len(sizes), [], []
    for item, size in enumerate(sizes):
        sums, nodes = np.zeros(count, np.int64), np.full(count, -1)
        sums[0], nodes[0] = size, item
        heap.append((-int(size), item, sums, nodes))
    heapq.heapify(heap)
    order = items
    while len(heap) > 1:
        _, _, full, inner = heapq.heappop(heap)
        _, _, other, outer = heapq.heappop(heap)
        sums, outer = full + other[::-1], outer[::-1]
        both = np.flatnonzero((inner >= 0) & (outer >= 0))
        nodes = np.maximum(inner, outer)
        nodes[both] = items + len(children) + np.arange(len(both))
        children.extend(zip(inner[both].tolist(), outer[both].tolist()))
        fullest = np.argsort(-sums, kind="stable")
        sums = sums[fullest]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, nodes[fullest]))
        order += 1

    def members(node: int) -> list[int]:
        found, open_nodes = [], [node] if node >= 0 else []
        while open_nodes:
            node = open_nodes.pop()
            if node < items:
                found.append(node)
            else:
                open_nodes.extend(children[node - items])
        return sorted(found)

    return [members(int(node)) for node in heap[0][3]] if heap else []


def fill_windows(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (item, start, length), none over ``capacity``; items may be cut.

    Tiny items stand end to end as one, so the work is bounded by the sum of the sizes, not by their number.
    """
    least = max(1, capacity // _TINY_PART)
    tiny = sizes < least
    group = np.where(tiny, (np.cumsum(np.where(tiny, sizes, 0)) - 1) // least, len(sizes) + np.arange(len(sizes)))
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(sizes[order])
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    begins = (ends - sizes[order])[first]

    def members(joined: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        at, stop = int(begins[joined]) + start, int(begins[joined]) + start + length
        place = int(np.searchsorted(ends, at, side="right"))
        while at < stop:
            item, end = int(order[place]), int(ends[place])
            yield item, at - end + int(sizes[item]), min(end, stop) - at
            at, place = end, place + 1

    joined_sizes = np.diff(begins, append=ends[-1:])
    return [[m for piece in window for m in members(*piece)] for window in _filled(joined_sizes, capacity)]


def _filled(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Deal items into even windows and move what lies over a window's capacity to windows with room."""
    windows, moved = [], []
    for own in even_windows(sizes, -(-int(sizes.sum()) // capacity)) if len(sizes) else ():
        pieces, room = [], capacity
        for item in own:
            length = min(int(sizes[item]), room)
            if length:
                pieces.append((item, 0, length))
            if length < sizes[item]:
                moved.append((item, length, int(sizes[item]) - length))
            room -= length
        windows.append(pieces)
    rooms = [(capacity - sum(p[2] for p in pieces), pieces) for pieces in windows]
    rooms = sorted((r for r in rooms if r[0]), key=lambda r: -r[0])
    for item, start, length in moved:
        while length:
            room, pieces = rooms.pop(0)
            taken = min(room, length)
            pieces.append((item, start, taken))
            start, length = start + taken, length - taken
            if taken < room:
                rooms.insert(0, (room - taken, pieces))
    return windows


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit. Every task packs its own rows, so nothing is shuffled.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    docs = text_rows(docs, "doc_id", "text")
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in longs), T.StructField("ids", T.BinaryType())])
    arrow_id = pa.array([], pa.int64()).type if docs.schema["doc_id"].dataType == T.LongType() else None
    end = array("I", [END_MARK]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sequence = tokenizer(name), TaskContext.get().partitionId() << _TASK_BITS
        rests: list[tuple[object, bytes, int]] = []
        held = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces) if pieces else [[]] * 7
            kinds = [arrow_id, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        def packed() -> list[tuple]:
            nonlocal sequence
            pieces = []
            for window in fill_windows(np.asarray([len(ids) // 4 for _, ids, _ in rests], np.int64), capacity):
                offset = 0
                for item, start, length in window:
                    doc, ids, total = rests[item]
                    before = total - len(ids) // 4
                    pieces.append((doc, before + start, length, total, sequence, offset, ids[4 * start:4 * (start + length)]))
                    offset += length
                sequence += 1
            rests.clear()
            return pieces

        for batch in batches:
            for part in slices(batch, "text"):
                texts, pieces = [t or "" for t in part.column("text").to_pylist()], []
                for doc, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = own.text_ids(text) + end
                    total = len(ids) // 4
                    for at in range(0, total - total % capacity, capacity):
                        pieces.append((doc, at, capacity, total, sequence, 0, ids[4 * at:4 * (at + capacity)]))
                        sequence += 1
                    if total % capacity:
                        rests.append((doc, ids[-4 * (total % capacity):], total))
                        held += total % capacity
                    if held >= BLOCK_WINDOWS * capacity:
                        pieces += packed()
                        held = 0
                yield rows(pieces)
        yield rows(packed())

    return docs.mapInArrow(pack, schema)


def packed_documents(spark, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer; the environment variable TOKENIZER_DIR names it by default.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
