"""Byte-level BPE as a tree reduction, and decoding by the same tree.

Encoded strings form a monoid: two neighbours join into the encoding of their
concatenation. A piece is halved down to single bytes, and halves are joined on the
way up. Merges can cross the seam, so the tokens on both sides of it are encoded again,
in a window that grows until its outer tokens stand. That is proven when each pair of
neighbouring tokens is its own encoding: a row of tokens is the encoding of its bytes
exactly if all its neighbouring pairs are.

Defined results for odd rows: a null or empty text has no ids and decodes to no bytes;
rows with equal or null ids are encoded one by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F, types as T

from linesmith.llm.texts import slices, text_rows
from linesmith.llm.tokens import SPLIT, WordIds

#: Short parts and windows that a worker remembers, and the longest of them.
_REMEMBERED_PARTS = 300_000
_LONGEST_PART = 16
_LEAF_TOKENS = 4096


def _remember(known: dict, key: object, value: object) -> None:
    if len(known) >= _REMEMBERED_PARTS:
        known.clear()
    known[key] = value


class TreeEncoder(WordIds):
    """Encodes and decodes with the ranks of a token file (token in base 64, and rank, on each line).

    Rows of tokens are strings whose code points are the ranks: they are small, quick to
    cut and join, and their UTF-32 form is the ids.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._parts: dict[bytes, str] = {}
        self._windows: dict[str, str] = {}

    def merged(self, data: bytes) -> str:
        """Plain BPE: again and again merge the neighbours with the lowest rank."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            least = min((r for r in pairs if r is not None), default=None)
            if least is None:
                break
            joined, at = [], 0
            while at < len(parts):
                here = at < len(pairs) and pairs[at] == least
                joined.append(parts[at] + parts[at + 1] if here else parts[at])
                at += 1 + here
            parts = joined
        return "".join([chr(self.ranks[p]) for p in parts])

    def window(self, tokens: str) -> str:
        """Encode the bytes of a few tokens again."""
        found = self._windows.get(tokens)
        if found is None:
            found = self.merged(b"".join([self.tokens[ord(t)] for t in tokens]))
            if len(tokens) <= _LONGEST_PART:
                _remember(self._windows, tokens, found)
        return found

    def stands(self, pair: str) -> bool:
        """Whether two neighbouring tokens are the encoding of their bytes."""
        return self.window(pair) == pair

    def join(self, left: str, right: str) -> str:
        """The encoding of the bytes of two encoded neighbours."""
        before = after = 1
        while True:
            again = self.window(left[-before:] + right[:after])
            left_stands = before >= len(left) or self.stands(left[-before - 1] + again[0])
            right_stands = after >= len(right) or self.stands(again[-1] + right[after])
            if left_stands and right_stands:
                return left[:-before] + again + right[after:]
            before = before if left_stands else min(2 * before, len(left))
            after = after if right_stands else min(2 * after, len(right))

    def piece(self, data: bytes) -> str:
        """Encode one match of the split pattern by halves, cut at powers of two so that short parts recur."""
        found = self._parts.get(data)
        if found is None:
            if len(data) < 2:
                return chr(self.ranks[data]) if data else ""
            half = 1 << (len(data) - 1).bit_length() - 1
            found = self.join(self.piece(data[:half]), self.piece(data[half:]))
            if len(data) <= _LONGEST_PART:
                _remember(self._parts, data, found)
        return found

    def encode(self, text: str) -> bytes:
        return "".join([self.piece(p.encode()) for p in SPLIT.findall(text)]).encode("utf-32-le", "surrogatepass")

    def decode(self, ids: bytes) -> bytes:
        """Concatenate the bytes of the tokens up the tree."""
        if len(ids) <= 4 * _LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))
        half = len(ids) // 8 * 4
        return self.decode(ids[:half]) + self.decode(ids[half:])


@cache
def encoder(name: str) -> TreeEncoder:
    """The encoder of a token file that was added to the Spark context, once for each worker."""
    with open(SparkFiles.get(name), "rb") as lines:
        return TreeEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, the text's ``ids`` (little-endian unsigned 32-bit) and their ``decoded`` bytes."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    docs = text_rows(docs, "doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(name)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [own.text_ids(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.mapInArrow(encode, schema)


def document_tokens(spark, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of what they decode to.

    ``tokenizer_dir`` holds the rank file; the environment variable TOKENIZER_DIR names it by default.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
