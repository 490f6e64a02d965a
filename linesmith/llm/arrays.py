"""Sorted arrays in the shared folder, mapped into memory by the tasks that look values up.

Looking up a hash in a mapped array needs neither a shuffle of the texts nor memory for the
whole array, so these take the place of joins whose one side is many small parts of every text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linesmith.llm.storage import gathered
from linesmith.llm.texts import mix, slices
from linesmith.session import fresh_output_dir

#: Text whose hashes go to one part of an index, and hashes that a task holds before it passes them on.
PART_BYTES = 24 << 20
_HELD_HASHES = 3_000_000


def array_folder(spark, label: str) -> str:
    """A new folder in the shared folder, as a path that every worker can open."""
    place = urlparse(fresh_output_dir(spark, label))
    if place.scheme not in ("", "file"):
        raise ValueError(f"arrays are mapped into memory: spark.checkpoint.dir must be a mounted folder, not {place.scheme}:")
    os.makedirs(place.path, exist_ok=True)
    return place.path


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array in one go: a repeated or overlapping attempt leaves the same whole file."""
    partial = os.path.join(folder, f".{name}-{os.getpid()}-{os.urandom(4).hex()}")
    with open(partial, "wb") as file:
        np.save(file, values)
    os.replace(partial, os.path.join(folder, f"{name}.npy"))


def order_within(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by group and, within each, by value; much faster than ``np.lexsort`` on 64-bit values."""
    order = np.argsort(values)
    return order[np.argsort(groups[order], kind="stable")]


class MappedArrays:
    """Arrays of one folder, each mapped when first asked for.

    ``written`` tells which parts of an index its jobs have stored. A part that isn't there has no
    entries; a file of a stored part that a machine can't see is an error.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.written: dict[str, frozenset[int]] = {}
        self._opened: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._opened:
            path = os.path.join(self.folder, f"{name}.npy")
            if not os.path.exists(path):
                raise FileNotFoundError(f"{path}: spark.checkpoint.dir must be mounted on every machine")
            self._opened[name] = np.load(path, mmap_mode="r")
        return self._opened[name]

    def store(self, parts: DataFrame) -> None:
        """Run a job whose tasks store arrays and return the ``kind`` and ``part`` of each index part."""
        for row in gathered(parts.groupBy("kind").agg(F.collect_list("part").alias("parts"))):
            self.written[row.kind] = self.written.get(row.kind, frozenset()) | frozenset(row.parts)

    def look_up(self, kind: str, parts: int, where: np.ndarray, hashes: np.ndarray, fields: dict[str, type]) -> list[np.ndarray]:
        """Values kept beside the sorted hashes, 0 for hashes that aren't there; ``where`` decides the part."""
        own_parts, written = range_part(where, parts), self.written.get(kind, frozenset())
        order = order_within(own_parts.astype(np.min_scalar_type(parts)), hashes)
        found = [np.zeros(len(hashes), dtype) for dtype in fields.values()]
        for own in np.split(order, np.flatnonzero(np.diff(own_parts[order])) + 1) if len(order) else ():
            part = int(own_parts[own[0]])
            stored = self[f"{kind}-hash-{part}"] if part in written else ()
            if not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, hashes[own]), len(stored) - 1)
            there = stored[at] == hashes[own]
            for values, name in zip(found, fields):
                values[own[there]] = self[f"{kind}-{name}-{part}"][at[there]]
        return found

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "written": self.written, "_opened": {}}


#: What tasks that store index parts return for ``MappedArrays.store``.
STORED_PARTS = "kind string, part long"


def range_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the hash range in which each hash lies."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def by_part(parts: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut columns that are in order of their part into the bytes for each part."""
    if len(parts):
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for part, *pieces in zip(parts[np.concatenate([[0], cuts])], *(np.split(c, cuts) for c in columns)):
            yield int(part), *(p.tobytes() for p in pieces)


def unpacked(group: pa.Table, name: str, kind: type) -> np.ndarray:
    """The arrays packed in a binary column, end to end."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in group.column(name))])


def text_parts(texts: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How many parts an index over these texts has."""
    return 1 + (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // part_bytes


class SharedHashes:
    """The hashes that two or more owners have."""

    def __init__(self, arrays: MappedArrays, parts: int):
        self.arrays, self.parts = arrays, parts

    def found(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash whether it is among them."""
        return self.arrays.look_up("shared", self.parts, hashes, hashes, {"there": bool})[0]


def _two_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct hash with two of its owners, which are equal only if it has no other."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    if not len(first):
        return hashes, owners, owners
    return hashes[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def shared_hashes(texts: DataFrame, hashes_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], label: str) -> SharedHashes:
    """Find the hashes that occur with two different owners anywhere in ``texts`` (a column is ``text``).

    ``hashes_of`` gives the hashes of a batch of rows and the owner of each (any 64-bit numbers).
    A task passes a hash on at most twice for each few million, however often it occurs.
    """
    folder, parts = array_folder(texts.sparkSession, label), text_parts(texts)
    arrays = MappedArrays(folder)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            hashes, least, most = _two_owners(*(np.concatenate(c) for c in zip(*held)))
            held.clear()
            more = np.flatnonzero(least != most)
            hashes, owners = np.concatenate([hashes, hashes[more]]), np.concatenate([least, most[more]])
            order = np.argsort(hashes)
            rows = list(by_part(range_part(hashes[order], parts), hashes[order], owners[order]))
            columns = list(zip(*rows)) or [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                                              ["part", "hashes", "owners"])

        for batch in batches:
            for piece in slices(batch, "text"):
                hashes, owners = hashes_of(piece)
                held.append((hashes, (mix(owners.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)))
                if sum(len(h) for h, _ in held) >= _HELD_HASHES:
                    yield passed_on()
        if held:
            yield passed_on()

    def store(group: pa.Table) -> pa.Table:
        hashes, least, most = _two_owners(unpacked(group, "hashes", np.uint64), unpacked(group, "owners", np.uint32))
        part, shared = group["part"][0].as_py(), hashes[least != most]
        save_array(folder, f"shared-hash-{part}", shared)
        save_array(folder, f"shared-there-{part}", np.ones(len(shared), bool))
        return pa.table({"kind": ["shared"], "part": [part]})

    arrays.store(texts.mapInArrow(gather, "part int, hashes binary, owners binary").groupBy("part").applyInArrow(store, STORED_PARTS))
    return SharedHashes(arrays, parts)
