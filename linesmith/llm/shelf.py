"""Binary values by 64-bit key, which tasks look up while they read a table.

The values lie in files in the shared folder, sorted by key, and are mapped into memory.
Looking up what a few documents need thus takes neither a shuffle of all texts nor a
broadcast that grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linesmith.llm.arrays import STORED_PARTS, MappedArrays, array_folder, save_array, unpacked

#: Keys in one file, about.
PART_KEYS = 1_000_000


class Shelf:
    """Reads what ``shelved`` stored."""

    def __init__(self, arrays: MappedArrays, parts: int):
        self.arrays, self.parts = arrays, parts

    def get(self, keys: np.ndarray) -> dict[int, bytes]:
        """The values of those keys that have one, by the key's position in ``keys``."""
        found = {}
        own_parts = np.mod(keys, self.parts)
        for part in self.arrays.written.get("shelf", frozenset()).intersection(np.unique(own_parts).tolist()):
            asked = np.flatnonzero(own_parts == part)
            stored, ends, values = (self.arrays[f"{name}-{part}"] for name in ("key", "end", "value"))
            at = np.minimum(np.searchsorted(stored, keys[asked]), len(stored) - 1)
            for position, place in zip(asked[stored[at] == keys[asked]].tolist(), at[stored[at] == keys[asked]].tolist()):
                found[position] = values[ends[place - 1] if place else 0:ends[place]].tobytes()
        return found


def shelved(rows: DataFrame, label: str) -> Shelf:
    """Store ``rows`` (``key`` long, ``value`` binary; of equal keys one counts), a table that is cheap to read twice."""
    parts = 1 + rows.count() // PART_KEYS
    arrays = MappedArrays(array_folder(rows.sparkSession, label))

    def store(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        keys, first = np.unique(group["key"].to_numpy(), return_index=True)
        values = group.select(["value"]).take(pa.array(first))
        lengths = np.fromiter((len(v) for v in values["value"].to_pylist()), np.int64, len(first))
        save_array(arrays.folder, f"key-{part}", keys)
        save_array(arrays.folder, f"end-{part}", np.cumsum(lengths))
        save_array(arrays.folder, f"value-{part}", unpacked(values, "value", np.uint8))
        return pa.table({"kind": ["shelf"], "part": [part]})

    arrays.store(rows.select(F.pmod("key", F.lit(parts)).alias("part"), "key", "value")
                 .groupBy("part").applyInArrow(store, STORED_PARTS))
    return Shelf(arrays, parts)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose integer ``doc_id`` isn't in ``ids``, which is read twice; no text is shuffled."""
    gone = shelved(ids.select(F.col("doc_id").cast("long").alias("key"), F.lit(b"").alias("value")).where("key is not null"), "dropped-ids")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("doc_id").cast(pa.int64())
            kept = np.ones(batch.num_rows, bool)
            known = np.flatnonzero(np.asarray(own.is_valid()))
            kept[known[list(gone.get(own.fill_null(0).to_numpy()[known]))]] = False
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)
