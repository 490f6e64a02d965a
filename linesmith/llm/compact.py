"""Mapped indexes for very many hashes, in about half the room of sorted 64-bit arrays.

Hashes are sorted and cut into buckets by their first bits. Those bits follow from the bucket,
so only the next 32 are kept: a hash that isn't there is taken for one that is about once in
a hundred million times. Rows of values are kept once, with a small number for each hash.
"""

from __future__ import annotations

import numpy as np

from linesmith.llm.arrays import MappedArrays, save_array
from linesmith.llm.texts import mix


def _bucket_and_rest(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> np.uint64(64 - bits)).astype(np.int64),
            (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32))


def save_index(folder: str, kind: str, part: int, hashes: np.ndarray, *values: np.ndarray) -> None:
    """Store values under distinct hashes as one part of an index."""
    hashes = mix(hashes)  # the part took the first bits
    order = np.argsort(hashes)
    bits = max(1, len(hashes).bit_length() - 4)
    bucket, rest = _bucket_and_rest(hashes[order], bits)
    together = np.zeros(len(hashes), np.uint64)
    for column in values:
        together = mix(together + column.astype(np.uint64) + np.uint64(1))
    _, at, code = np.unique(together[order], return_index=True, return_inverse=True)
    save_array(folder, f"{kind}-start-{part}", np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.uint32))
    save_array(folder, f"{kind}-rest-{part}", rest)
    save_array(folder, f"{kind}-code-{part}", code.astype(np.min_scalar_type(len(at))))
    save_array(folder, f"{kind}-rows-{part}", np.stack([column[order][at] for column in values]).astype(np.int64))


def find(arrays: MappedArrays, kind: str, parts: np.ndarray, hashes: np.ndarray, fields: int) -> np.ndarray:
    """One row for each value with an entry for each hash, 0 for hashes that aren't in their part."""
    found, written = np.zeros((fields, len(hashes)), np.int64), arrays.written.get(kind, frozenset())
    parts = parts.astype(np.min_scalar_type(parts.max(initial=0)))  # small numbers sort much faster
    order = np.argsort(parts, kind="stable")
    hashes = mix(hashes)
    for own in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1) if len(order) else ():
        part = int(parts[own[0]])
        if part not in written:
            continue
        start, stored = arrays[f"{kind}-start-{part}"], arrays[f"{kind}-rest-{part}"]
        bucket, rest = _bucket_and_rest(hashes[own], (len(start) - 1).bit_length() - 1)
        at, end = start[bucket].astype(np.int64), start[bucket + 1].astype(np.int64)
        last = end.copy()
        for _ in range(int((end - at).max()).bit_length()):  # a binary search in all buckets at once
            middle = (at + end) >> 1
            less = (stored[np.minimum(middle, len(stored) - 1)] < rest) & (at < end)
            at, end = np.where(less, middle + 1, at), np.where(less, end, middle)
        there = (at < last) & (stored[np.minimum(at, len(stored) - 1)] == rest)
        found[:, own[there]] = arrays[f"{kind}-rows-{part}"][:, arrays[f"{kind}-code-{part}"][at[there]]]
    return found
