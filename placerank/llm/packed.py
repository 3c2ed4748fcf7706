"""Sets of 64-bit keys as compact rows, so that Spark can group them by key range.

A shard of documents has millions of window hashes.  One row per hash would
take some 30 bytes in a shuffle; a sorted list of them takes about three bytes
a hash.  Rows are (part, shard, size, keys): ``part`` is the key's leading bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

FIELDS = "part int, shard int, size int, keys binary"


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte plane by byte plane, compressed."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def unpack(payload: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(payload, decompressed_size=8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys with each kept once or twice: enough to tell that a key repeats."""
    keys = np.sort(keys)
    return keys[np.concatenate([np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]])]


def split(keys: np.ndarray, shard: int, bits: int, part_bits: int) -> pa.Table:
    """Rows for sorted keys of ``bits`` bits, one for each part that has any."""
    edges = np.searchsorted(keys, np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(bits - part_bits))
    lists = [(p, k) for p, k in enumerate(np.split(keys, edges)) if len(k)]
    return pa.table({
        "part": pa.array([p for p, _ in lists], pa.int32()),
        "shard": pa.array([shard] * len(lists), pa.int32()),
        "size": pa.array([len(k) for _, k in lists], pa.int32()),
        "keys": pa.array([pack(k) for _, k in lists], pa.binary()),
    })


def lists_of(table: pa.Table) -> list[np.ndarray]:
    return [unpack(k, n) for k, n in zip(table["keys"].to_pylist(), table["size"].to_pylist())]


def joined(lists: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *lists])


def contains(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Truth per key: whether the sorted array holds it."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def repeated(keys: np.ndarray, least: float = 2) -> np.ndarray:
    """The distinct keys that occur ``least`` times or more."""
    found, counts = np.unique(keys, return_counts=True)
    return found[counts >= least]
