"""SimHash fingerprints of documents and the groups of near-duplicates that they link.

Two fingerprints that differ in at most ``distance`` bits share at least
``8 - distance`` of their eight bytes, position by position.  An inverted index
over byte positions therefore finds every pair; a key holds several positions
at once, because the list of one byte value would hold 1/256 of the corpus.
In each list shared bytes are tallied, pairs below the guaranteed minimum are
left out, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.components import connected_components
from placerank.session import saved

SEED = 42
BYTES = 8


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint every text and group the documents whose fingerprints link.

    ``docs`` needs doc_id (integer) and text; other columns are ignored.  Texts are
    lower-cased (A-Z only) and cut at ASCII white space.  A shingle is ``shingle``
    consecutive words joined by a space, repeats included; a shorter text is one
    shingle, and a text without words (or null) has fingerprint zero, which links
    like any other.  A bit of the fingerprint is 1 if more than half the shingles'
    XXH64 hashes have it.  Fingerprints link at ``distance`` or fewer differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links lead to, its own included.  Rows with
    equal doc_id are each fingerprinted.  A null doc_id is never the smallest, unless its
    group has no other; component_id is null then.
    """
    prints = fingerprints(docs, shingle)
    # One row per distinct fingerprint: thousands of copies weigh no more than one.
    prints = saved(prints)
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    links = fingerprint_links(nodes.select("bits"), distance)
    groups = connected_components(nodes.select(F.col("bits").alias("key"), F.col("smallest").alias("label")), links)
    return prints.join(groups.withColumnRenamed("key", "bits"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, bits long")


def fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in
                       zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())], np.uint64)
    return majority_bits(hashes)


#: Counters of 16 bits side by side in 64-bit words.
LANES = np.uint64(0x0001000100010001)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros((16, 4), np.int64)
    for at in range(0, len(hashes), 65_535):
        block = hashes[at : at + 65_535]
        sums = np.array([((block >> np.uint64(shift)) & LANES).sum(dtype=np.uint64) for shift in range(16)])
        counts += sums.view(np.uint16).reshape(16, 4)
    set_bits = np.argwhere(2 * counts > len(hashes))
    return sum(1 << int(16 * lane + shift) for shift, lane in set_bits)


def index_positions(matches: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``matches`` positions hold a whole group."""
    size = max(1, matches - 1)
    wanted, chosen = set(combinations(range(BYTES), matches)), []
    while wanted:
        best = max(combinations(range(BYTES), size), key=lambda g: sum(set(g) <= set(w) for w in wanted))
        chosen.append(best)
        wanted = {w for w in wanted if not set(best) <= set(w)}
    return chosen


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that join all fingerprints ``distance`` or fewer bits apart into the groups that all pairs would.

    Within an index list a search from fingerprint to fingerprint emits each new one
    once, so a list of n gives fewer than n links, however dense it is.
    """
    matches = BYTES - distance
    if matches < 1:
        raise ValueError(f"distance must be below {BYTES}")
    keys = []
    for number, group in enumerate(index_positions(matches)):
        mask = sum(0xFF << (8 * p) for p in group)
        keys.append(F.struct(F.lit(number).alias("list"), F.col("bits").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bytes")))
    postings = prints.select(F.explode(F.array(*keys)).alias("key"), "bits").select("key.list", "key.bytes", "bits")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = postings.repartition(partitions, "list", "bytes").sortWithinPartitions("list", "bytes")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bits in posting_lists(batches):
            a, b = spanning_links(bits, matches, distance)
            if len(a):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return ordered.mapInArrow(search, "a long, b long").distinct()


def posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each list of two or more, from batches sorted by list and bytes."""
    rest, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        number, key, bits = (batch.column(c).to_numpy() for c in ("list", "bytes", "bits"))
        edges = np.flatnonzero((np.diff(number) != 0) | (np.diff(key) != 0)) + 1
        bounds = [0, *edges.tolist(), len(bits)]
        if last != (number[0], key[0]):
            if sum(map(len, rest)) > 1:
                yield np.concatenate(rest).view(np.uint64)
            rest = []
        lengths = np.diff(bounds)
        if len(lengths) > 1:
            head = np.concatenate([*rest, bits[: bounds[1]]])
            if len(head) > 1:
                yield head.view(np.uint64)
            for i in np.flatnonzero(lengths[1:-1] > 1) + 1:
                yield bits[bounds[i] : bounds[i + 1]].view(np.uint64)
            rest = []
        rest.append(bits[bounds[-2] :])
        last = (number[-1], key[-1])
    if sum(map(len, rest)) > 1:
        yield np.concatenate(rest).view(np.uint64)


#: The lower seven bits of each byte, and the highest.
LOW, HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)


def equal_bytes(differing: np.ndarray) -> np.ndarray:
    """How many of the eight bytes of each number are zero."""
    return np.bitwise_count(~(((differing & LOW) + LOW) | differing) & HIGH)


def spanning_links(bits: np.ndarray, matches: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the groups of one list: each fingerprint but the first of its group is reached once."""
    left, froms, tos = bits, [], []
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue and len(left):
            ahead = queue.pop()
            differing = ahead[0] ^ left
            # Fingerprints that link have at least ``matches`` equal bytes; only such pairs are compared bit by bit.
            tallied = np.flatnonzero(equal_bytes(differing) >= matches)
            near = tallied[np.bitwise_count(differing[tallied]) <= distance]
            if len(near):
                found = left[near]
                froms.append(np.full(len(found), ahead[0]))
                tos.append(found)
                left = np.delete(left, near)
                queue.append(found)
            if len(ahead) > 1:
                queue.append(ahead[1:])
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *froms]), np.concatenate([empty, *tos])
