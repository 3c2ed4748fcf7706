"""Remove word passages that occur anywhere else in the corpus.

Fixed-block anchors: a passage of ``width`` words always holds a whole block of
``(width + 1) // 2`` words on the block grid of any document that repeats it.
So only non-overlapping blocks are indexed, and every rolling window of that
length probes the index.  Hits are then extended to maximal exact repeats: the
full-width windows around hits are compared by 64-bit hash over the whole
corpus, and windows that follow one another fuse into one removed run.

Window hashes meet as packed key lists, at most two of a kind from a shard, so
a passage shared by a third of the corpus costs each shard two entries.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placerank.llm import packed
from placerank.llm.rolling import WHITE_SPACE, covered, find_words, pieces, text_bytes, whole_windows, window_hashes, word_hashes
from placerank.llm.shards import part_bits, shard_documents

#: Bits of an anchor's hash.  A chance match only adds a window to the full comparison.
ANCHOR_BITS = 44


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Cut every word that lies in a run of ``width`` words whose sequence also starts elsewhere.

    ``docs`` needs doc_id (integer) and text; other columns are ignored.  Words are
    separated by ASCII white space and compared exactly; repeats within one document
    count.  All repeats are judged on the given texts, so no copy of a passage stays.

    Returns one row per input row: doc_id, n_words, n_removed, and text, the words
    left joined by single spaces.  A null text has no words and gives an empty text.
    """
    texts, size = shard_documents(docs)
    words = size / 5
    block = (width + 1) // 2
    anchor_parts, window_parts = part_bits(words), part_bits(words)

    def hashed(piece: pa.RecordBatch):
        data, bounds = text_bytes(piece.column("text"))
        starts, ends, first = find_words(data, bounds, WHITE_SPACE)
        return word_hashes(data, starts, ends), first

    def anchors(values: np.ndarray, first: np.ndarray):
        at, within = whole_windows(first, block)
        return at, within, window_hashes(values, block)[at] >> np.uint64(64 - ANCHOR_BITS)

    def list_anchors(shard: pa.Table) -> pa.Table:
        probes, blocks = [], []
        for piece in pieces(shard):
            _, within, keys = anchors(*hashed(piece))
            probes.append(keys)
            blocks.append(keys[within % block == 0])
        number = shard["shard"][0].as_py()
        rows = [packed.split(packed.at_most_twice(packed.joined(k)), number, ANCHOR_BITS, anchor_parts) for k in (probes, blocks)]
        return pa.concat_tables(t.append_column("indexed", pa.array([i == 1] * t.num_rows, pa.bool_())) for i, t in enumerate(rows))

    def probe_blocks(part: pa.Table) -> pa.Table:
        indexed = np.array(part["indexed"].to_pylist())
        index = np.unique(packed.joined(packed.lists_of(part.filter(pa.array(indexed)))))
        probes = part.filter(pa.array(~indexed))
        return shared_with(probes, lambda keys: (r := packed.repeated(keys))[packed.contains(index, r)])

    def list_windows(shard: pa.Table, hits: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return packed.split(np.zeros(0, np.uint64), 0, 64, window_parts)
        known, found = np.sort(packed.joined(packed.lists_of(hits))), []
        for piece in pieces(shard) if len(known) else ():
            values, first = hashed(piece)
            at, _, keys = anchors(values, first)
            hit = np.zeros(len(values) + 1, np.int64)
            hit[at + 1] = packed.contains(known, keys)
            before = np.cumsum(hit)
            at, _ = whole_windows(first, width)
            found.append(window_hashes(values, width)[at[before[at + width - block + 1] > before[at]]])
        return packed.split(packed.at_most_twice(packed.joined(found)), shard["shard"][0].as_py(), 64, window_parts)

    def cut(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        known, done = np.sort(packed.joined(packed.lists_of(repeats))), []
        for piece in pieces(shard):
            values, first = hashed(piece)
            at, _ = whole_windows(first, width)
            gone = covered(at[packed.contains(known, window_hashes(values, width)[at])], width, len(values))
            kept = []
            for text, a, b in zip(piece.column("text").cast(pa.large_binary()).to_pylist(), first[:-1], first[1:]):
                own = (text or b"").split()
                kept.append(b" ".join(compress(own, ~gone[a:b]) if gone[a:b].any() else own))
            removed = np.concatenate([[0], np.cumsum(gone)])[first]
            done.append(pa.table({"doc_id": piece.column("doc_id"), "n_words": np.diff(first), "n_removed": np.diff(removed),
                                  "text": pa.array(kept, pa.binary()).cast(pa.string())}))
        return pa.concat_tables(done) if done else NOTHING

    grouped = texts.groupBy("shard")
    listed = grouped.applyInArrow(list_anchors, packed.FIELDS + ", indexed boolean")
    hits = listed.groupBy("part").applyInArrow(probe_blocks, packed.FIELDS)
    windows = grouped.cogroup(hits.groupBy("shard")).applyInArrow(list_windows, packed.FIELDS)
    repeats = windows.groupBy("part").applyInArrow(lambda part: shared_with(part, packed.repeated), packed.FIELDS)
    return grouped.cogroup(repeats.groupBy("shard")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


NOTHING = pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                    "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})


def shared_with(part: pa.Table, chosen) -> pa.Table:
    """For each shard's list in a part, those of its keys that ``chosen`` picks from all shards' keys."""
    lists = packed.lists_of(part)
    wanted = chosen(packed.joined(lists))
    rows = []
    for number, shard, keys in zip(part["part"].to_pylist(), part["shard"].to_pylist(), lists):
        keys = np.unique(keys[packed.contains(wanted, keys)])
        if len(keys):
            rows.append((number, shard, len(keys), packed.pack(keys)))
    parts, shards, sizes, payloads = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"part": pa.array(parts, pa.int32()), "shard": pa.array(shards, pa.int32()),
                     "size": pa.array(sizes, pa.int32()), "keys": pa.array(payloads, pa.binary())})
