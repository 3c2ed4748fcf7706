"""Remove byte strings that an earlier document already holds, with suffix sorting.

1. Every ``width``-byte string picks an anchor, the short string of smallest hash
   inside it, so equal strings pick equal anchors.  Anchors found in one document
   only are dropped.
2. The bytes around each remaining anchor, enough for every string that could
   have picked it, become a short document of a collection.  Equal anchors meet
   in one collection.
3. Each collection is suffix-sorted column by column: every round puts the next
   symbol (from the right) of all its documents in front of their suffixes.  The
   new order, the collection's Burrows-Wheeler transform, follows from one stable
   pass over the last round's file.  The same pass splits the groups of suffixes
   with a common prefix, so after the last round a group holds the places of one
   ``width``-byte string, and its smallest doc_id keeps it.

Of equal surroundings in a shard only those in its smallest doc_id are sent, so
thousands of copies cost each shard one entry.

An anchor that most shards hold several times can have millions of different
surroundings.  Its strings are told apart by their own hash instead, so they
spread over all tasks, and each shard sends a string for its smallest doc_id only.
"""

from __future__ import annotations

import math
import os
from tempfile import TemporaryDirectory

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placerank.llm import packed
from placerank.llm.rolling import BYTE_VALUES, U64, covered, mix, pieces, runs, text_bytes, whole_windows, window_hashes
from placerank.llm.shards import SHARD_BYTES, part_bits, shard_documents
from placerank.llm.substrings import shared_with

ANCHOR = 24
ANCHOR_BITS = 44
#: Rows that a round reads and writes at once.
BLOCK_ROWS = 1 << 20
#: Least finds, two a shard at most, that make an anchor common.
COMMON = 200
NO_ID = np.iinfo(np.int64).min
SENT = "part int, shard int, settled boolean, payload binary"


def remove_known_bytes(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id (integer) and text; other columns are ignored.  Texts count
    as UTF-8 bytes, null as none.  All strings are judged on the given texts.  Rows
    with equal doc_id count as one document and should hold one text; a null doc_id
    comes before all others.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and data, the bytes left (a cut may fall inside a character).
    """
    if width < ANCHOR:
        raise ValueError(f"width must be at least {ANCHOR}")
    texts, size = shard_documents(docs)
    lead = width - ANCHOR
    anchor_parts, part_count = part_bits(size / 14), max(1, size >> 21)
    common = max(COMMON, 1.5 * math.ceil(size / SHARD_BYTES))

    def list_anchors(shard: pa.Table) -> pa.Table:
        found = []
        for piece in pieces(shard):
            data, bounds = text_bytes(piece.column("text"))
            keys, at = anchors(data, bounds, width)
            rows = np.searchsorted(bounds, at, side="right")
            order = np.lexsort((rows, keys))
            keys, rows = keys[order] >> U64(64 - ANCHOR_BITS), rows[order]
            found.append(keys[np.concatenate([[True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])])] if len(keys) else keys)
        return packed.split(packed.at_most_twice(packed.joined(found)), shard["shard"][0].as_py(), ANCHOR_BITS, anchor_parts)

    def share_anchors(part: pa.Table) -> pa.Table:
        """Repeated anchors for each shard, and common ones once more with a negative part."""
        often = shared_with(part, lambda keys: packed.repeated(keys, common))
        return pa.concat_tables([shared_with(part, packed.repeated), often.set_column(0, "part", pa.array(-1 - often["part"].to_numpy(), pa.int32()))])

    def send_surroundings(shard: pa.Table, shared: pa.Table) -> pa.Table:
        often = shared["part"].to_numpy() < 0
        known, crowded = (np.sort(packed.joined(packed.lists_of(shared.filter(pa.array(own))))) for own in (~often, often))
        found = []
        for piece in pieces(shard) if len(known) else ():
            data, bounds = text_bytes(piece.column("text"))
            keys, at = anchors(data, bounds, width)
            chosen = packed.contains(known, keys >> U64(64 - ANCHOR_BITS))
            keys, at = keys[chosen], at[chosen]
            rows = np.searchsorted(bounds, at, side="right") - 1
            left, right = np.minimum(at - bounds[rows], lead), np.minimum(bounds[rows + 1] - at, width)
            around = np.arange(-lead, width)
            text = data[np.clip(at[:, None] + around, 0, len(data) - 1)]
            text[(around < -left[:, None]) | (around >= right[:, None])] = 0
            found.append((keys, ids_of(piece)[rows], at - bounds[rows], left, right, text))
        if not found:
            return sent([])
        keys, ids, at, left, right, text = map(np.concatenate, zip(*found))
        same = row_hashes(text, left, right)
        first = ids == smallest_ids(same, ids)
        number, parts, out = shard["shard"][0].as_py(), (keys % U64(part_count)).astype(np.int64), []
        spans = [(ids[~first], (at - left)[~first], (at + right)[~first])]
        apart = first & packed.contains(crowded, keys >> U64(64 - ANCHOR_BITS))
        if apart.any():
            strings, owners, start = strings_around(text[apart], ids[apart], at[apart], left[apart], right[apart], lead, width)
            kept = owners == smallest_ids(strings, owners)
            spans.append((owners[~kept], start[~kept], start[~kept] + width))
            strings, owners, start = strings[kept], owners[kept], start[kept]
            places = (strings % U64(part_count)).astype(np.int64)
            order = np.lexsort((strings, places))
            for own in np.split(order, np.flatnonzero(np.diff(places[order])) + 1):
                out.append((int(places[own[0]]), number, False, frame(string=strings[own], id=owners[own], start=start[own])))
            first &= ~apart
        order = np.flatnonzero(first)[np.lexsort((same[first], parts[first]))]
        for own in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
            if len(own):
                out.append((int(parts[own[0]]), number, False, frame(
                    id=ids[own], at=at[own], left=left[own].astype(np.int16), right=right[own].astype(np.int16),
                    text=pa.FixedSizeBinaryArray.from_buffers(pa.binary(lead + width), len(own), [None, pa.py_buffer(np.ascontiguousarray(text[own]))]))))
        spans = merged(*map(np.concatenate, zip(*spans)))
        if len(spans[0]):
            out.append((number % part_count, number, True, frame(id=spans[0], start=spans[1], end=spans[2])))
        return sent(out)

    def sort_collection(part: pa.Table) -> pa.Table:
        out, tables, strings = [], [], []
        for number, shard, settled, payload in zip(*(part[c].to_pylist() for c in ("part", "shard", "settled", "payload"))):
            if settled:
                out.append((number, shard, True, payload))
            else:
                own = unframe(payload)
                (strings if "string" in own.column_names else tables).append((shard, own))
        if strings:
            shards = np.concatenate([np.full(t.num_rows, s) for s, t in strings])
            keys, ids, start = (np.concatenate([t[c].to_numpy() for _, t in strings]) for c in ("string", "id", "start"))
            later = ids > smallest_ids(keys, ids)
            for shard in np.unique(shards[later]):
                own = later & (shards == shard)
                spans = merged(ids[own], start[own], start[own] + width)
                out.append((0, int(shard), True, frame(id=spans[0], start=spans[1], end=spans[2])))
        if not tables:
            return sent(out)
        shards = np.concatenate([np.full(t.num_rows, s) for s, t in tables])
        whole = pa.concat_tables(t for _, t in tables).combine_chunks()
        ids, at, left, right = (whole[c].to_numpy() for c in ("id", "at", "left", "right"))
        text = np.frombuffer(whole["text"].chunk(0).buffers()[1], np.uint8)[: len(ids) * (lead + width)].reshape(len(ids), -1)
        start, end = known_spans(text, ids, left.astype(np.int64), right.astype(np.int64), lead, width)
        rows, start, end = start[0], start[1], end
        for shard in np.unique(shards[rows]):
            own = shards[rows] == shard
            spans = merged(ids[rows[own]], at[rows[own]] + start[own], at[rows[own]] + end[own])
            out.append((0, int(shard), True, frame(id=spans[0], start=spans[1], end=spans[2])))
        return sent(out)

    def cut(shard: pa.Table, spans: pa.Table) -> pa.Table:
        tables = [unframe(p) for p in spans["payload"].to_pylist()]
        ids, start, end = (np.concatenate([np.zeros(0, np.int64), *(t[c].to_numpy() for t in tables)]) for c in ("id", "start", "end"))
        order = np.argsort(ids, kind="stable")
        ids, start, end = ids[order], start[order], end[order]
        done = []
        for piece in pieces(shard):
            data, bounds = text_bytes(piece.column("text"))
            own = ids_of(piece)
            low, high = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
            rows = np.repeat(np.arange(len(own)), high - low)
            which = np.arange(len(rows)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
            room = bounds[rows + 1]
            change = np.bincount(np.minimum(bounds[rows] + start[which], room), minlength=len(data) + 1) \
                - np.bincount(np.minimum(bounds[rows] + end[which], room), minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
            kept = data[~gone].tobytes()
            offsets = (bounds - removed).astype(np.int64)
            done.append(pa.table({
                "doc_id": piece.column("doc_id"), "n_bytes": np.diff(bounds), "n_removed": np.diff(removed),
                "n_spans": np.bincount(runs(gone, bounds)[0], minlength=len(own)).astype(np.int64),
                "data": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(offsets), pa.py_buffer(kept)]).cast(pa.binary())}))
        return pa.concat_tables(done) if done else pa.table({
            **{c: pa.array([], pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")}, "data": pa.array([], pa.binary())})

    grouped = texts.groupBy("shard")
    shared = grouped.applyInArrow(list_anchors, packed.FIELDS).groupBy("part").applyInArrow(share_anchors, packed.FIELDS)
    around = grouped.cogroup(shared.groupBy("shard")).applyInArrow(send_surroundings, SENT)
    spans = around.groupBy("part").applyInArrow(sort_collection, SENT)
    return grouped.cogroup(spans.groupBy("shard")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, data binary")


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    rest = width - size
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the strings of smallest hash in the ``width``-byte strings inside rows."""
    if len(data) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = window_hashes(BYTE_VALUES[data], ANCHOR)
    ranks = (keys >> U64(32)).astype(np.uint32) | np.uint32(1)
    reach = width - ANCHOR + 1
    least = np.zeros(len(data) - width + 2 * reach - 1, np.uint32)
    at, _ = whole_windows(bounds, width)
    least[at + reach - 1] = sliding(ranks, reach, np.minimum)[at]
    chosen = np.flatnonzero(sliding(least, reach, np.maximum) == ranks)
    return keys[chosen], chosen


def smallest_ids(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id among rows of equal key."""
    order = np.lexsort((ids, keys))
    heads = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(order) else np.zeros(0, bool)
    smallest = np.empty_like(ids)
    smallest[order] = ids[order][heads][np.cumsum(heads) - 1]
    return smallest


def strings_around(text, ids, at, left, right, lead, width):
    """Hash, document and start of every ``width``-byte string that holds the anchor of its row."""
    starts = np.arange(lead + 1)
    row, start = np.nonzero((starts >= lead - left[:, None]) & (starts + width <= lead + right[:, None]))
    hashes = window_hashes(BYTE_VALUES[text.ravel()], width)
    return hashes[row * text.shape[1] + start], ids[row], at[row] + start - lead


def known_spans(text, ids, left, right, lead, width):
    """Bytes, counted from the anchor, that a smaller id holds: (row, start) and end of each run.

    Row i of ``text`` holds the bytes around an anchor of document ``ids[i]``, of
    which ``left`` before and ``right`` from the anchor on are real.
    """
    same, anchor = row_hashes(text, left, right), row_hashes(text[:, lead : lead + ANCHOR], 0, 0)
    _, first, kind = np.unique(same, return_index=True, return_inverse=True)
    owner = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(owner, kind, ids)
    later = np.flatnonzero(ids > owner[kind])
    _, which, counts = np.unique(anchor[first], return_inverse=True, return_counts=True)
    compared = np.flatnonzero(counts[which] > 1)
    chosen = first[compared]
    groups = prefix_groups(text[chosen], width)
    starts = np.arange(lead + 1)
    real = (starts >= lead - left[chosen][:, None]) & (starts + width <= lead + right[chosen][:, None])
    keeper = np.full(int(groups.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    owners = np.broadcast_to(owner[compared][:, None], groups.shape)
    np.minimum.at(keeper, groups[real], owners[real])
    known = real & (keeper[groups] < owners) if groups.size else real
    row, start, end = runs(known.ravel(), np.arange(len(chosen) + 1) * (lead + 1))
    # Every place where the owner of such bytes holds them gets the same runs.
    places = np.flatnonzero(ids == owner[kind])
    places = places[np.argsort(kind[places], kind="stable")]
    low, high = (np.searchsorted(kind[places], compared[row], side=s) for s in ("left", "right"))
    copies = high - low
    which = np.arange(copies.sum()) + np.repeat(low - (np.cumsum(copies) - copies), copies)
    rows = np.concatenate([later, places[which]])
    begin = np.concatenate([-left[later], np.repeat(start - lead, copies)])
    finish = np.concatenate([right[later], np.repeat(end - 1 + width - lead, copies)])
    return (rows, begin), finish


def prefix_groups(documents: np.ndarray, width: int) -> np.ndarray:
    """Number of the ``width``-byte string at each start, for documents of equal length (a matrix of bytes).

    Column-wise suffix sorting: round by round, all suffixes grow by the symbol before
    them.  A round reads the last round's suffixes in order and deals them out by that
    symbol, which keeps them sorted; the lists are files read and written front to back.
    Suffixes that will stay shorter than ``width`` are not begun.
    """
    count, length = documents.shape
    begun = length - width + 1
    groups = np.zeros(count * length, np.int32)
    if not count:
        return groups.reshape(0, length)[:, :begun]
    symbols = np.ascontiguousarray(documents).ravel()
    with TemporaryDirectory() as folder:
        # A suffix is the position of its first symbol in ``symbols``; its group is that of its prefix so far.
        files = [np.memmap(os.path.join(folder, name), np.int32, "w+", shape=count * begun) for name in ("places", "groups", "next places", "next groups")]
        places, groups_of, next_places, next_groups = (np.asarray(f) for f in files)
        size = 0
        for done in range(length):
            if done < begun:
                next_places[:count] = np.arange(1, count + 1) * length
                next_places[count : count + size] = places[:size]
                size, places, next_places = size + count, next_places, places
            grow(symbols, places[:size], groups_of[:size], next_places[:size], next_groups[:size], split=done >= length - width)
            places, groups_of, next_places, next_groups = next_places, next_groups, places, groups_of
        groups[places] = groups_of
    return groups.reshape(count, length)[:, :begun]


def grow(symbols, places, groups, next_places, next_groups, split: bool) -> None:
    """Put its preceding symbol in front of every suffix; ``split`` parts groups whose new prefixes differ."""
    blocks = [slice(at, at + BLOCK_ROWS) for at in range(0, len(places), BLOCK_ROWS)]
    counts = np.array([np.bincount(symbols[places[b] - 1], minlength=256) for b in blocks])
    room = np.cumsum(counts.sum(0)) - counts.sum(0)
    for block, own in zip(blocks, counts):
        before = places[block] - 1
        order = np.argsort(symbols[before], kind="stable")
        before, dealt = before[order], groups[block][order]
        ends = np.cumsum(own)
        for symbol in np.flatnonzero(own):
            source = slice(ends[symbol] - own[symbol], ends[symbol])
            target = slice(room[symbol], room[symbol] + own[symbol])
            next_places[target], next_groups[target] = before[source], dealt[source]
        room = room + own
    last, group = np.int64(-1), -1
    for block in blocks if split else ():
        prefix = next_groups[block].astype(np.int64) << 8 | symbols[next_places[block]]
        next_groups[block] = group + np.cumsum(np.diff(prefix, prepend=last) != 0)
        last, group = prefix[-1], int(next_groups[block][-1])


def row_hashes(text: np.ndarray, left, right) -> np.ndarray:
    """64-bit hash of each row of a byte matrix together with two small numbers."""
    places = mix(np.arange(1, text.shape[1] + 1, dtype=np.uint64)) | U64(1)
    sums = np.zeros(len(text), np.uint64)
    for column, place in zip(text.T, places):
        sums += BYTE_VALUES[column] * place
    return mix(sums + np.asarray(left, np.int64).astype(np.uint64) * U64(1 << 20) + np.asarray(right, np.int64).astype(np.uint64))


def merged(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each id with overlapping and touching ones joined."""
    if not len(ids):
        return ids, start, end
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], end[order]
    level = np.cumsum(np.diff(ids, prepend=ids[0]) != 0) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + level)
    heads = np.concatenate([[True], (start + level)[1:] > reach[:-1]]) | (np.diff(level, prepend=-1) != 0)
    at = np.flatnonzero(heads)
    return ids[at], start[at], (reach - level)[np.concatenate([at[1:], [len(ids)]]) - 1]


def ids_of(piece: pa.RecordBatch) -> np.ndarray:
    return piece.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def frame(**columns) -> bytes:
    """Arrays of one length as compressed bytes."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unframe(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def sent(rows: list[tuple[int, int, bool, bytes]]) -> pa.Table:
    part, shard, settled, payload = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "shard": pa.array(shard, pa.int32()),
                     "settled": pa.array(settled, pa.bool_()), "payload": pa.array(payload, pa.binary())})
