"""Find and cut passages of test sets in training documents.

Each batch of documents is a shard with an FM-index of its own.  Words that no
test item holds cannot lie in a match, so only runs of test vocabulary are
indexed, with a mark between runs.  Every phrase is searched backwards through
wavelet-tree ranks, its places are read off sampled suffix positions, and the
places are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from placerank.llm.fm_index import FmIndex
from placerank.llm.packed import contains
from placerank.llm.rolling import byte_set, covered, find_words, pieces, runs, text_bytes, whole_windows, word_hashes

#: After lower-casing, a word is a run of digits, a-z and characters beyond ASCII.
PARTING = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes of test items that are searched for in one pass; further items take further passes.
PASS_BYTES = 16 << 20
FOUND = "n_words long, n_hit long, spans array<struct<start: int, end: int>>, items array<string>, clean_text string"


@dataclass
class Phrases:
    """Windows of test items: their words as numbers into a sorted vocabulary of word hashes."""

    vocabulary: np.ndarray
    windows: dict[int, np.ndarray] = field(default_factory=dict)
    #: Per window length, (window, item) pairs sorted by window.
    owners: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    items: np.ndarray = field(default_factory=lambda: np.zeros(0, object))


def words_of(column: pa.Array):
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = find_words(data, bounds, PARTING)
    return starts - np.repeat(bounds[:-1], np.diff(first)), ends - np.repeat(bounds[:-1], np.diff(first)), first, word_hashes(data, starts, ends)


def phrases_of(items: list[tuple[str, str]], width: int) -> Phrases:
    _, _, first, hashes = words_of(pa.array([text for _, text in items], pa.string()))
    found = Phrases(np.unique(hashes), items=np.array([name for name, _ in items], object))
    numbers = np.searchsorted(found.vocabulary, hashes) + 2
    sizes = np.minimum(np.diff(first), width)
    for size in np.unique(sizes[sizes > 0]):
        own = np.flatnonzero(sizes == size)
        spans = [np.arange(first[i], first[i + 1] - size + 1) for i in own]
        at, item = np.concatenate(spans), np.repeat(own, [len(s) for s in spans])
        found.windows[int(size)], kind = np.unique(numbers[at[:, None] + np.arange(size)], axis=0, return_inverse=True)
        order = np.argsort(kind.ravel(), kind="stable")
        found.owners[int(size)] = kind.ravel()[order], item[order]
    return found


def test_passes(benchmark: DataFrame, item: str, text: str, width: int) -> Iterator[Phrases]:
    """The test items in blocks of bounded size; one block at least."""
    block, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        if row[0] is None or not row[1]:
            continue
        block.append((str(row[0]), row[1]))
        size += len(row[1])
        if size >= PASS_BYTES:
            yield phrases_of(block, width)
            block, size = [], 0
    yield phrases_of(block, width)


def mark_test_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, item: str = "item_id", text: str = "text") -> DataFrame:
    """Mark each document word that lies in ``width`` consecutive words of a test item.

    ``docs`` needs text; all its columns are returned, with a struct ``found`` added
    (it replaces a column of that name): n_words; n_hit, the words inside a match;
    spans, byte ranges of merged matches; items, the matching items' names, each once
    and sorted; clean_text, the text without the spans.  Case (A-Z) and punctuation
    don't count.  An item of fewer words is one phrase; an item without words, text or
    name is passed over.  A null document has no words and stays null.

    The test set is read in blocks of bounded size, one pass over the documents each,
    so it may be of any size.  Documents are never shuffled.
    """
    docs = docs.drop("found")
    for number, phrases in enumerate(test_passes(benchmark, item, text, width)):
        schema = StructType([f for f in docs.schema.fields if f.name != "found"] + [StructField("found", _parse_datatype_string(FOUND))])
        docs = docs.mapInArrow(scanner(phrases, later=number > 0), schema)
    return docs


def scanner(phrases: Phrases, later: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = search(batch.column("text"), phrases, batch.column("found") if later else None)
            names = [n for n in batch.schema.names if n != "found"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), found], names=[*names, "found"])

    return scan


def search(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None) -> pa.Array:
    """The ``found`` struct of every text, with what an earlier pass found merged in."""
    parts = []
    for piece in pieces(pa.table({"text": texts})):
        parts.append(words_of(piece.column("text")))
    base = np.cumsum([0, *(len(p[3]) for p in parts)])
    first = np.concatenate([[0], *(p[2][1:] + b for p, b in zip(parts, base))]).astype(np.int64)
    starts, ends, hashes = (np.concatenate([np.zeros(0, t), *(p[i] for p in parts)]) for i, t in ((0, np.int64), (1, np.int64), (3, np.uint64)))
    hit, pairs = np.zeros(len(hashes), bool), np.zeros((0, 2), np.int64)
    if phrases.windows:
        hit, pairs = match(first, hashes, phrases)
    row, begin, end = runs(hit, first)
    spans = [[] for _ in range(len(texts))]
    for r, a, b in zip(row.tolist(), starts[first[row] + begin].tolist(), ends[first[row] + end - 1].tolist()):
        spans[r].append((a, b))
    items = [set() for _ in range(len(texts))]
    for r, i in pairs.tolist():
        items[r].add(phrases.items[i])
    for r, old in enumerate(earlier.to_pylist() if earlier is not None else ()):
        items[r].update(old["items"])
        if old["spans"]:
            spans[r] = joined(sorted(spans[r] + [(s["start"], s["end"]) for s in old["spans"]]), starts[first[r] : first[r + 1]])
    counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
    changed = np.array([bool(s) for s in spans], bool)
    cleaned = []
    for r in np.flatnonzero(changed):
        own, at, kept = texts[int(r)].as_py().encode(), 0, []
        for a, b in spans[r]:
            kept.append(own[at:a])
            at = b
        cleaned.append(b"".join([*kept, own[at:]]).decode())
        if earlier is not None:
            own_starts = starts[first[r] : first[r + 1]]
            counts[r] = sum(np.searchsorted(own_starts, b) - np.searchsorted(own_starts, a) for a, b in spans[r])
    clean = pc.replace_with_mask(texts.cast(pa.string()), pa.array(changed), pa.array(cleaned, pa.string()))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.array(counts), pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(span)),
         pa.array([sorted(i) for i in items], pa.list_(pa.string())), clean],
        names=["n_words", "n_hit", "spans", "items", "clean_text"])


def joined(spans: list[tuple[int, int]], starts: np.ndarray) -> list[tuple[int, int]]:
    """Sorted spans with those merged that overlap or have no word between them."""
    done = spans[:1]
    for a, b in spans[1:]:
        if np.searchsorted(starts, a) <= np.searchsorted(starts, done[-1][1]):
            done[-1] = (done[-1][0], max(b, done[-1][1]))
        else:
            done.append((a, b))
    return done


def match(first: np.ndarray, hashes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Words inside matches, and distinct (row, item) pairs, by an FM-index of the rows' test vocabulary."""
    hit, pairs = np.zeros(len(hashes), bool), [np.zeros((0, 2), np.int64)]
    known = contains(phrases.vocabulary, hashes)
    _, begin, end = (rows := runs(known, first))
    begin, end = begin + first[rows[0]], end + first[rows[0]]
    long_enough = end - begin >= min(phrases.windows)
    begin, end = begin[long_enough], end[long_enough]
    if not len(begin):
        return hit, pairs[0]
    sizes = end - begin + 1
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begin, sizes)
    marks = np.cumsum(sizes) - 1
    symbols = np.searchsorted(phrases.vocabulary, hashes[np.minimum(place, len(hashes) - 1)]) + 2
    symbols[marks] = 1
    symbols, kinds = np.unique(symbols, return_inverse=True)  # only words that this shard has
    index = FmIndex(kinds + 1)
    for size, windows in phrases.windows.items():
        present = contains(symbols, windows).all(axis=1)
        which = np.flatnonzero(present)
        low, high = index.search(np.searchsorted(symbols, windows[present]) + 1)
        counts = high - low
        at = place[index.locate(np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts))]
        hit |= covered(at, size, len(hashes))
        window, item = phrases.owners[size]
        kind = np.repeat(which, counts)
        rows = np.searchsorted(first, at, side="right") - 1
        met = np.unique(np.stack([rows, kind], 1), axis=0)
        a, b = np.searchsorted(window, met[:, 1]), np.searchsorted(window, met[:, 1], side="right")
        owners = np.arange((b - a).sum()) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)
        pairs.append(np.stack([np.repeat(met[:, 0], b - a), item[owners]], 1))
    return hit, np.unique(np.concatenate(pairs), axis=0)
