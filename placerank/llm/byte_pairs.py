"""Byte-level BPE: texts to token ids and back.

Words are encoded many at a time.  Those of like length are the rows of one numpy
matrix of token ids, padded to its width.  In each round every row merges its leftmost
pair of least rank; the pair's rank comes from a hash table, and closing the gap makes
the matrix one column narrower.  A row without a known pair is done.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the byte-level vocabularies split a text before pairs are merged, with the white space of Unicode.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: The rank of a pair that the vocabulary lacks, and the padding of short rows.
NONE, PAD = np.iinfo(np.int32).max, -1
#: Bytes of the longest row in a matrix; the time of a round grows with its width.
WIDEST = 256
#: Words that a task works on at once, and words whose ids it remembers.
WORDS, REMEMBERED = 1 << 17, 1 << 19
#: Texts of which a task holds the words or ids at once.
ROWS = 1000
#: Characters of a text whose words are listed at once; those of a longer one are read step by step.
LISTED = 1 << 22


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a .tiktoken file; by default byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairTable(NamedTuple):
    """Open addressing hash table from two neighbouring ids to the rank of the token that they make."""

    keys: np.ndarray
    ranks: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(65 - len(self.keys).bit_length())
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = pair_keys(left, right).ravel()
        at = self.places(keys)
        held = self.keys[at]
        found = np.where(held == keys, self.ranks[at], NONE)
        open_ = np.flatnonzero((held != keys) & (held != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            held, wanted = self.keys[at[open_]], keys[open_]
            found[open_[held == wanted]] = self.ranks[at[open_[held == wanted]]]
            open_ = open_[(held != wanted) & (held != 0)]
        return found.reshape(left.shape)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number per pair, never 0; padding gives pairs that no table holds."""
    return ((left.astype(np.int64) + 2).astype(np.uint64) << np.uint64(32)) | (right.astype(np.int64) + 2).astype(np.uint64)


def pair_table(ranks: dict[bytes, int]) -> PairTable:
    """All ways to make a token of two others."""
    pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
             for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    left, right, made = np.array(pairs or [(0, 0, NONE)], np.int32).T
    size = 1 << (4 * len(made)).bit_length()
    table = PairTable(np.zeros(size, np.uint64), np.full(size, NONE, np.int32))
    keys = pair_keys(left, right)
    at, rest = table.places(keys), np.arange(len(keys))
    while len(rest):
        free = rest[table.keys[at[rest]] == 0]
        _, first = np.unique(at[free], return_index=True)
        placed = free[first]
        table.keys[at[placed]], table.ranks[at[placed]] = keys[placed], made[placed]
        rest = np.setdiff1d(rest, placed, assume_unique=True)
        at[rest] = (at[rest] + 1) & (size - 1)
    return table


def merge_rows(ids: np.ndarray, pairs: PairTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their ids) as rows of the padded matrix ``ids`` come to their end."""
    rows = np.arange(len(ids))
    ranks = pairs.find(ids[:, :-1], ids[:, 1:])
    while len(rows):
        at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
        done = least == NONE
        if done.any():
            yield rows[done], ids[done]
            rows, ids, ranks, at, least = rows[~done], ids[~done], ranks[~done], at[~done], least[~done]
        if not len(rows):
            return
        every, width = np.arange(len(rows)), ids.shape[1]
        ids[every, at] = least
        kept = np.ones(ids.shape, bool)
        kept[every, at + 1] = False
        ids = ids[kept].reshape(-1, width - 1)
        kept = np.ones(ranks.shape, bool)
        kept[every, at] = False
        ranks = ranks[kept].reshape(-1, width - 2)
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
        ranks[before, at[before] - 1] = pairs.find(ids[before, at[before] - 1], ids[before, at[before]])
        ranks[after, at[after]] = pairs.find(ids[after, at[after]], ids[after, at[after] + 1])


def merge_long(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """The ids of one very long row.

    A round also merges the equal pairs to the right of the leftmost one, up to the
    first whose merging makes a pair of lower rank, which then has to go first.  The
    rounds therefore follow the vocabulary, not the length.
    """
    ranks = pairs.find(ids[:-1], ids[1:])
    while len(ranks) and (least := ranks.min()) != NONE:
        at = np.flatnonzero(ranks == least)
        # Of overlapping pairs every second one is left once the first has merged.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        merged = np.full(len(at), least, np.int32)
        left = np.where(np.diff(at, prepend=-3) == 2, merged, np.where(at > 0, ids[at - 1], PAD))
        right = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], PAD)
        lower = np.flatnonzero(np.minimum(pairs.find(left, merged), pairs.find(merged, right)) < least)
        at = at[: lower[0] + 1] if len(lower) else at
        ids[at] = least
        kept = np.ones(len(ids), bool)
        kept[at + 1] = False
        ids, ranks = ids[kept], ranks[np.delete(np.arange(len(ranks)), at)]
        at -= np.arange(len(at))
        before, after = at[at > 0], at[at < len(ids) - 1]
        ranks[before - 1] = pairs.find(ids[before - 1], ids[before])
        ranks[after] = pairs.find(ids[after], ids[after + 1])
    return ids


def encode_words(words: list[bytes], byte_ids: np.ndarray, pairs: PairTable) -> list[np.ndarray]:
    """The ids of each word, from matrices of words whose lengths lie between two powers of two."""
    found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for k in np.flatnonzero(lengths > WIDEST):
        found[k] = merge_long(byte_ids[np.frombuffer(words[k], np.uint8)], pairs)
    width = 1
    while width <= WIDEST:
        bucket = np.flatnonzero((lengths <= width) & (lengths > width // 2))
        for some in (bucket[i : i + (1 << 22) // width] for i in range(0, len(bucket), (1 << 22) // width)):
            data = np.frombuffer(b"".join(words[k].ljust(width, b"\0") for k in some), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < lengths[some, None], byte_ids[data], PAD)
            for rows, ended in merge_rows(ids, pairs):
                for k, row, size in zip(some[rows].tolist(), ended, (ended != PAD).sum(1).tolist()):
                    found[k] = row[:size]
        width *= 2
    return found


class Encoder:
    """Encodes texts and remembers the ids of words that it has met."""

    def __init__(self, ranks: dict[bytes, int], pairs: PairTable, split: str = SPLIT):
        self.ranks, self.pairs, self.split = ranks, pairs, regex.compile(split)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``; a word that is a token takes its rank, whatever its pairs give."""
        new = [(w, w.encode()) for w in words if w not in self.known]
        rest = [(w, data) for w, data in new if data not in self.ranks]
        self.known.update((w, np.int32(self.ranks[data]).tobytes()) for w, data in new if data in self.ranks)
        self.known.update((w, ids.tobytes()) for (w, _), ids in zip(rest, encode_words([data for _, data in rest], self.byte_ids, self.pairs)))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as packed 32-bit numbers."""
        waiting: list[tuple[int, Sequence[str]]] = []
        rows: dict[int, list[bytes]] = {}

        def settle() -> None:
            words = set().union(*(w for _, w in waiting))
            if len(self.known) + len(words) > REMEMBERED:
                self.known.clear()
            self.learn(words)
            for row, own in waiting:
                rows.setdefault(row, []).append(b"".join(map(self.known.__getitem__, own)))
            waiting.clear()

        count = 0
        for row, text in enumerate(texts):
            text = text or ""
            lists = [self.split.findall(text)] if len(text) <= LISTED else batched(map(itemgetter(0), self.split.finditer(text)), WORDS)
            for words in lists:
                waiting.append((row, words))
                count += len(words)
                if count >= WORDS:
                    settle()
                    count = 0
        settle()
        return (b"".join(rows.get(row, [])) for row in range(len(texts)))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, split: str = SPLIT) -> DataFrame:
    """The token ids of every text, as the tiktoken library gives them without special tokens.

    ``docs`` needs doc_id and text; other columns are ignored.  ``vocabulary`` is a
    .tiktoken rank file (see ``read_vocabulary``), read here and sent to the tasks.  A null
    or empty text has no ids.  Texts and words of any length are encoded whole.  Letters that
    are newer than the Unicode version of either library may split differently.

    Returns one row per input row: doc_id and ids.
    """
    ranks = read_vocabulary(vocabulary)
    pairs = pair_table(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, PairTable(*pairs), split)
        for batch in slices(batches):
            packed = list(encoder.encode(batch.column("text").to_pylist()))
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
            ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids.cast(pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``tokens`` with ``data``, the bytes that its ``ids`` stand for; null ids give null.

    Other columns stay; one named data is replaced.  An id that the vocabulary lacks is an
    error.
    """
    ranks = read_vocabulary(vocabulary)
    tokens = tokens.drop("data")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        spelled = pa.array(by_id, pa.large_binary())
        for batch in slices(batches):
            ids = batch.column("ids")
            parts = spelled.take(ids.flatten())
            if parts.null_count:
                raise ValueError("ids hold a number that is no token")
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            starts = np.frombuffer(parts.buffers()[1], np.int64) if len(parts) else np.zeros(1, np.int64)
            ends = starts[np.cumsum([0, *sizes])]
            data = parts.buffers()[2].to_pybytes() if len(parts) else b""
            texts = pa.array([data[a:b] if known else None for a, b, known in zip(ends[:-1], ends[1:], ids.is_valid().to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "data"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema.fields)
    return tokens.mapInArrow(decode, f"{fields}, data binary")
