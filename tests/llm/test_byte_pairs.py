"""Encoding against the tiktoken library, and decoding as a round trip; all texts are made up for the tests."""

import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from placerank.llm import byte_pairs
from placerank.llm.byte_pairs import SPLIT, Encoder, decode_ids, encode_texts, pair_table, read_vocabulary

#: The same split as the vocabulary's readme writes it.
README_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=README_SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(8)
    alphabets = ["abcdefgh", "etaoin shrdlu", "éüß ñ", "日本語文字 中国", "0123 45", " \t\n\r\x0b\x1c\x85 　", "=-#*_ ", "'strevmld ", "\x00\x7f﻿\U0001f600 a", "aAbB 'S1"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.choice([1, 3, 9, 40, 300, 900]))) for _ in range(400)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(500)) for _ in range(20)]
    return texts + [None, "", " ", "<|endoftext|>", "aaaa" * 500, " " * 3000 + "x", "word" * 700, "don't we'll I'M", "\n\n  x  \n", "ab" * 999 + "c"]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, library):
    texts = made_up_texts() * 2
    docs = spark.createDataFrame([(i, t, "own", [1]) for i, t in enumerate(texts)], "doc_id long, text string, data string, ids array<int>")
    got = decode_ids(encode_texts(docs.repartition(3))).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or ""), repr(texts[r.doc_id])
        assert bytes(r.data) == (texts[r.doc_id] or "").encode()


def test_white_space_and_letters_are_those_of_the_library(ranks):
    for kind in [r"\s", r"\p{L}", r"\p{N}"]:
        theirs = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=ranks, special_tokens={})
        ours = byte_pairs.regex.compile(kind.replace(r"\s", r"\p{White_Space}"))
        text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        differing = set(theirs.decode_bytes(theirs.encode_ordinary(text)).decode()) ^ set(ours.findall(text))
        assert {unicodedata.category(c) for c in differing} <= {"Cn"}, kind  # characters newer than one of the libraries


def test_long_words_merge_as_short_ones(ranks, library, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 250))) for letters in ["ab", "aab", "the", "etaoinshrdlu", "日本"] for _ in range(60)]
    monkeypatch.setattr(byte_pairs, "WIDEST", 1)
    monkeypatch.setattr(byte_pairs, "LISTED", 100)
    encoder = Encoder(ranks, pair_table(ranks), SPLIT)
    for word, packed in zip(words, encoder.encode(words)):
        assert np.frombuffer(packed, np.int32).tolist() == library.encode_ordinary(word)


def test_a_word_of_a_million_bytes_ends(ranks):
    encoder = Encoder(ranks, pair_table(ranks), SPLIT)
    for text in [" " * 1_000_000 + "x", "ab" * 500_000]:
        ids = np.frombuffer(next(encoder.encode([text])), np.int32)
        spelled = {i: t for t, i in ranks.items()}
        assert b"".join(spelled[i] for i in ids.tolist()).decode() == text


def test_no_texts_and_unknown_ids(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert decode_ids(encode_texts(docs)).collect() == []
    known = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.data for r in decode_ids(known).collect()] == [None, b""]
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids(spark.createDataFrame([([50_400],)], "ids array<int>")).collect()
