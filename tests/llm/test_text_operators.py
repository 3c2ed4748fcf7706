"""The text operators against plain Python, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from placerank.llm import byte_repeats, contamination, shards
from placerank.llm.boilerplate import remove_boilerplate
from placerank.llm.byte_repeats import remove_known_bytes
from placerank.llm.contamination import mark_test_passages
from placerank.llm.licenses import license_texts, scan_licenses
from placerank.llm.mixing import mix_sources
from placerank.llm.quality import judge_quality
from placerank.llm.simhash import equal_bytes, index_positions, simhash_groups, spanning_links
from placerank.llm.substrings import remove_repeated_passages
from placerank.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, copies int, shard int"


def made_up_texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", " \t", ". "]) for _ in range(n))
    passage, long_text = text(60), text(3000)
    texts = [text(rng.randint(1, 200)) for _ in range(40)]
    texts += [text(30) + passage + text(20) for _ in range(6)] + [passage + passage, texts[3], texts[3], texts[3]]
    texts += [long_text, long_text.replace(" ", "  ", 1), long_text[: len(long_text) // 2] + "x " + long_text[len(long_text) // 2 :]]
    return texts + [None, None, "", " \n\t", "a", "a" * 300, "ab " * 200, "\x00\x01 \x0b x", "日本語 " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", i, "own", i, i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: (r.text or "").encode() for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(hits, width, length):
    mask = [False] * length
    for k in hits:
        mask[k : k + width] = [True] * width
    return mask


def test_repeated_passages(docs, texts, nothing):
    width = 35
    words = {i: t.split() for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + width]) for w in words.values() for k in range(len(w) - width + 1))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, width).collect()}
    assert got.keys() == words.keys()
    for i, w in words.items():
        gone = covered([k for k in range(len(w) - width + 1) if seen[tuple(w[k : k + width])] > 1], width, len(w))
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))
        assert got[i].text.encode() == b" ".join(x for x, g in zip(w, gone) if not g)
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("common", [byte_repeats.COMMON, 2])
def test_known_bytes(docs, texts, nothing, monkeypatch, common):
    monkeypatch.setattr(byte_repeats, "COMMON", common)
    width, owner = 50, {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - width + 1):
            owner.setdefault(texts[i][k : k + width], i)
    for r in remove_known_bytes(docs, width).collect():
        t = texts[r.doc_id]
        gone = covered([k for k in range(len(t) - width + 1) if owner[t[k : k + width]] < r.doc_id], width, len(t))
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.data)) == (len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g))
    assert remove_known_bytes(nothing).count() == 0


def test_common_phrase_is_spread(spark, monkeypatch):
    whole = byte_repeats.known_spans

    def small_only(text, ids, left, right, lead, width):
        assert max(Counter(bytes(row[lead : lead + byte_repeats.ANCHOR]) for row in text).values()) < 400
        return whole(text, ids, left, right, lead, width)

    monkeypatch.setattr(byte_repeats, "known_spans", small_only)
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", 1 << 10)
    monkeypatch.setattr(shards, "SHARD_BYTES", 1 << 10)
    rng = random.Random(3)
    noise = lambda: "".join(rng.choices("abcdefgh", k=40))
    phrase = "This one phrase stands in every text, between other words."
    rows = [(i, noise() + phrase + noise()) for i in range(1500)]
    got = remove_known_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 1500 and all((r.n_removed >= len(phrase)) == (r.doc_id > 0) for r in got)


def test_simhash_groups(docs, texts, nothing):
    prints = {}
    for i, t in texts.items():
        w = t.lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash_groups(nothing).count() == 0


def test_every_set_of_matching_bytes_holds_an_indexed_group():
    from itertools import combinations
    for matches in range(1, 9):
        groups = index_positions(matches)
        assert all(any(set(g) <= set(c) for g in groups) for c in combinations(range(8), matches))


@pytest.mark.parametrize("pass_bytes", [1 << 24, 100])
def test_benchmark_passages(spark, docs, texts, monkeypatch, pass_bytes):
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    own = texts[41].decode().split()
    items = [(1, " ".join(own[32:50]).upper()), (2, " ".join(own[40:52])), (3, "a"), (4, None), (5, ""), (None, "b"), (2, "日本語 日本語")]
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    windows = {}
    for name, text in items:
        w = pattern.findall((text or "").encode().translate(lower))
        for k in range(max(1, len(w) - 9) if w and name else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(name))
    got = mark_test_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert got.columns == [c for c in docs.columns if c != "found"] + ["found"]
    for r in got.collect():
        w = pattern.findall(texts[r.doc_id].translate(lower))
        found = {(k, n): windows[tuple(w[k : k + n])] for n in {len(x) for x in windows} for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows}
        hit = {j for k, n in found for j in range(k, k + n)}
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(w), len(hit), sorted(set().union(*found.values())))
        assert pattern.findall((r.found.clean_text or "").encode().translate(lower)) == [x for k, x in enumerate(w) if k not in hit]


def test_quality_counts_and_verdicts(docs, texts, nothing):
    for r in judge_quality(docs).collect():
        t = texts[r.doc_id].decode()
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen = Counter(zip(w, w[1:], w[2:]))
        repeat = sum(covered([k for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1], 3, len(w)))
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeat)
        assert r.base_failed == (len(w) < 50 or 2 * repeat > len(w)) and not (r.base_failed and r.kept)
    assert judge_quality(nothing).count() == 0


def test_quality_limits_of_small_and_bad_groups(spark):
    # Symbols between the words stand in for broken text, made up for the test.
    rng = random.Random(2)
    text = lambda bad: " ".join("".join(rng.choices("abcdefgh", k=5)) + ("#$%" if bad else "") for _ in range(80))
    rows = [(i, i % 10 == 9, "big") for i in range(600)]
    rows += [(1000 + i, i % 3 == 0, f"small{i // 3}") for i in range(60)] + [(2000 + i, i % 2 == 0, "half bad") for i in range(200)]
    rows = [(i, text(bad), "en" if i % 1000 else None, source, bad) for i, bad, source in rows]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, bad boolean")).collect()}
    assert got == {i: not bad for i, _, _, _, bad in rows}


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, "w " * (i % 90 + 1), "en", [None, "a", "b", "c"][min(3, i % 7)], 0, "", 0, 0) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df, [5.0, 2.0, 1.0]).collect()
    assert sorted(got) == sorted(mix_sources(df.repartition(5), [5.0, 2.0, 1.0]).collect())
    by = {r.source: r for r in got}
    size = {s: r.source_size for s, r in by.items()}
    weight, target, total = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * sum(size.values())
    while True:
        free = [s for s in size if s not in target]
        rest = total - sum(target.values())
        over = [s for s in free if rest * weight[s] / sum(weight[f] for f in free) > 2 * size[s]]
        if not over:
            target |= {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
            break
        target |= {s: 2.0 * size[s] for s in over}
    for s, r in by.items():
        assert r.target == pytest.approx(target[s])
        assert sum(x.taken for x in got if x.source == s) == pytest.approx(target[s], rel=0.02)
    assert all(r.taken <= 2 * r.size for r in got)
    assert mix_sources(nothing, [1.0]).count() == 0


def test_boilerplate_stays_where_first_found(spark, nothing):
    rows = [(i, f"own {i}\n  Menu \nsome\n\nMenu", "en", f"s{i % 12}" if i else None, 0, "", 0, 0) for i in range(40)]
    rows += [(100, None, "en", "s1", 0, "", 0, 0), (101, "few\nown 5", "en", "s1", 0, "", 0, 0), (102, "few", "en", "s2", 0, "", 0, 0)]
    got = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=8).collect()}
    assert got[0].text == "own 0\n  Menu \nsome\n" and got[1].text == "own 1\n" and got[1].n_removed == 3
    assert got[100].text is None and got[101].text == "few\nown 5" and got[102].text == "few"
    assert remove_boilerplate(nothing).count() == 0


def test_license_notices(spark, nothing):
    rows = [(1, "Some text\nreleased under  the MIT license\nmore", "", "", 0, "", 0, 0), (2, "The MIT building is under the bridge", "", "", 0, "", 0, 0),
            (3, None, "", "", 0, "", 0, 0), (4, "Licensed under the Apache License, Version 2.0!", "", "", 0, "", 0, 0)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.line, r.license) for r in got} == {(1, 1, "MIT"), (4, 0, "Apache-2.0")}
    assert scan_licenses(nothing).count() == 0


def test_license_notices_inside_lines_and_over_lines(spark):
    texts = license_texts()
    mit = texts["MIT"][0]
    rows = [(1, "Copyright 2024 Example Inc. All rights reserved."), (2, "x\n\n" + mit + "\nend of it"), (3, "All\nrights\n\nreserved"),
            (4, "All rights reserved. Released under the MIT License. All rights reserved. " + "and so on " * 60),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software and associated documentation files (the"),
            (6, "\n".join(texts["GPL-3.0"][0].split())), (7, "all rights all rights all rights"), (7, "All rights reserved"), (None, "All rights reserved")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by = {i: sorted((r.line, r.last_line, r.license) for r in got if r.doc_id == i) for i in [None, *range(1, 8)]}
    own = "All rights reserved"
    assert by[1] == by[7] == by[None] == [(0, 0, own)] and by[3] == [(0, 3, own)] and by[5] == [(0, 1, "MIT")]
    assert by[2] == [(2, 1 + len(mit.splitlines()), "MIT")] and by[4] == [(0, 0, own), (0, 0, own), (0, 0, "MIT")]
    assert by[6] == [(0, len(texts["GPL-3.0"][0].split()) - 1, "GPL-3.0")]
    assert all(r.score == 1 for r in got if r.doc_id != 5)


def test_toxicity_on_held_out_texts(spark, nothing):
    # Mild stand-ins for abusive words, made up for the test.
    rng = random.Random(1)
    plain, rude = [f"w{i}" for i in range(400)], ["nitwit", "dunce", "oaf"]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(20, 80)) + (rng.choices(rude, k=3) if i % 5 == 0 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), "", "", 0, "", 0, 0))
    df = spark.createDataFrame([*rows, (5000, None, "", "", 0, "", 0, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), int(i % 10 == 0)) for i in range(600)] + [(None, 1, 1), (1, None, 0)], "doc_id long, toxic int, insult int")
    got = {r.doc_id: r for r in score_toxicity(df, labels, ["insult", "toxic"]).collect()}
    assert len(got) == 901 and not got[5000].flagged
    assert sum(got[i].flagged == (i % 5 == 0) for i in range(600, 900)) >= 290
    assert score_toxicity(nothing, labels, ["toxic"]).count() == 0


def test_boilerplate_with_clashing_names_and_repeated_ids(spark):
    rows = [(i // 2, f"own {i}\nMenu", f"s{i % 12}", "cut", i, 1, 2) for i in range(40)] + [(None, "Menu\nx", "s1", "cut", 99, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cut string, cut_id int, at int, digest int")
    got = {r.cut_id: r for r in remove_boilerplate(docs, min_sites=8).collect()}
    assert len(got) == 41 and all((r.cut, r["at"], r.digest) == ("cut", 1, 2) for r in got.values())
    # The first place is that of the smallest doc_id, which is null.
    assert got[99].text == "Menu\nx" and all(got[i].text == f"own {i}" for i in range(40))


def test_no_repeats_among_very_many_words(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(1_500_000)), lambda i: F.conv(i.cast("string"), 10, 36)), " ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(text, F.lit(" 0 1 2 3")).alias("text"), F.lit("en").alias("lang"), F.lit("a").alias("source"))
    assert [(r.n_words, r.n_repeat_words) for r in judge_quality(docs).collect()] == [(1_500_005, 8)]


def test_tally_of_equal_bytes_rejects_pairs():
    rng = np.random.default_rng(6)
    a = rng.integers(0, 1 << 64, 4000, np.uint64) & np.uint64(0x3F00FF0303030303)
    want = [sum(x >> 8 * i & 255 == 0 for i in range(8)) for x in a.tolist()]
    assert equal_bytes(a).tolist() == want and min(want) < 4 <= max(want)
    # One list of the index shares three bytes; most pairs in it have no fourth.
    one_list = np.unique(rng.integers(0, 1 << 40, 500, np.uint64) & np.uint64(0x0F0F0F0F0F))
    froms, tos = spanning_links(one_list, 4, 4)
    assert (np.bitwise_count(froms ^ tos) <= 4).all()
    tallied = equal_bytes(one_list[:, None] ^ one_list) >= 4
    near = np.bitwise_count(one_list[:, None] ^ one_list) <= 4
    assert (near <= tallied).all() and tallied.sum() < 0.5 * len(one_list) ** 2
    parent = {x: x for x in one_list.tolist()}

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(froms.tolist(), tos.tolist()):
        parent[root(x)] = root(y)
    assert all(root(int(one_list[i])) == root(int(one_list[j])) for i, j in np.argwhere(near))


def test_toxicity_by_many_rare_words(spark):
    # Stand-ins for 600 rude words, each in a few texts, made up for the test; a choice of 256 terms would miss most.
    rng = random.Random(4)
    plain, rude = [f"w{i}" for i in range(400)], [f"rude{i}" for i in range(600)]
    rows = [(i, " ".join(rng.choices(plain, k=30) + (rng.choices(rude, k=6) if i % 2 else []))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)], "doc_id long, toxic int")
    got = {r.doc_id: r.flagged for r in score_toxicity(docs, labels, ["toxic"]).collect()}
    assert sum(got[i] for i in range(1001, 1500, 2)) >= 240 and sum(got[i] for i in range(1000, 1500, 2)) <= 10
