"""Hard negatives against a search of all pairs; all vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from placerank.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long, block int"


def plain(rows, every=10):
    """The rows that the operator should return, by comparing every anchor with every row."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    single = {}
    for r in sorted(usable, key=lambda r: (r[2], r[1])):
        single.setdefault(r[0], (r[2], [math.floor(256 * float(np.float32(x))) for x in r[1]]))
    out = set()
    for anchor, (label, vector) in single.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in single.items())
        for s, positive, _ in [x for x in scores if x[2] == label and x[1] != anchor][:5]:
            inside = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            out |= {(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(inside, 1)}
    return out


def made_up_rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = []
    for i in range(900):
        centre = rng.choice(centres)
        rows.append((i, [c + rng.gauss(0, 0.2) for c in centre], rng.randrange(4)))
    rows += [(1000 + i, rows[3][1], i % 3) for i in range(200)]  # copies of one vector
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [math.nan] * 8, 1), (2030, [math.inf] * 8, 1), (2040, rows[5][1], None), (None, rows[5][1], 1)]
    rows += [(2050, [], 1), (2060, [2.0, 1.0], 2), (20, rows[7][1], 0), (20, rows[7][1], 0), (2070, [0.0] * 8, 3), (-10, rows[9][1], 9)]
    return rows


@pytest.mark.parametrize("tree, block", [(2048, 1 << 15), (100, 40)])
def test_same_as_comparing_all_pairs(spark, monkeypatch, tree, block):
    monkeypatch.setattr(hn, "TREE_ROWS", tree)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 7, 7) for r in rows], SCHEMA).repartition(3)
    got = hn.hard_negatives(table, anchor_every=10).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain(rows)


def test_tree_covers_its_rows_and_skips_far_nodes():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 50
    vectors = np.floor(centres[rng.integers(20, size=2000)] + rng.normal(size=(2000, 16)) * 3)
    tree = hn.CoverTree(vectors, np.zeros(2000), np.arange(2000))
    seen, read = [], []

    def walk(node):
        own = [*node.rows.tolist(), *(r for c in node.children for r in walk(c))]
        seen.append(all(((vectors[node.centre] - vectors[r]) ** 2).sum() <= node.radius**2 + 1e-6 for r in own))
        assert all(c.radius <= node.radius / 2 for c in node.children)
        return own

    assert sorted(walk(tree.root)) == list(range(2000)) and all(seen)

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return super().__getitem__(key)

    tree.vectors = vectors.view(Counted)
    none = hn.Best(-math.inf, math.inf, np.zeros(0), np.zeros(0, np.int64))
    [best] = hn.search(tree, vectors[0], np.ones(2000, bool), [none], 5)
    assert best.scores.tolist() == sorted((vectors @ vectors[0]).tolist())[:-6:-1]
    assert sum(read) < 1000


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(nothing).collect() == []
    assert hn.hard_negatives(spark.createDataFrame([(50, [1.0], 1, 1, 1)], SCHEMA)).collect() == []
