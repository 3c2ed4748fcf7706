"""The hash tree against plain Python; all rows are made up for the tests."""

import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from placerank.llm.manifest import build_manifest, check_documents, proof_digest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(digests):
    """The root of a list of digests, and each one's siblings from bottom to top."""
    siblings, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for run in batched(range(len(digests)), 3):
            for k in run:
                for leaf in groups[k]:
                    siblings[leaf].append("".join(digests[j] for j in run if j != k))
            above.append(sha("".join(digests[k] for k in run)))
            joined.append([leaf for k in run for leaf in groups[k]])
        digests, groups = above, joined
    return digests[0], siblings


def plain_manifest(rows):
    """{leaf: (subroot, root, digest of the siblings)}"""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    trees = []
    for source in sorted({r[1] for r in rows}, key=order):
        leaves = [plain_leaf(r) for r in sorted((r for r in rows if r[1] == source), key=lambda r: (order(r[0]), plain_leaf(r)))]
        trees.append((leaves, *plain_tree(leaves)))
    root, above = plain_tree([t[1] for t in trees])
    return {leaf: (subroot, root, sha("".join(own + top))) for (leaves, subroot, siblings), top in zip(trees, above) for leaf, own in zip(leaves, siblings)}


def made_up_rows():
    sizes = {None: 1, "": 2, "a": 3, "é": 4, "z": 30, "日": 10, "b": 1}
    rows, number = [], 100
    for source, n in sizes.items():
        for i in range(n):
            number -= 1
            rows.append((number, source, [None, "en"][i % 2], i, [None, "", "line\nline", f"text {number}", "x" * 5000][i % 5], "own", 1, 1))
    return rows


def test_proofs_match_plain_python(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plain_manifest(rows)
    edited = docs.where("doc_id <> 90").withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = check_documents(build_manifest(docs), edited).withColumn("siblings", proof_digest(F.col("proof"))).collect()
    assert {r.leaf: (r.subroot, r.root, r.siblings) for r in got} == want and len(got) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        changed = r.doc_id == 90 or r.doc_id % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified is not changed and (r.folded_root == r.root) is not changed
        assert (r.folded_root is None) == (r.doc_id == 90)


@pytest.mark.parametrize("rows", [
    [],
    [(1, "a", "en", 1, "one")],
    [(None, None, None, None, None)] * 2 + [(None, None, None, None, "x"), (5, "a", None, 1, "y"), (5, "a", None, 1, "y"), (5, "a", None, 1, "z")],
], ids=["empty", "one row", "null and repeated ids"])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, ", ".join(SCHEMA.split(", ")[:5]))
    got = check_documents(build_manifest(docs), docs).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    assert {r.leaf: (r.subroot, r.root) for r in got} == {k: v[:2] for k, v in (plain_manifest(rows) if rows else {}).items()}
