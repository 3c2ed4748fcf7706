"""A hash tree over a dataset, which proves for each document that it is unchanged.

The documents of a source are the leaves of a tree of its own, and the roots of these
trees are the leaves of one more.  Nodes lie in order, and each run of ``FANOUT``
neighbours has one parent.  A level is a grouped pivot: conditional aggregates spread
the nodes of a run into as many columns.  All columns together give the parent's digest,
and all but a node's own are what proves the node.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.operators.util import numbered
from placerank.session import materialize

FANOUT = 3
SLOTS = [f"slot{i}" for i in range(FANOUT)]
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Digests left and right of a node in its run, and then of each node above it.
PROOF = "array<struct<before string, after string>>"


class Manifest(NamedTuple):
    """``leaves``: doc_id, leaf, tree, place (in its tree) and subroot of every document.
    ``runs``: for each run of leaves its digests in slots and the proof of its parent.
    ``root``: one row with the root, none for an empty dataset."""

    leaves: DataFrame
    runs: DataFrame
    root: DataFrame


def leaf_digest() -> Column:
    """SHA-256 over each field's length in bytes and value, so that no two rows read alike; ``-`` is null."""
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def joined_slots(slots: list[str]) -> Column:
    return F.concat_ws("", *slots)


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build trees upwards from (tree, place, digest, width), width being the nodes of the tree's level.

    Returns the levels, lowest first, each a row per run (tree, place, width of the level
    above, slots and digest), and the roots (tree, digest).  All trees grow together, and
    each level has a third of the nodes of the one below.
    """
    levels, roots = [], nodes.where("width = 1").select("tree", "digest")
    while (nodes := nodes.where("width > 1")).take(1):
        slot = F.col("place") % FANOUT
        runs = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("width") / FANOUT).alias("width")).agg(
            *(F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(SLOTS)))
        nodes = materialize(runs.withColumn("digest", F.sha2(joined_slots(SLOTS), 256)))
        levels.append(nodes)
        roots = roots.union(nodes.where("width = 1").select("tree", "digest"))
    return levels, roots


def step(slot: Column) -> Column:
    """The digests of a run before and after the node in ``slot``."""
    sides = [F.struct(joined_slots(SLOTS[:i]).alias("before"), joined_slots(SLOTS[i + 1 :]).alias("after")) for i in range(FANOUT)]
    return F.get(F.array(*sides), slot.cast("int"))


def proven_runs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest runs with ``proof``, the proof of each run's parent; ``above`` holds (tree, proof) of the trees' roots.

    Proofs are handed down from level to level, so only the lowest level has a row per run of leaves.
    """
    below = None
    for level in reversed(levels):
        runs = level.where("width = 1").join(above, "tree").select(*level.columns, "proof")
        if below is not None:
            runs = runs.union(level.where("width > 1").join(below, ["tree", "place"]).select(*level.columns, "proof"))
        children = F.explode(F.transform(F.filter(F.array(*(F.when(F.col(name).isNotNull(), F.lit(i)) for i, name in enumerate(SLOTS))), lambda i: i.isNotNull()),
                                         lambda i: F.struct((F.col("place") * FANOUT + i).alias("place"), F.concat(F.array(step(i)), "proof").alias("proof"))))
        below = runs.select("tree", children.alias("c")).select("tree", "c.place", "c.proof")
    return runs


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash every document and join the hashes into one tree per source, and those into one root.

    ``docs`` needs doc_id, source, lang, n_chars and text; other columns are ignored.  Sources
    are in byte order, null first; documents follow doc_id, null first, and rows of equal
    doc_id their hashes, so the root does not depend on the order of rows in the table.
    Null fields differ from empty ones.  A lone leaf is its tree's root.
    """
    hashed = materialize(docs.select("doc_id", "source", leaf_digest().alias("leaf")))
    ordered = materialize(numbered(hashed, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")], "position"))
    trees = ordered.groupBy("source").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("width"))
    leaves = materialize(ordered.alias("o").join(trees.alias("t"), F.expr("o.source <=> t.source")).select(
        "doc_id", "tree", (F.col("position") - F.col("tree")).alias("place"), "width", F.col("leaf").alias("digest")))
    levels, subroots = grow(leaves)

    tops = materialize(numbered(subroots, [F.col("tree")], "position").withColumnRenamed("digest", "subroot"))
    top_levels, root = grow(tops.select(F.lit(0).alias("tree"), (F.col("position") - 1).alias("place"), F.lit(tops.count()).alias("width"), F.col("subroot").alias("digest")))
    nothing = F.array().cast(PROOF)
    places = tops.select("tree", "subroot", (F.col("position") - 1).alias("place"))
    if top_levels:
        top = proven_runs(top_levels, root.select("tree", nothing.alias("proof"))).drop("tree").withColumnRenamed("place", "run")
        above = places.join(top, F.floor(F.col("place") / FANOUT) == F.col("run")).select(
            "tree", "subroot", F.concat(F.array(step(F.col("place") % FANOUT)), "proof").alias("proof"))
    else:
        above = places.select("tree", "subroot", nothing.alias("proof"))
    above = materialize(above)
    # A lone leaf has no run of its own, so a run without digests stands in for it.
    runs = leaves.where("width = 1").join(above, "tree").select(
        "tree", F.lit(0).cast("long").alias("place"), *(F.lit(None).cast("string").alias(name) for name in SLOTS), "proof")
    if levels:
        runs = runs.union(proven_runs(levels, above.select("tree", "proof")).select("tree", "place", *SLOTS, "proof"))
    return Manifest(leaves.join(above.select("tree", "subroot"), "tree").select("doc_id", F.col("digest").alias("leaf"), "tree", "place", "subroot"),
                    runs, root.select(F.col("digest").alias("root")))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the digests beside it and above."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def check_documents(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Tell for every document of a manifest whether ``received``, a copy of the dataset, still holds it.

    ``received`` needs the columns that ``build_manifest`` does.  Rows are matched by
    doc_id.  Where several have the same, one with the document's own hash is taken, else
    the one of the smallest hash.

    Returns one row per document of the manifest: doc_id, leaf, subroot, root, proof (the
    digests before and after it, level by level), folded_root (what the received row leads
    to; null if there is none) and verified.
    """
    copies = materialize(received.select(F.col("doc_id").alias("id"), leaf_digest().alias("own")).distinct())
    same = manifest.leaves.join(copies, F.expr("doc_id <=> id AND leaf = own"), "left").drop("id")
    changed = same.where("own IS NULL").drop("own").join(copies.groupBy("id").agg(F.min("own").alias("own")), F.expr("doc_id <=> id"), "left").drop("id")
    found = same.where("own IS NOT NULL").union(changed.select(same.columns))
    runs = manifest.runs.withColumnsRenamed({"tree": "run_tree", "place": "run"})
    own_step = F.when(F.col(SLOTS[0]).isNull(), F.array().cast(PROOF)).otherwise(F.array(step(F.col("place") % FANOUT)))
    proven = found.join(runs, (F.col("tree") == F.col("run_tree")) & (F.floor(F.col("place") / FANOUT) == F.col("run"))).select(
        "doc_id", "leaf", "subroot", "own", F.concat(own_step, "proof").alias("proof"))
    root = manifest.root.first()
    checked = proven.withColumn("root", F.lit(root["root"] if root else None).cast("string")).withColumn("folded_root", folded(F.col("own"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root",
                          F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
