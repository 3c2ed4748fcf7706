"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products.  With one more component, the square root of what a vector's
norm lacks to the largest, all vectors get the same length, and the nearest to an anchor
is the one with the highest score.  A cover tree over such vectors halves the radius from
level to level.  An anchor's score with a node's centre and the node's radius bound the
scores of all below it, so a search goes through nodes from the highest bound down, skips
those outside all windows that it looks for, and computes only the scores of the rest.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.session import saved

#: Rows in one tree, and anchors that a task holds.
TREE_ROWS, BLOCK_ANCHORS = 2048, 1 << 15
#: A node of fewer rows is not divided.
LEAF_ROWS = 32


class Node(NamedTuple):
    """``rows`` are searched one by one; ``children`` have rows of their own."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node]


class CoverTree:
    """Rows in a tree whose radii halve from level to level."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        self.vectors, self.labels, self.ids = vectors, labels, ids
        squares = (vectors**2).sum(1)
        lifted = np.sqrt(squares.max() - squares)
        # All have the same length now, so distances follow from products alone.
        products = vectors @ vectors.T + np.outer(lifted, lifted)
        self.distances = np.sqrt(np.maximum(2 * (squares.max() - products), 0))
        self.root = self.node(0, np.arange(len(ids)))
        del self.distances

    def node(self, centre: int, rows: np.ndarray) -> Node:
        """The node that covers ``rows`` from ``centre``; its children cover them with half its radius."""
        away = self.distances[centre, rows]
        radius = float(away.max())
        if len(rows) < LEAF_ROWS or radius == 0:
            return Node(centre, radius, rows, [])
        single, children, next_centre = [], [], centre
        while len(rows):
            near = self.distances[next_centre, rows] <= radius / 2
            covered, rows = rows[near], rows[~near]
            if len(covered) < LEAF_ROWS:
                single.append(covered)
            else:
                children.append(self.node(next_centre, covered))
            next_centre = int(rows[0]) if len(rows) else -1
        return Node(centre, radius, np.concatenate([np.zeros(0, np.int64), *single]), children)


class Best(NamedTuple):
    """The best rows of a window so far: highest score first, then smallest id."""

    low: float
    high: float
    scores: np.ndarray
    ids: np.ndarray


def search(tree: CoverTree, anchor: np.ndarray, allowed: np.ndarray, windows: list[Best], count: int) -> list[Best]:
    """``windows`` with the best ``count`` of what they had and of the tree's ``allowed`` rows within them."""
    norm, order = math.sqrt(anchor @ anchor), 0

    def wanted() -> float:
        """No window has use for a lower score."""
        return min(max(w.low, w.scores[-1] if len(w.scores) == count else -math.inf) for w in windows)

    least, most = wanted(), max(w.high for w in windows)
    slack = 1e-6 * (1 + norm * math.sqrt(float((tree.vectors[tree.root.centre] ** 2).sum())))  # of rounding in radii
    waiting = [(-math.inf, 0, tree.root)]
    while waiting and -waiting[0][0] >= least:
        _, _, node = heapq.heappop(waiting)
        if len(node.rows):
            scores = tree.vectors[node.rows] @ anchor
            use = np.flatnonzero((scores >= least) & (scores <= most) & allowed[node.rows])
            if len(use):
                windows = [merged(w, scores[use], tree.ids[node.rows[use]], count) for w in windows]
                least = wanted()
        if node.children:
            centres = tree.vectors[[c.centre for c in node.children]] @ anchor
            for child, score in zip(node.children, centres.tolist()):
                reach = norm * child.radius + slack
                if score + reach >= least and score - reach <= most:
                    order += 1
                    heapq.heappush(waiting, (-(score + reach), order, child))
    return windows


def merged(window: Best, scores: np.ndarray, ids: np.ndarray, count: int) -> Best:
    inside = (scores >= window.low) & (scores <= window.high)
    if not inside.any():
        return window
    scores, ids = np.concatenate([window.scores, scores[inside]]), np.concatenate([window.ids, ids[inside]])
    best = np.lexsort((ids, -scores))[:count]
    return window._replace(scores=scores[best], ids=ids[best])


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; short ones end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), max(sizes, default=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, window, id, score, place): the best ``count`` rows in each window of each anchor.

    ``anchors`` holds vec_id, label, vector and windows (arrays of low and high), ``rows``
    vec_id, label and vector.  Anchors are cut into blocks and rows into groups, and a task
    compares one block with one group, tree after tree; what it has found so far spares
    it nodes of later trees.
    """
    spark = rows.sparkSession
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    groups = max(1, math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / blocks))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = anchors.select(dealt(blocks).alias("block"), numbers(groups).alias("group"), F.lit(0).alias("kind"), "vec_id", "label", "vector", "windows")
    held = rows.select(numbers(blocks).alias("block"), dealt(groups).alias("group"), F.lit(1).alias("kind"), "vec_id", "label", "vector",
                       F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    together = asked.union(held).repartition(blocks * groups, "block", "group").sortWithinPartitions("block", "group", "kind")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = [], None
        for batch in (part for whole in batches for part in by_pair(whole)):
            if (here := (batch["block"][0].as_py(), batch["group"][0].as_py())) != place:
                yield from answers(known)
                known, place = [], here
            vectors, labels, ids = matrix(batch["vector"]), batch["label"].to_numpy(), batch["vec_id"].to_numpy()
            if batch["kind"][0].as_py() == 0:
                none = np.zeros(0), np.zeros(0, np.int64)
                known += [(i, l, v, [Best(w["low"], w["high"], *none) for w in ws]) for i, l, v, ws in zip(ids.tolist(), labels.tolist(), vectors, batch["windows"].to_pylist())]
                continue
            width = max(vectors.shape[1], max((len(v) for _, _, v, _ in known), default=0))
            tree = CoverTree(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))), labels, ids)
            for k, (i, label, vector, windows) in enumerate(known):
                allowed = (labels == label) & (ids != i) if same_label else labels != label
                known[k] = i, label, vector, search(tree, np.pad(vector, (0, width - len(vector))), allowed, windows, count)
        yield from answers(known)

    found = together.mapInArrow(scan, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def by_pair(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a sorted batch with one block, group and kind, no longer than a tree may be."""
    keys = np.stack([batch[c].to_numpy() for c in ("block", "group", "kind")])
    edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        for at in range(a, b, TREE_ROWS):
            yield batch.slice(at, min(TREE_ROWS, b - at))


def answers(known: list) -> Iterator[pa.RecordBatch]:
    rows = [(anchor, number, i, s) for anchor, _, _, windows in known for number, w in enumerate(windows) for i, s in zip(w.ids.tolist(), w.scores.tolist())]
    if rows:
        anchor, window, ids, scores = zip(*rows)
        yield pa.record_batch({"anchor_id": pa.array(anchor, pa.int64()), "window": pa.array(window, pa.int32()), "id": pa.array(ids, pa.int64()), "score": pa.array(map(int, scores), pa.int64())})


def hard_negatives(embeddings: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low_percent`` to ``high_percent`` of the positive.

    ``embeddings`` needs vec_id, label and embedding; other columns are ignored.  Components
    are scaled and rounded down, so scores are whole numbers (exact below 2**53).  Rows whose
    vec_id is a multiple of ``anchor_every`` are anchors.  An anchor's positives are the
    ``positives`` best other rows of its label.  Higher scores come first, and of equal ones the
    smaller vec_id.  Negative positives have an empty window.

    Rows with a null vec_id, label or embedding, or a null or non-finite component, take no
    part.  Of rows with equal vec_id the one of smallest label and embedding counts.
    Shorter embeddings end in zeros.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; an anchor and positive without negatives have no row.
    """
    bound = float(np.finfo(np.float64).max)
    numbers = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= bound, F.lit(False)))
    single = numbers.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = saved(single.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"),
                               F.transform("row.embedding", lambda x: F.floor(x * scale).cast("double")).alias("vector")))

    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    anywhere = F.array(window(F.lit(-math.inf), F.lit(math.inf)))
    near = saved(best_rows(anchors.withColumn("windows", anywhere), rows, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("window")))
    # Whole numbers, so a window's edges are exact.
    edges = window(F.ceil(F.col("positive_score") * low_percent / 100), F.floor(F.col("positive_score") * high_percent / 100))
    sought = near.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("window", edges.alias("edges")))), lambda s: s["edges"]).alias("windows"))
    far = best_rows(anchors.join(sought, F.col("vec_id") == F.col("anchor_id")), rows, False, negatives)
    return near.join(far, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
