"""k-means and ordered tiers for all groups of rows at once.

Rows are first reduced to the distinct vectors of each group with their row counts,
which gives the same clusters.  Every round of Lloyd's algorithm is one Spark job for all
groups: each vector finds its nearest centre, and sums per cluster give the next centres.
Only the centres, at most 20 per group, are held by the driver.  Clusters of single numbers
may take hundreds of rounds, but are stretches of the sorted numbers, so there the driver
also holds sums over a fixed number of runs and most rounds need no job.  The sums are
exact, so they do not depend on the order of rows, and a fit ends as soon as its centres
come back to where they were before.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.operators.util import numbered
from placerank.session import materialize

SWEEP_KS = [6, 8, 10, 12, 14, 16, 18, 20]
#: Vectors are summed up with twelve decimal places.
EXACT = T.DecimalType(38, 12)
#: About as many runs of neighbouring numbers, over all groups, are summed up for the driver.
RUNS = 1 << 17


def cluster_counts(n: Column, d: Column, mode: str) -> tuple[Column, Column]:
    """Cluster count k and tier count for a group of size n with d distinct vectors."""
    if mode == "importance":
        small, medium_k, tiers = 5, 6, 5
    else:
        small, medium_k, tiers = 10, 10, 10
    k = (F.when(n <= small, n).when(n < 2000, F.lit(medium_k)).otherwise(F.lit(20)))
    t = F.when(n <= small, n).otherwise(F.lit(tiers))
    return F.least(k, d).cast("int"), t.cast("int")


def group_sizes(rows: DataFrame, keys: list[str], vec: str, mode: str) -> DataFrame:
    """Per group: n, d, k and tiers.

    importance: n = rows, d = distinct vectors; other modes: n = d = distinct values.
    """
    distinct = rows.groupBy(*keys, vec).agg(F.count(F.lit(1)).alias("w"))
    sizes = distinct.groupBy(*keys).agg(F.sum("w").alias("rows"), F.count(F.lit(1)).alias("d"))
    n = F.col("rows") if mode == "importance" else F.col("d")
    k, tiers = cluster_counts(n, F.col("d"), mode)
    return sizes.select(*keys, n.cast("bigint").alias("n"), F.col("d").cast("bigint").alias("d"),
                        k.alias("k"), tiers.alias("tiers"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    r = right
    for c in keys:
        r = r.withColumnRenamed(c, f"_r_{c}")
    for c in keys:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"_r_{c}" for c in keys])


def distinct_vectors(rows: DataFrame, keys: list[str], vec: str) -> DataFrame:
    """(keys, vec, w): each group's distinct vectors with their row counts."""
    return rows.groupBy(*keys, F.col(vec).alias("vec")).agg(F.count(F.lit(1)).alias("w"))


def fit_groups(rows: DataFrame, keys: list[str], vec: str, sizes: DataFrame) -> DataFrame:
    """Label each distinct vector of each group: cluster, centre, value, rank."""
    return fit_vectors(distinct_vectors(rows, keys, vec), keys, sizes)


def fit_vectors(distinct: DataFrame, keys: list[str], sizes: DataFrame) -> DataFrame:
    """As ``fit_groups``, from distinct vectors and their row counts.

    ``sizes`` holds each group's keys, number of distinct vectors d, cluster count k (at
    most d) and tier count.  Returns keys, vec, cluster, centre (the mean of the cluster's
    rows), value (its coordinate sum) and rank (the cluster's tier).
    """
    groups = materialize(sizes.select(*keys, "d", "k", "tiers").withColumn("group", F.monotonically_increasing_id()))
    vectors = materialize(_null_safe_join(distinct, F.broadcast(groups), keys).select("group", "vec", "w", "d", "k"))
    placed = in_order(vectors)
    start = start_centres(placed)
    labels, means = lloyd_on_line(placed, start) if start.at.shape[2] == 1 else lloyd(vectors, start)
    tiers = groups.select("group", "tiers").toArrow().sort_by("group")
    values = means.at.sum(2)
    ranks = tier_ranks(np.where(means.filled, values, np.nan), tiers["tiers"].to_numpy()[np.searchsorted(tiers["group"].to_numpy(), means.groups)])
    found = pa.table({"group": means.groups, "centres": labels.lists(), "means": means.lists(), "ranks": pa.array(ranks.tolist(), pa.list_(pa.int32()))})
    nearest = vectors.join(distinct.sparkSession.createDataFrame(found), "group").select(
        "group", "vec", nearest_centre(F.col("vec"), F.col("centres")).alias("cluster"), "means", "ranks")
    centre = F.get("means", F.col("cluster"))
    fitted = nearest.select("group", "vec", "cluster", centre.alias("centre"),
                            F.aggregate(centre, F.lit(0.0), lambda a, v: a + v).alias("value"), F.get("ranks", F.col("cluster")).alias("rank"))
    return fitted.join(F.broadcast(groups.select("group", *keys)), "group").select(*keys, "vec", "cluster", "centre", "value", "rank")


def label_rows(rows: DataFrame, keys: list[str], vec: str, labelled: DataFrame) -> DataFrame:
    """Join group labels back to the rows on (group keys, vector)."""
    lab = labelled.withColumnRenamed("vec", "_vec")
    return _null_safe_join(rows, lab, keys).where(F.col(vec) == F.col("_vec")).drop("_vec")


def nearest_centre(vec: Column, centres: Column) -> Column:
    """Place of the centre nearest to ``vec``; of equally near ones the first."""
    def away(centre: Column) -> Column:
        return F.aggregate(F.zip_with(vec, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, v: a + v)
    return F.array_min(F.transform(centres, lambda c, i: F.struct(away(c).alias("away"), i.alias("place"))))["place"]


class Centres:
    """Centres of many groups: ``at`` has a row per group and a place for each of up to 20 centres."""

    def __init__(self, groups: np.ndarray, at: np.ndarray, filled: np.ndarray):
        self.groups, self.at, self.filled = groups, at, filled

    def lists(self) -> pa.Array:
        """The centres of each group, in order, as a list of lists."""
        vectors = self.at[self.filled]
        inner = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * self.at.shape[2], vectors.ravel())
        return pa.ListArray.from_arrays(np.cumsum([0, *self.filled.sum(1)], dtype=np.int32), inner)


def in_order(vectors: DataFrame) -> DataFrame:
    """Add each vector's place (from 0) in its group, in the order of their coordinate sums."""
    total = F.aggregate("vec", F.lit(0.0), lambda a, v: a + v)
    ordered = numbered(vectors.withColumn("total", total), [F.col("group"), F.col("total"), F.col("vec")], "at")
    first = ordered.groupBy("group").agg(F.min("at").alias("first"))
    return ordered.join(F.broadcast(first), "group").withColumn("place", F.col("at") - F.col("first")).drop("at", "first", "total")


def start_centres(placed: DataFrame) -> Centres:
    """Vectors at evenly spread places of each group."""
    place = F.col("place")
    # Centre i starts at place (2i + 1)d / 2k, rounded down, which is the only i that can lead there.
    i = F.ceil((2 * F.col("k") * place - F.col("d")) / (2 * F.col("d")))
    chosen = placed.withColumn("i", i).where((F.col("i") < F.col("k")) & (F.floor((2 * F.col("i") + 1) * F.col("d") / (2 * F.col("k"))) == place))
    found = chosen.select("group", "i", "vec").toArrow()
    groups, rows = np.unique(found["group"].to_numpy(), return_inverse=True)
    at = found["i"].to_numpy()
    points = np.array(found["vec"].to_pylist() or np.zeros((0, 0)), float)
    centres = np.zeros((len(groups), max(at, default=-1) + 1, points.shape[1]))
    filled = np.zeros(centres.shape[:2], bool)
    centres[rows, at], filled[rows, at] = points, True
    return Centres(groups, centres, filled)


def with_mass(vectors: DataFrame, *columns: str) -> DataFrame:
    """The vectors with ``mass``, their exact sum over all rows, kept in files for all cores.

    Every round reads all vectors, and a few megabytes of them in one file would keep one core busy.
    """
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, vectors.rdd.getNumPartitions())
    mass = F.transform("vec", lambda v: (v * F.col("w")).cast(EXACT))
    return materialize(vectors.repartition(tasks).select("group", *columns, "vec", "w", mass.alias("mass")))


def lloyd(vectors: DataFrame, centres: Centres) -> tuple[Centres, Centres]:
    """The last centres of each group, and the means of the vectors nearest to each of them.

    ``vectors`` holds group, vec and w (row count), and ``centres`` is where the fit starts.  The two are equal
    unless a vector lies midway between centres.  A centre without vectors stays where it is.
    """
    spark, size = vectors.sparkSession, centres.at.shape[2]
    vectors = with_mass(vectors)
    means = Centres(centres.groups, centres.at.copy(), centres.filled)
    seen, active = [set() for _ in centres.groups], np.ones(len(centres.groups), bool)
    while active.any():
        centres.at[active] = means.at[active]
        for place in np.flatnonzero(active):
            seen[place].add(hash(centres.at[place].tobytes()))
        asked = Centres(centres.groups[active], centres.at[active], centres.filled[active])
        near = vectors.join(spark.createDataFrame(pa.table({"group": asked.groups, "centres": asked.lists()})), "group").select(
            "group", nearest_centre(F.col("vec"), F.col("centres")).alias("cluster"), "w", "mass")
        sums = near.groupBy("group", "cluster").agg(F.sum("w").alias("rows"), *(F.sum(F.get("mass", F.lit(j))).cast("double").alias(f"s{j}") for j in range(size))).toArrow()
        at = np.searchsorted(centres.groups, sums["group"].to_numpy()), sums["cluster"].to_numpy()
        means.at[at] = np.stack([sums[f"s{j}"].to_numpy() for j in range(size)], 1) / sums["rows"].to_numpy()[:, None]
        for place in np.flatnonzero(active):
            active[place] = hash(means.at[place].tobytes()) not in seen[place]
    return centres, means


def lloyd_on_line(placed: DataFrame, centres: Centres) -> tuple[Centres, Centres]:
    """As ``lloyd``, for vectors of one number with their places.

    A round needs the sums up to each border between clusters.  The driver adds up whole
    runs of neighbouring numbers and asks for the numbers of a run only when a border
    falls within it, for all groups at once.
    """
    spark = placed.sparkSession
    length = math.ceil(placed.count() / RUNS) or 1
    numbers = with_mass(placed.withColumn("run", F.floor(F.col("place") / length)), "run")
    mass = F.get("mass", F.lit(0))
    numbers = numbers.select("group", "run", F.get("vec", F.lit(0)).alias("number"), F.col("w").alias("rows"),
                             mass.cast("bigint").alias("whole"), (mass % 1 * PARTS).cast("bigint").alias("part"))
    runs = numbers.groupBy("group", "run").agg(F.min("number").alias("low"), F.max("number").alias("high"), *(F.sum(c).alias(c) for c in SUMS))
    lines = [Line(own) for own in by_key(runs.toArrow(), "group", "run")]
    means = Centres(centres.groups, centres.at.copy(), centres.filled)
    seen, active = [set() for _ in lines], range(len(lines))
    while active:
        waiting = {}
        for place in active:
            filled = centres.filled[place]
            at = means.at[place, filled, 0]
            while at.tobytes() not in seen[place]:
                following, unknown = lines[place].means(at)
                if unknown:
                    waiting[place] = unknown
                    break
                seen[place].add(at.tobytes())
                centres.at[place, filled, 0], at = at, following
            means.at[place, filled, 0] = at
        active = list(waiting)
        if active:
            # Borders go on moving, so the runs beside them are read too where they are short.
            reach = RUNS // (8 * length * sum(map(len, waiting.values())))
            for place, own in waiting.items():
                near = np.add.outer(own, np.arange(-reach, reach + 1))
                waiting[place] = np.unique(near.clip(0, len(lines[place].low) - 1)).tolist()
            asked = pa.table({"group": np.repeat(centres.groups[active], [len(waiting[p]) for p in active]), "run": np.concatenate([waiting[p] for p in active])})
            found = numbers.join(F.broadcast(spark.createDataFrame(asked)), ["group", "run"]).toArrow()
            for place, own in zip(active, by_key(found, "group", "run", "number")):
                lines[place].inside = dict(zip(waiting[place], by_key(own, "run", "number")))
    return centres, means


#: Parts of a whole in exact sums, which the driver keeps as two integers.
PARTS = 10 ** EXACT.scale
SUMS = ["rows", "whole", "part"]


def by_key(table: pa.Table, key: str, *order: str) -> list[pa.Table]:
    """The rows of each key, by ascending key and sorted by ``order``."""
    table = table.sort_by([(c, "ascending") for c in (key, *order)])
    starts = np.unique(table[key].to_numpy(), return_index=True)[1]
    return [table.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(table)])]


def running_sums(table: pa.Table) -> np.ndarray:
    """Sums of the rows before each row and of all rows."""
    rows, whole, part = (table[c].to_numpy() for c in SUMS)
    return np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(np.stack([rows, whole + part // PARTS, part % PARTS], 1), 0)])


def border(numbers: np.ndarray, below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Place of the first of the sorted numbers that is nearer to the centre ``above`` than to the one ``below``."""
    def nearer(at):
        v = numbers[np.minimum(at, len(numbers) - 1)]
        return (v >= above) | ((v - above) * (v - above) < (v - below) * (v - below))
    at = np.searchsorted(numbers, (below + above) / 2)
    # The middle is rounded, so a number next to it may belong to the other side.
    while (late := (at > 0) & nearer(at - 1)).any():
        at = at - late
    while (early := (at < len(numbers)) & ~nearer(at)).any():
        at = at + early
    return at


class Line:
    """The sorted numbers of one group as runs; ``inside`` holds the numbers of those in which clusters end."""

    def __init__(self, runs: pa.Table):
        self.low, self.high, self.sums = runs["low"].to_numpy(), runs["high"].to_numpy(), running_sums(runs)
        self.inside: dict[int, pa.Table] = {}

    def means(self, centres: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Mean of the numbers nearest to each centre, and the runs to look into if it isn't known yet."""
        below, above = centres[:-1], centres[1:]
        run = border(self.high, below, above)
        sums = self.sums[run]
        cut = np.flatnonzero((run < len(self.low)) & (border(self.low, below, above) > run))
        if not self.inside.keys() >= set(run[cut].tolist()):
            return centres, sorted(set(run[cut].tolist()))
        for i in cut:
            own = self.inside[int(run[i])]
            sums[i] += running_sums(own)[border(own["number"].to_numpy(), below[i:i + 1], above[i:i + 1])[0]]
        rows, whole, part = np.diff(np.concatenate([self.sums[:1], sums, self.sums[-1:]]), axis=0).T
        total = np.array([(w * PARTS + p) / PARTS for w, p in zip(whole.tolist(), part.tolist())])
        return np.where(rows > 0, total / np.maximum(rows, 1), centres), []


def tier_ranks(values: np.ndarray, tiers: np.ndarray) -> np.ndarray:
    """Rank of each value after clustering every row of ``values`` into its number of ordered tiers.

    Missing values are nan and get 0.  The tier of the highest values has the tier count
    as rank, and lower tiers count down by one.
    """
    values = np.asarray(values, float)
    ranks = np.zeros(values.shape, np.int32)
    for row, (own, most) in enumerate(zip(values, tiers)):
        distinct, counts = np.unique(own[~np.isnan(own)], return_counts=True)
        if not len(distinct):
            continue
        k = min(int(most), len(distinct))
        # Tiers are runs of the sorted values, so their bounds say it all.
        centres, before = distinct[(2 * np.arange(k) + 1) * len(distinct) // (2 * k)], None
        while True:
            labels = np.abs(distinct[:, None] - centres).argmin(1)
            cost = float((counts * (distinct - centres[labels]) ** 2).sum())
            if before is not None and cost >= before:
                break
            before = cost
            sums, mass = np.bincount(labels, counts * distinct, k), np.bincount(labels, counts, k)
            centres = np.where(mass > 0, sums / np.maximum(mass, 1), centres)
        used = np.unique(labels)
        known = ~np.isnan(own)
        ranks[row, known] = most - len(used) + 1 + np.searchsorted(used, labels)[np.searchsorted(distinct, own[known])]
    return ranks
