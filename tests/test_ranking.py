"""Laws of the clustering ranks, brand table and final adjustment."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placerank.operators import adjust, clustering, ranking, spatial
from placerank.plans.pipeline import Pipeline

from compare import assert_same_rows, duck, rows_of, sql_rows


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, data_dir)


def test_tiers_of_values():
    nan = math.nan
    got = clustering.tier_ranks(np.array([[3.0, 1.0, 2.0], [7.0, nan, nan], [2.0, 2.0, 1.0], [nan, nan, nan]]), np.array([5, 1, 3, 5]))
    assert got.tolist() == [[5, 3, 4], [1, 0, 0], [3, 3, 2], [0, 0, 0]]
    rng = np.random.default_rng(2)
    values = rng.integers(0, 60, (50, 20)).astype(float)
    for own, ranks in zip(values, clustering.tier_ranks(values, np.full(50, 5))):
        means = {t: own[ranks == t].mean() for t in set(ranks.tolist())}
        assert max(means) == 5 and min(means) >= 1 and sorted(means.values()) == [means[t] for t in sorted(means)]
        assert all(abs(v - means[t]) <= min(abs(v - m) for m in means.values()) + 1e-9 for v, t in zip(own, ranks.tolist()))


def _groups(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def test_grouped_kmeans_laws(pipe):
    labels = pipe.importance_labels.collect()
    sizes = {(r.city, r.category): r for r in ranking.importance_sizes(pipe.weighted).collect()}
    for key, rows in _groups(labels, lambda r: (r.city, r.category)).items():
        k = sizes[key].k
        assert len({r.cluster for r in rows}) <= k
        by_vec = {}
        for r in rows:
            assert by_vec.setdefault(tuple(r.weighted), r.cluster) == r.cluster
        if sizes[key].d <= k:
            assert len({r.cluster for r in rows}) == len(by_vec)
        means = {}
        for c, members in _groups(rows, lambda r: r.cluster).items():
            means[c] = np.mean([m.weighted for m in members], axis=0)
            assert np.allclose(members[0].centre, means[c])
        for r in rows:
            v = np.array(r.weighted)
            own = ((v - means[r.cluster]) ** 2).sum()
            assert all(own <= ((v - m) ** 2).sum() + 1e-9 for m in means.values())


def test_importance_rank_laws(pipe):
    labels = pipe.importance_labels.collect()
    sizes = {(r.city, r.category): r for r in ranking.importance_sizes(pipe.weighted).collect()}
    for key, rows in _groups(labels, lambda r: (r.city, r.category)).items():
        tiers = sizes[key].tiers
        assert all(1 <= r.rank <= tiers for r in rows)
        by_value = sorted(rows, key=lambda r: r.value)
        assert all(a.rank <= b.rank for a, b in zip(by_value, by_value[1:]))
        if len(rows) == 1:
            assert rows[0].rank == 1
        scores = [r.weighted_score for r in rows]
        if len(rows) <= 5 and len(set(scores)) == len(scores):
            for r in rows:
                assert r.rank == 1 + sum(s < r.weighted_score for s in scores)


def test_ranks_do_not_depend_on_partitioning(spark, pipe):
    base = {r.poi_id: r.rank for r in pipe.importance.collect()}
    shuffled = pipe.weighted.repartition(7, "poi_id").orderBy(F.rand(3))
    again = {r.poi_id: r.rank for r in ranking.importance_rank(shuffled).collect()}
    assert again == base


def test_clusters_of_equal_distance_come_to_an_end(spark):
    # Whole numbers on a small grid, of which many lie midway between centres.
    rng = np.random.default_rng(5)
    rows = [(city, "k", f"{city}{i}", [float(v) for v in rng.integers(0, 4, 2)]) for city in "abcdefgh" for i in range(300)]
    rows += [("line", "k", f"l{i}", [float(i % 21), 0.0]) for i in range(2100)] + [("few", None, f"f{i}", [float(i % 2), 1.0]) for i in range(9)]
    df = spark.createDataFrame(rows, "city string, category string, poi_id string, weighted array<double>")
    df = df.withColumn("weighted_score", F.aggregate("weighted", F.lit(0.0), lambda a, v: a + v))
    labelled = ranking.importance_labels(df).collect()
    assert len(labelled) == len(rows)
    for city, out in _groups(labelled, lambda r: r.city).items():
        means = {c: np.mean([r.weighted for r in m], axis=0) for c, m in _groups(out, lambda r: r.cluster).items()}
        assert len(means) == {"few": 2, "line": 20}.get(city, 6)
        for r in out:
            v = np.array(r.weighted)
            assert np.allclose(r.centre, means[r.cluster]) and 1 <= r.rank <= 5
            assert all(((v - means[r.cluster]) ** 2).sum() <= ((v - m) ** 2).sum() + 1e-9 for m in means.values())
    assert ranking.importance_labels(df.limit(0)).count() == 0


def test_every_clustering_round_uses_all_cores(spark, monkeypatch):
    written, write = [], clustering.materialize
    monkeypatch.setattr(clustering, "materialize", lambda df: written.append(write(df)) or written[-1])
    rows = spark.range(0, 4000, 1, 1).select(F.lit("a").alias("city"), F.array(F.col("id").cast("double")).alias("v"))
    sizes = clustering.group_sizes(rows, ["city"], "v", "single")
    assert clustering.fit_groups(rows, ["city"], "v", sizes).count() == 4000
    vectors = next(t for t in written if "mass" in t.columns)
    assert vectors.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_cost_sweep_bounds(pipe):
    weighted = pipe.weighted.collect()
    groups = _groups(weighted, lambda r: (r.city, r.category))
    for r in ranking.kmeans_cost_sweep(pipe.weighted).collect():
        rows = groups[(r.city, r.category)]
        arr = np.array([x.weighted for x in rows])
        total = ((arr - arr.mean(axis=0)) ** 2).sum()
        assert -1e-9 <= r.cost <= total + 1e-6
        if r.k >= len({tuple(x.weighted) for x in rows}):
            assert r.cost == pytest.approx(0.0, abs=1e-9)


def _counts(spark):
    rng = np.random.default_rng(1)
    rows = [(city, int(n)) for city, size, most in [("a", 900, 1e5), ("b", 800, 40), ("c", 8, 30), (None, 90, 1e9)]
            for n in np.exp(rng.uniform(0, np.log(most), size))]
    return spark.createDataFrame(rows, "city string, n long").select("city", F.array(F.log10("n")).alias("v"))


def test_clusters_of_numbers_take_few_jobs(spark):
    rows = _counts(spark)
    spark.sparkContext.setJobGroup("numbers", "clusters of numbers")
    try:
        fitted = clustering.fit_groups(rows, ["city"], "v", clustering.group_sizes(rows, ["city"], "v", "single")).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert fitted == rows.distinct().count()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("numbers")) < 60


def test_clusters_of_numbers_are_those_of_vectors(spark, monkeypatch):
    rows = _counts(spark)
    sizes = clustering.group_sizes(rows, ["city"], "v", "single")

    def fitted():
        return sorted(map(repr, clustering.fit_groups(rows, ["city"], "v", sizes).collect()))

    whole = fitted()
    monkeypatch.setattr(clustering, "RUNS", 40)
    assert fitted() == whole
    monkeypatch.setattr(clustering, "lloyd_on_line", clustering.lloyd)
    assert fitted() == whole


def test_cluster_counts(pipe):
    out = ranking.choose_cluster_counts(pipe.weighted, pipe.scores, pipe.area_totals).collect()
    for r in out:
        small = 5 if r.mode == "importance" else 10
        if r.n <= small:
            assert r.tiers == r.n and r.k == min(r.n, r.d)
        else:
            assert r.tiers == (5 if r.mode == "importance" else 10)
            assert r.k == min(6 if (r.mode == "importance" and r.n < 2000) else (10 if r.n < 2000 else 20), r.d)


def test_brand_rank_and_adjustment_match_sql(pipe):
    con = duck({"importance": pipe.importance.toPandas(), "scores": pipe.scores.select("poi_id", "brand").toPandas()})
    brands = pipe.brands
    assert_same_rows(rows_of(brands, brands.columns), sql_rows(con, adjust.BRAND_RANK_SQL, brands.columns))
    con.register("combined", pipe.combined.toPandas())
    con.register("rank_overrides", pipe.table("rank_overrides").toPandas())
    con.register("brands", brands.toPandas())
    adj = pipe.adjusted
    assert_same_rows(rows_of(adj, adj.columns), sql_rows(con, adjust.ADJUST_RANKS_SQL, adj.columns))


def test_clamp_and_rounding_by_hand(spark):

    df = spark.createDataFrame([(203, 200), (3004, 1000), (301, 100), (1, 3), (2, 3)], "t long, n long")
    got = [r.h for r in df.select(adjust.rounded_hundredths(F.col("t"), F.col("n")).alias("h")).collect()]
    assert got == [102, 300, 301, 33, 67]
    ranks = spark.createDataFrame([("a", 1, "b"), ("c", 5, "b"), ("d", 3, None), ("e", 2, " ")],
                                  "poi_id string, rank int, brand string")
    brands = spark.createDataFrame([("b", 3), (" ", 5)], "brand string, level int")
    out = {r.poi_id: (r.level, r.new_rank) for r in adjust.clamp_to_brand(ranks, brands).collect()}
    assert out == {"a": (3, 2), "c": (3, 4), "d": (None, 3), "e": (None, 2)}


def test_brand_levels_per_city(pipe):
    rank = {r.poi_id: r.rank for r in pipe.importance.collect()}
    groups, whole = defaultdict(list), defaultdict(list)
    for r in pipe.scores.select("poi_id", "brand", "city").collect():
        if r.brand and r.brand.strip(" ") and r.poi_id in rank:
            groups[r.brand, r.city].append(rank[r.poi_id])
            whole[r.brand].append(rank[r.poi_id])

    def level(ranks):
        return math.ceil(round(sum(ranks) / len(ranks), 2))

    got = {(r.brand, r.city): (r.poi_count, r.level, r.level_gap) for r in adjust.brand_city_levels(pipe.importance, pipe.scores, pipe.brands).collect()}
    assert got == {k: (len(v), level(v), level(v) - level(whole[k[0]])) for k, v in groups.items()}


def test_footprint_kinds_per_city(pipe):
    city = {r.poi_id: r.city for r in pipe.places.select("poi_id", "city").collect()}
    kinds = {(r.poi_id, r.kind) for r in pipe.footprints.select("poi_id", "kind").distinct().collect()}
    expected = _groups([(city[p], k) for p, k in kinds], lambda x: x)
    got = spatial.footprint_kind_summary(pipe.footprints, pipe.places).collect()
    assert {(r.city, r.kind): r.places for r in got} == {k: len(v) for k, v in expected.items()}
    assert all(abs(sum(r.share for r in got if r.city == c) - 1) < 1e-9 for c in {r.city for r in got})
