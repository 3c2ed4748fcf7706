"""Ranks from clustering: importance 1-5, traffic and search 1-10, areas 1-10."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators import clustering as C
from placerank.operators.util import large
from placerank.session import materialize

IMPORTANCE_KEYS = ["city", "category"]
CITY_KEYS = ["city"]


def log_value(count_col: str):
    """log10 of the count, with 0 counted as 1 (so 0 and 1 rank alike)."""
    return F.log10(F.greatest(F.coalesce(F.col(count_col), F.lit(0)), F.lit(1)).cast("double"))


def importance_sizes(weighted: DataFrame) -> DataFrame:
    return C.group_sizes(weighted, IMPORTANCE_KEYS, "weighted", "importance")


def importance_labels(weighted: DataFrame) -> DataFrame:
    """Rows of weighted scores with their cluster, centre, cluster value and rank."""
    sizes = importance_sizes(weighted)
    labelled = C.fit_groups(weighted, IMPORTANCE_KEYS, "weighted", sizes)
    return C.label_rows(weighted, IMPORTANCE_KEYS, "weighted", large(labelled))


def importance_rank(weighted: DataFrame) -> DataFrame:
    out = importance_labels(weighted)
    return out.select("poi_id", "city", "category", "weighted_score", F.col("rank").cast("int"))


def value_sizes(rows: DataFrame, count_col: str, keys=CITY_KEYS) -> DataFrame:
    vals = rows.select(*keys, F.array(log_value(count_col)).alias("v"))
    return C.group_sizes(vals, keys, "v", "single")


def value_rank(rows: DataFrame, count_col: str, rank_col: str, keys=CITY_KEYS) -> DataFrame:
    """Rank 1-10 within each group from log10 of a count (hot, hit, area)."""
    vals = rows.withColumn("v", F.array(log_value(count_col)))
    sizes = C.group_sizes(vals, keys, "v", "single")
    labelled = C.fit_groups(vals.select(*keys, "v"), keys, "v", sizes).drop("value")
    out = C.label_rows(vals, keys, "v", large(labelled))
    out = out.withColumn("value", F.col("v")[0]).withColumn("_rank", F.col("rank").cast("int"))
    return out.drop("v", "cluster", "centre", "rank").withColumnRenamed("_rank", rank_col)


def hot_rank(scores: DataFrame) -> DataFrame:
    r = value_rank(scores.select("poi_id", "city", "hot_count"), "hot_count", "hot_rank")
    return r.select("poi_id", "city", "hot_count", "value", "hot_rank")


def hit_rank(scores: DataFrame) -> DataFrame:
    r = value_rank(scores.select("poi_id", "city", "hit_count"), "hit_count", "hit_rank")
    return r.select("poi_id", "city", "hit_count", "value", "hit_rank")


def area_rank(area_totals: DataFrame) -> DataFrame:
    r = value_rank(area_totals, "gps_count", "rank")
    return r.select("area_id", "name", "city", "category", "sub_category", "wkt", "gps_count", "rank")


def choose_cluster_counts(weighted: DataFrame, scores: DataFrame, area_totals: DataFrame) -> DataFrame:
    """k and tiers of every ranking group, for the four ranking modes."""
    imp = importance_sizes(weighted).select(F.lit("importance").alias("mode"), "city", "category",
                                            "n", "d", "k", "tiers")
    parts = [imp]
    for mode, df, col in [("hot", scores, "hot_count"), ("hit", scores, "hit_count"),
                          ("area", area_totals, "gps_count")]:
        parts.append(value_sizes(df, col).select(F.lit(mode).alias("mode"), "city",
                                                 F.lit(None).cast("string").alias("category"),
                                                 "n", "d", "k", "tiers"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kmeans_cost_sweep(weighted: DataFrame, ks=C.SWEEP_KS) -> DataFrame:
    """Within-cluster sum of squares per group of more than 5 rows, for each k.

    Every k is a ranking group of its own, fitted like any other.
    """
    keys = [*IMPORTANCE_KEYS, "clusters"]
    vectors = materialize(C.distinct_vectors(weighted, IMPORTANCE_KEYS, "weighted")
                          .withColumn("clusters", F.explode(F.array(*[F.lit(k) for k in ks]))))
    sizes = vectors.groupBy(*keys).agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("d")).where("n > 5").select(
        *keys, "d", F.least("clusters", "d").cast("int").alias("k"), F.lit(1).alias("tiers"))
    fitted = C.fit_vectors(vectors, keys, sizes)
    gap = F.aggregate(F.zip_with("vec", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    return C.label_rows(vectors, keys, "vec", fitted).groupBy(*keys).agg(F.sum(F.col("w") * gap).alias("cost")).select(
        *IMPORTANCE_KEYS, F.col("clusters").alias("k"), "cost")


def combine_ranks(scores: DataFrame, importance: DataFrame, hot: DataFrame, hit: DataFrame) -> DataFrame:
    """Places with all three ranks, side by side."""
    attrs = scores.select("poi_id", "name", "city", "category", "sub_category", "brand")
    return (attrs.join(large(importance.select("poi_id", "weighted_score", "rank")), "poi_id")
            .join(large(hot.select("poi_id", "hot_rank")), "poi_id")
            .join(large(hit.select("poi_id", "hit_rank")), "poi_id")
            .select("poi_id", "name", "city", "category", "sub_category", "brand",
                    "weighted_score", "rank", "hot_rank", "hit_rank"))
