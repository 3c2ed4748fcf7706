"""Gather every importance signal onto each place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.util import large

COUNT_COLUMNS = ["mention_count", "area", "child_count", "door_count", "parking_count",
                 "scenery_count", "building_count", "hot_count", "hit_count", "view_count"]


def city_sizes(places: DataFrame) -> DataFrame:
    """Places per exact city value (a null city is its own group)."""
    return places.groupBy("city").agg(F.count(F.lit(1)).alias("place_count"))


def max_hits(hits: DataFrame) -> DataFrame:
    """Largest non-null click count per place id."""
    return hits.groupBy("poi_id").agg(F.max("hit_count").alias("hit_count"))


def combine_features(places: DataFrame, mentions: DataFrame, structure: DataFrame,
                     popularity: DataFrame, hits: DataFrame) -> DataFrame:
    """Left-join the signals onto places; a missing signal counts 0.

    All signal joins are on poi_id, so after the first exchange the place side
    keeps its hash partitioning and only the signal sides are shuffled.  The
    city size is an aggregate over cities joined back on the city key.
    """
    base = places.select("poi_id", "name", "city", "category", "sub_category", "brand", "keywords",
                         "comment_count", "price", "grade")
    out = (base
           .join(large(mentions.select("poi_id", "mention_count")), "poi_id", "left")
           .join(large(structure.select("poi_id", "area", "child_count", "door_count", "parking_count",
                                  "scenery_count", "building_count")), "poi_id", "left")
           .join(large(popularity.select("poi_id", "hot_count")), "poi_id", "left")
           .join(large(max_hits(hits)), "poi_id", "left"))
    sizes = city_sizes(places).withColumnRenamed("place_count", "city_size")
    out = out.join(sizes, out["city"].eqNullSafe(sizes["city"]), "left").drop(sizes["city"])
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS if c != "view_count"]
    return out.select("poi_id", "name", "city", "category", "sub_category", "brand", "keywords",
                      "comment_count", "price", "grade", *filled[:7],
                      F.coalesce(F.col("hot_count"), F.lit(0)).cast("bigint").alias("hot_count"),
                      F.coalesce(F.col("hit_count"), F.lit(0)).cast("bigint").alias("hit_count"),
                      F.lit(0).cast("bigint").alias("view_count"),
                      F.col("city_size").cast("bigint").alias("city_size"))
