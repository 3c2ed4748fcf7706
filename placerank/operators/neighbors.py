"""Ground-distance neighbour joins and name mentions.

Every "within R metres" join is an equi-join on grid cells: one side is copied
to the cells its R-box touches (the box is widened for latitude, see
``margin_units``), the other side stays in its home cell, and the exact
great-circle distance is the residual filter.  Cells are about 2R wide, so the
candidates of a point are its true neighbourhood, never its whole city.

Name mentions ("b's name contains a's name") are turned into an equi-join as
well: each mentioning text is expanded to its distinct non-suffix substrings,
which must equal the mentioned name exactly, inside the same cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.functions import geo
from placerank.operators.util import large

# Subcategories whose alias is never looked for in neighbours' names.
NO_ALIAS_SUBCATEGORIES = ["地铁站出入口", "公交线路"]


def with_lonlat(places: DataFrame) -> DataFrame:
    return (places.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .withColumn("lon", geo.lon_radians(F.col("x")))
            .withColumn("lat", geo.lat_radians(F.col("y"))))


def _cell_size(radius_m: float) -> float:
    return 2.0 * radius_m * geo.SEMI_MAJOR / geo.EARTH_RADIUS_M


def _home_cells(df: DataFrame, size: float) -> DataFrame:
    return (df.withColumn("cx", F.floor(F.col("x") / size).cast("bigint"))
            .withColumn("cy", F.floor(F.col("y") / size).cast("bigint")))


def _copied_cells(df: DataFrame, radius_m: float, size: float) -> DataFrame:
    m = geo.margin_units(F.col("lat"), radius_m)
    xs = F.sequence(F.floor((F.col("x") - m) / size).cast("bigint"), F.floor((F.col("x") + m) / size).cast("bigint"))
    ys = F.sequence(F.floor((F.col("y") - m) / size).cast("bigint"), F.floor((F.col("y") + m) / size).cast("bigint"))
    return (df.select("*", F.explode(xs).alias("cx"), ys.alias("_ys"))
            .select("*", F.explode("_ys").alias("cy")).drop("_ys"))


def _distance(prefix_a: str, prefix_b: str) -> Column:
    return geo.ground_distance(F.col(f"{prefix_a}lon"), F.col(f"{prefix_a}lat"),
                               F.col(f"{prefix_b}lon"), F.col(f"{prefix_b}lat"))


def _prefixed(df: DataFrame, prefix: str, cols) -> DataFrame:
    keep = [F.col(c).alias(prefix + c) for c in cols]
    return df.select("city", "cx", "cy", *keep)


def neighbor_pairs(places: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Unordered pairs of places of one city within ``radius_m`` ground metres."""
    size = _cell_size(radius_m)
    pts = with_lonlat(places).select("poi_id", "city", "x", "y", "lon", "lat")
    a = _prefixed(_copied_cells(pts, radius_m, size), "a_", ["poi_id", "lon", "lat"])
    b = _prefixed(_home_cells(pts, size), "b_", ["poi_id", "lon", "lat"])
    pairs = (a.join(large(b), ["city", "cx", "cy"])
             .where(F.col("a_poi_id") < F.col("b_poi_id"))
             .withColumn("distance_m", _distance("a_", "b_"))
             .where(F.col("distance_m") <= radius_m))
    return pairs.select(F.col("a_poi_id").alias("a_id"), F.col("b_poi_id").alias("b_id"), "distance_m")


#: Cells along the radius in which neighbours are summed up.
CELLS_PER_RADIUS = 8


def neighbor_counts(places: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per place, the other places of its city within ``radius_m`` metres.

    Places on one spot are one point with a weight, and points are gathered in cells an
    eighth of the radius wide.  A cell wholly within a point's circle adds its sum and one
    wholly outside is dropped, so only points in cells on the rim are compared one by one.
    """
    size = _cell_size(radius_m)
    fine = size / (2 * CELLS_PER_RADIUS)
    located = places.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    pts = with_lonlat(located.groupBy("city", "x", "y").agg(F.count(F.lit(1)).alias("w")))
    # Ground metres of a projected unit anywhere in the circle: at least, and at most (0.7% more on the ellipsoid).
    turn, metres = 1.01 * radius_m / geo.EARTH_RADIUS_M, geo.EARTH_RADIUS_M / geo.SEMI_MAJOR
    least = F.cos(F.least(F.abs("lat") + turn, F.lit(math.pi / 2))) * metres
    most = F.cos(F.greatest(F.abs("lat") - turn, F.lit(0.0))) * metres * 1.007
    a = _prefixed(_copied_cells(pts.withColumns({"least": least, "most": most}), radius_m, size), "a_", ["x", "y", "lon", "lat", "least", "most"])
    middle = [((F.floor(F.col(c) / fine) + 0.5) * fine).alias(f"b_{c}") for c in "xy"]
    b = _home_cells(pts, size).groupBy("city", "cx", "cy", *middle).agg(
        F.sum("w").alias("b_w"), F.collect_list(F.struct("lon", "lat", "w")).alias("b_points"))
    off = [F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) for c in "xy"]

    def apart(more: float) -> Column:
        dx, dy = (F.greatest(o + more, F.lit(0.0)) for o in off)
        return F.sqrt(dx * dx + dy * dy)

    whole = F.array(F.struct(F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"), F.col("b_w").alias("w")))
    inside = apart(fine / 2) * F.col("a_most") <= radius_m * 0.999
    near = (a.join(large(b), ["city", "cx", "cy"]).where(apart(-fine / 2) * F.col("a_least") <= radius_m * 1.001)
            .select("city", "a_x", "a_y", "a_lon", "a_lat", F.explode(F.when(inside, whole).otherwise(F.col("b_points"))).alias("b"))
            .where(F.col("b.lon").isNull() | (geo.ground_distance(F.col("a_lon"), F.col("a_lat"), F.col("b.lon"), F.col("b.lat")) <= radius_m))
            .groupBy("city", F.col("a_x").alias("x"), F.col("a_y").alias("y"))
            .agg((F.sum("b.w") - 1).alias("neighbor_count")))
    return (located.select("poi_id", "city", "x", "y")
            .join(large(near), ["city", "x", "y"], "left")
            .select("poi_id", "city", F.coalesce("neighbor_count", F.lit(0)).cast("bigint").alias("neighbor_count")))


def non_suffix_substrings(text: Column) -> Column:
    """Distinct substrings ``p`` of ``text`` with ``text`` not ending in ``p``."""
    n = F.length(text)
    subs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda ln: F.transform(F.sequence(F.lit(1), n - ln), lambda s: F.substring(text, s, ln))))
    subs = F.filter(F.array_distinct(subs), lambda p: ~text.endswith(p))
    return F.when(n >= 2, subs).otherwise(F.array().cast("array<string>"))


def mention_pairs(places: DataFrame, radius_m: float = 5000.0,
                  no_alias_subcategories=NO_ALIAS_SUBCATEGORIES) -> DataFrame:
    """Directed mentions: neighbour ``by_id`` names place ``poi_id``.

    ``m(p, t)``: t contains p and does not end with p.  b mentions a (same city,
    different names, within ``radius_m``) when m(a.name, b.name), or b has an
    alias and m(a.name, b.alias), or b has no alias, a has one, a's
    subcategory is not excluded, and m(a.alias, b.name).
    """
    size = _cell_size(radius_m)
    pts = with_lonlat(places).select("poi_id", "name", "alias", "sub_category", "city", "x", "y", "lon", "lat")
    excluded = F.coalesce(F.col("sub_category").isin(no_alias_subcategories), F.lit(False))
    name_ok = F.col("name").isNotNull() & (F.length("name") > 0)
    alias_ok = F.col("alias").isNotNull() & (F.length("alias") > 0)
    keys = F.array(
        F.when(name_ok, F.struct(F.col("name").alias("key"), F.lit("name").alias("src"), F.lit(False).alias("by_alias"))),
        F.when(name_ok, F.struct(F.col("name").alias("key"), F.lit("alias").alias("src"), F.lit(False).alias("by_alias"))),
        F.when(alias_ok & ~excluded, F.struct(F.col("alias").alias("key"), F.lit("name").alias("src"), F.lit(True).alias("by_alias"))),
    )
    a = (_copied_cells(pts, radius_m, size)
         .select("city", "cx", "cy", F.col("poi_id").alias("a_id"), F.col("name").alias("a_name"),
                 F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"), F.explode(keys).alias("k"))
         .where(F.col("k").isNotNull())
         .select("*", "k.key", "k.src", "k.by_alias").drop("k"))
    texts = F.array(
        F.struct(F.lit("name").alias("src"), F.col("name").alias("t")),
        F.when(F.col("alias").isNotNull(), F.struct(F.lit("alias").alias("src"), F.col("alias").alias("t"))),
    )
    b = (_home_cells(pts, size)
         .select("city", "cx", "cy", F.col("poi_id").alias("b_id"), F.col("name").alias("b_name"),
                 F.col("alias").alias("b_alias"), F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"),
                 F.explode(texts).alias("tx"))
         .where(F.col("tx").isNotNull() & F.col("tx.t").isNotNull())
         .select("*", F.col("tx.src").alias("src"),
                 F.explode(non_suffix_substrings(F.col("tx.t"))).alias("key"))
         .drop("tx"))
    joined = (a.join(large(b), ["city", "cx", "cy", "key", "src"])
              .where((F.col("a_name") != F.col("b_name"))
                     & (~F.col("by_alias") | F.col("b_alias").isNull())
                     & (_distance("a_", "b_") <= radius_m)))
    return (joined.select(F.col("a_id").alias("poi_id"), F.col("b_id").alias("by_id"),
                          F.col("b_name").alias("by_name"))
            .dropDuplicates(["poi_id", "by_id"]))


def mention_counts(places: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per mentioned place: number of mentioning neighbours and their names."""
    counts = mentions.groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("mention_count"),
        F.sort_array(F.collect_list("by_name")).alias("mentioned_by"))
    attrs = places.select("poi_id", "name", "city", "category", "sub_category", "x", "y")
    return counts.join(large(attrs), "poi_id").select(
        "poi_id", "name", "city", "category", "sub_category", "x", "y",
        F.col("mention_count").cast("bigint"), "mentioned_by")
