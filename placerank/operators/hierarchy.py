"""Parent-child structure of places, resolved by GUID.

A link counts only when it is unambiguous: the child GUID appears on exactly
one edge and belongs to exactly one place, and the parent GUID belongs to
exactly one place.  All checks are grouped counts and equi-joins; no side is
assumed small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.functions.text import blank_to_null
from placerank.operators.util import large
from placerank.session import saved


def _unique_guid_places(places: DataFrame) -> DataFrame:
    """GUIDs held by exactly one place, with that place's id."""
    return (places.where(F.col("guid").isNotNull())
            .groupBy("guid")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("poi_id").alias("poi_id"))
            .where("_n = 1").drop("_n"))


def resolve_hierarchy(places: DataFrame, edges: DataFrame) -> DataFrame:
    """Counted links: child_id, parent_id, child_name, child_sub_category."""
    e = edges.select(blank_to_null(F.col("parent_guid")).alias("parent_guid"),
                     blank_to_null(F.col("child_guid")).alias("child_guid"))
    single_child_edges = (
        e.where(F.col("child_guid").isNotNull())
        .groupBy("child_guid")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("parent_guid").alias("parent_guid"))
        .where("_n = 1").drop("_n")
        .where(F.col("parent_guid").isNotNull()))
    owners = _unique_guid_places(places)
    linked = (single_child_edges
              .join(large(owners.withColumnRenamed("guid", "child_guid")
                    .withColumnRenamed("poi_id", "child_id")), "child_guid")
              .join(large(owners.withColumnRenamed("guid", "parent_guid")
                    .withColumnRenamed("poi_id", "parent_id")), "parent_guid"))
    child_info = places.select(F.col("poi_id").alias("child_id"),
                               F.col("name").alias("child_name"),
                               F.col("sub_category").alias("child_sub_category"))
    return linked.join(large(child_info), "child_id").select(
        "child_id", "parent_id", "child_name", "child_sub_category")


def structure_stats(places: DataFrame, links: DataFrame) -> DataFrame:
    """Per parent: children by kind and their sorted ids.

    Counters are independent; the child name is trimmed first.  Aggregation is
    a plain grouped count, combined map-side, so a parent with very many
    children does not gather raw rows before the final merge.
    """
    name = F.regexp_replace("child_name", r"(?U)^\s+|\s+$", "")
    sub = F.col("child_sub_category")

    def sub_is(value):
        return F.coalesce(sub == value, F.lit(False))

    door = sub_is("大门") | (name.endswith("门") & ~sub_is("景点"))
    building = sub_is("楼号") | name.endswith("楼")
    counts = links.groupBy(F.col("parent_id").alias("poi_id")).agg(
        F.count(F.lit(1)).alias("child_count"),
        F.count_if(door).alias("door_count"),
        F.count_if(sub_is("停车场")).alias("parking_count"),
        F.count_if(sub_is("景点")).alias("scenery_count"),
        F.count_if(building).alias("building_count"),
        F.sort_array(F.collect_list("child_id")).alias("child_ids"),
    )
    parent = places.select("poi_id", "name", "city", "sub_category", "x", "y")
    return counts.join(large(parent), "poi_id").select(
        "poi_id", "name", "city", "sub_category", "x", "y",
        F.lit(0).cast("bigint").alias("area"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ["child_count", "door_count", "parking_count", "scenery_count", "building_count"]],
        "child_ids")


def children_bounds(places: DataFrame, links: DataFrame) -> DataFrame:
    """Bounding box of each parent's children that have a point."""
    pts = places.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.col("poi_id").alias("child_id"), "x", "y")
    return (links.join(large(pts), "child_id")
            .groupBy(F.col("parent_id").alias("poi_id"))
            .agg(F.min("x").alias("xmin"), F.max("x").alias("xmax"),
                 F.min("y").alias("ymin"), F.max("y").alias("ymax"),
                 F.count(F.lit(1)).alias("child_points")))


def top_ancestors(links: DataFrame) -> DataFrame:
    """(poi_id, top_id): the ancestor without a parent of every linked child; none for children of a loop.

    Each round doubles the distance that a row looks up, so a chain of a thousand links
    takes ten.  Rows that look into a loop move on for ever; the search ends when only they do.
    """
    up = saved(links.select(F.col("child_id").alias("poi_id"), F.col("parent_id").alias("top_id"), F.lit(True).alias("moved")))
    moving = None
    while True:
        above = up.select(F.col("poi_id").alias("top_id"), F.col("top_id").alias("next_id"))
        up = saved(up.join(large(above), "top_id", "left").select(
            "poi_id", F.coalesce("next_id", "top_id").alias("top_id"), F.col("next_id").isNotNull().alias("moved")))
        before, moving = moving, up.where("moved").count()
        if moving in (0, before):
            return up.where("NOT moved").select("poi_id", "top_id")


def propose_parent_links(inside: DataFrame, places: DataFrame, links: DataFrame) -> DataFrame:
    """Places without a parent that lie inside another place's polygon, and that place.

    ``inside`` holds (child_id, parent_id, area_id).  A pair whose parent descends from
    the child is left out, so no proposal closes a loop.
    """
    known = places.select(F.col("poi_id").alias("parent_id"))
    below = top_ancestors(links).select(F.col("poi_id").alias("parent_id"), F.col("top_id").alias("child_id"))
    return (inside.join(large(links.select("child_id")), "child_id", "left_anti").join(large(known), "parent_id", "left_semi")
            .join(large(below), ["parent_id", "child_id"], "left_anti").select("child_id", "parent_id", "area_id"))


# Reference SQL (DuckDB) over views ``places`` (the ingested place table) and
# ``place_edges``: the counted links.
RESOLVED_HIERARCHY_SQL = """
WITH e AS (
  SELECT CASE WHEN regexp_matches(coalesce(parent_guid, ''), '^\\s*$') THEN NULL ELSE parent_guid END AS parent_guid,
         CASE WHEN regexp_matches(coalesce(child_guid, ''), '^\\s*$') THEN NULL ELSE child_guid END AS child_guid
  FROM place_edges),
one_edge AS (
  SELECT child_guid, min(parent_guid) AS parent_guid FROM e
  WHERE child_guid IS NOT NULL GROUP BY child_guid HAVING count(*) = 1),
owners AS (
  SELECT guid, min(poi_id) AS poi_id FROM places
  WHERE guid IS NOT NULL GROUP BY guid HAVING count(*) = 1)
SELECT c.poi_id AS child_id, p.poi_id AS parent_id, pl.name AS child_name,
       pl.sub_category AS child_sub_category
FROM one_edge o
JOIN owners c ON c.guid = o.child_guid
JOIN owners p ON p.guid = o.parent_guid
JOIN places pl ON pl.poi_id = c.poi_id
"""

# Reference SQL over views ``places`` and ``links`` (resolved links): per-parent counts.
STRUCTURE_STATS_SQL = """
SELECT l.parent_id AS poi_id, any_value(p.name) AS name, any_value(p.city) AS city,
  any_value(p.sub_category) AS sub_category, any_value(p.x) AS x, any_value(p.y) AS y,
  0::BIGINT AS area, count(*)::BIGINT AS child_count,
  count(*) FILTER (WHERE coalesce(child_sub_category = '大门', false)
                   OR (ends_with(trim(child_name), '门') AND NOT coalesce(child_sub_category = '景点', false)))::BIGINT
    AS door_count,
  count(*) FILTER (WHERE coalesce(child_sub_category = '停车场', false))::BIGINT AS parking_count,
  count(*) FILTER (WHERE coalesce(child_sub_category = '景点', false))::BIGINT AS scenery_count,
  count(*) FILTER (WHERE coalesce(child_sub_category = '楼号', false) OR ends_with(trim(child_name), '楼'))::BIGINT
    AS building_count,
  list_sort(list(child_id)) AS child_ids
FROM links l JOIN places p ON p.poi_id = l.parent_id
GROUP BY l.parent_id
"""

# Reference SQL over views ``places`` and ``links``: box of the children's points.
CHILDREN_BOUNDS_SQL = """
SELECT l.parent_id AS poi_id, min(c.x) AS xmin, max(c.x) AS xmax, min(c.y) AS ymin, max(c.y) AS ymax,
       count(*)::BIGINT AS child_points
FROM links l JOIN places c ON c.poi_id = l.child_id
WHERE c.x IS NOT NULL AND c.y IS NOT NULL
GROUP BY l.parent_id
"""
