"""Places delivered under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.components import connected_components
from placerank.operators.names import normalize_name
from placerank.operators.neighbors import neighbor_pairs
from placerank.session import saved


def merge_duplicates(candidates: DataFrame, traditional: str, simplified: str, radius_m: float = 100.0) -> DataFrame:
    """(poi_id, kept_id, group_size): one id for all places of one name and city that lie close together.

    ``candidates`` holds one row per place with its keep-priority (``_rank``, ``_line``).
    Names are compared in simplified script and half width, without white space at
    their ends; null and empty names match nothing.  Places joined by a chain of
    matches form one group, which keeps the id of smallest priority.

    Places of one name on one spot are a single point before pairs are formed, and
    pairs are formed only within a name, so a chain's outlets in a mall or a place
    delivered a thousand times costs one row.
    """
    name = F.regexp_replace(normalize_name(F.col("name"), traditional, simplified), r"(?U)^\s+|\s+$", "")
    named = saved(candidates.select("poi_id", "_rank", "_line", "city", "x", "y", name.alias("name")))
    spot = ["city", "name", "x", "y"]
    usable = named.where("name != '' AND city IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    points = saved(usable.groupBy(*spot).agg(F.min("poi_id").alias("key")))
    # Pairs form within a city; here that is a city and a name.
    keyed = points.select(F.col("key").alias("poi_id"), F.struct("city", "name").alias("city"), "x", "y")
    links = neighbor_pairs(keyed, radius_m).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    groups = connected_components(points.select("key", F.col("key").alias("label")), links)
    members = usable.join(points, spot).join(groups, "key").select("poi_id", "_rank", "_line", "component")
    kept = members.groupBy("component").agg(
        F.min(F.struct("_rank", "_line", "poi_id"))["poi_id"].alias("kept_id"), F.count(F.lit(1)).alias("group_size"))
    found = members.join(kept, "component").select("poi_id", "kept_id", "group_size")
    return named.select("poi_id").join(found, "poi_id", "left").select(
        "poi_id", F.coalesce("kept_id", "poi_id").alias("kept_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))
