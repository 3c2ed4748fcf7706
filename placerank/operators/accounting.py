"""What becomes of every input row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.operators.spatial import read_areas, read_points
from placerank.operators.util import large
from placerank.sources.place_feed import parse_lines, place_fields


def fates(rows: DataFrame, table: str, fate: Column) -> DataFrame:
    return rows.groupBy(fate.alias("fate")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("input_table"), "fate", "row_count")


def place_line_fates(place_xml: DataFrame) -> DataFrame:
    """One line of each place is used; its others are repeats."""
    parsed = parse_lines(place_xml)
    per_place = place_fields(parsed).groupBy("poi_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = per_place.select(F.explode(F.array(
        F.struct(F.lit("used").alias("fate"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit("repeat").alias("fate"), (F.col("lines") - 1).alias("n")))).alias("f")).groupBy("f.fate").agg(
        F.sum("f.n").alias("row_count")).where("row_count > 0")
    good = counts.select(F.lit("place_xml").alias("input_table"), "fate", "row_count")
    return good.union(fates(parsed.where("NOT well_formed"), "place_xml", F.lit("malformed")))


def account_for_inputs(places: DataFrame, links: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per input table and fate, the first that applies to each row.

    ``places`` and ``links`` are the clean places and resolved parent-child links of the
    same ``tables`` (place_xml, area_xml, place_edges, gps_traffic, search_hits and
    rank_overrides).
    """
    polygon = F.coalesce(F.size("parts") > 0, F.lit(False))
    areas = F.when(~F.col("well_formed"), "malformed").when(~polygon, "no polygon").otherwise("used")
    linked = links.join(large(places.select(F.col("poi_id").alias("child_id"), F.col("guid").alias("child_guid"))), "child_id").select(
        "child_guid", F.lit(True).alias("linked"))
    known = places.select("poi_id", F.lit(True).alias("known"))

    def valued(name: str, value: str) -> DataFrame:
        fate = F.when(F.col("known").isNull(), "unknown place").when(F.col(value).isNull(), "no value").otherwise("used")
        return fates(tables[name].join(large(known), "poi_id", "left"), name, fate)

    return reduce(DataFrame.union, [
        place_line_fates(tables["place_xml"]),
        fates(read_areas(tables["area_xml"]), "area_xml", areas),
        fates(tables["place_edges"].join(large(linked), "child_guid", "left"), "place_edges",
              F.when(F.col("linked"), "used").otherwise("unresolved")),
        fates(read_points(tables["gps_traffic"]), "gps_traffic", F.when(F.col("usable"), "used").otherwise("unusable")),
        valued("search_hits", "hit_count"),
        valued("rank_overrides", "override_rank")])
