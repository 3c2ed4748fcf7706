"""Runnable jobs: each takes a session and the folder of input tables.

Every function reads the input tables of ``data_dir`` (Parquet, one file or
folder per table), runs its part of the ranking on Spark, writes its output
table where the job has one (under ``out_dir``, default: the session's output
root, see :mod:`placerank.session`), and returns the result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions import geo
from placerank.operators import (accounting, adjust, calibration, duplicates, hierarchy, names, neighbors,
                                 ranking, scoring, spatial)
from placerank.operators import features as feat
from placerank.operators.util import large
from placerank.plans.pipeline import Pipeline
from placerank.session import materialize, output_path, output_root, path_exists
from placerank.sources import encoded_text, place_feed
from placerank.sources.tables import SCHEMAS, read_table, table_path


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- ingestion ---------------------------------------------------------------

def ingest_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean place table from the three feeds; written to ``places``."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"))
    return _write(places, output_path(spark, "places", out_dir))


def parse_place_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every well-formed feed line, repeats kept."""
    return place_feed.parse_place_lines(read_table(spark, data_dir, "place_xml"))


def malformed_place_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed lines that are not well-formed XML; written to ``quarantine/place_lines``."""
    bad = place_feed.malformed_lines(read_table(spark, data_dir, "place_xml"))
    return _write(bad, output_path(spark, "quarantine/place_lines", out_dir))


def duplicate_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ids delivered on two or more well-formed lines."""
    lines = place_feed.parse_lines(read_table(spark, data_dir, "place_xml"))
    lines = place_feed.place_fields(lines)
    rank = place_feed.feed_rank(F.col("feed"))
    grouped = lines.groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.sha2("line", 256)).alias("distinct_lines"),
        F.collect_set(F.struct(rank.alias("r"), "feed")).alias("_feeds"),
        F.min(F.struct(rank.alias("r"), F.col("line_id").alias("l"))).alias("_first"))
    return grouped.where("line_count >= 2").select(
        "poi_id", "line_count", "distinct_lines",
        F.transform(F.array_sort("_feeds"), lambda s: s["feed"]).alias("feeds"),
        F.col("_first.l").alias("first_line_id"))


def account_for_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table that a ranking run uses, and why it leaves out the others."""
    p = Pipeline(spark, data_dir, reviews=False)
    used = ["place_xml", "area_xml", "place_edges", "gps_traffic", "search_hits", "rank_overrides"]
    return accounting.account_for_inputs(p.places, p.links, {name: p.table(name) for name in used})


def merge_duplicate_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One id for places delivered under several; the places that keep theirs are written to ``merged_places``."""
    candidates = materialize(place_feed.best_per_place(place_feed.place_candidates(read_table(spark, data_dir, "place_xml"))))
    merged = materialize(duplicates.merge_duplicates(candidates, *names.script_mapping(read_table(spark, data_dir, "script_pairs"))))
    kept = candidates.join(large(merged.where("poi_id = kept_id").select("poi_id")), "poi_id", "left_semi")
    _write(kept.select(*place_feed.PLACE_COLUMNS), output_path(spark, "merged_places", out_dir))
    return merged


def provider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten provider review, price and rating values per well-formed line."""
    return place_feed.provider_metrics(read_table(spark, data_dir, "place_xml"))


def place_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per chain brand, with their sorted ids."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    return (places.where(F.col("brand").isNotNull()).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("place_count"), F.sort_array(F.collect_list("poi_id")).alias("poi_ids")))


def city_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per exact city value."""
    return feat.city_sizes(place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False))


# -- hierarchy -----------------------------------------------------------------

def resolved_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child links by GUID, keeping only unambiguous ones."""
    return Pipeline(spark, data_dir, False, reviews=False).links


def propose_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places without a parent that lie inside another place's polygon, with that place."""
    p = Pipeline(spark, data_dir, reviews=False)
    p.links = materialize(p.links)
    return hierarchy.propose_parent_links(spatial.places_in_outlines(p.places, p.area_links), p.places, p.links)


def structure_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Children by kind per parent; written to ``structure``."""
    return _write(Pipeline(spark, data_dir, False, reviews=False).structure, output_path(spark, "structure", out_dir))


def children_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box of each parent's children that have a point."""
    return Pipeline(spark, data_dir, False, reviews=False).child_boxes


def family_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground metres between each linked parent and child that both have points."""
    p = Pipeline(spark, data_dir, False, reviews=False)
    pts = neighbors.with_lonlat(p.places).select("poi_id", "lon", "lat")
    c = pts.select(F.col("poi_id").alias("child_id"), F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat"))
    par = pts.select(F.col("poi_id").alias("parent_id"), F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    return (p.links.select("child_id", "parent_id").join(large(c), "child_id").join(large(par), "parent_id")
            .select("child_id", "parent_id",
                    geo.ground_distance(F.col("c_lon"), F.col("c_lat"), F.col("p_lon"), F.col("p_lat"))
                    .alias("distance_m")))


# -- neighbours and mentions ---------------------------------------------------

def neighbor_pairs(spark: SparkSession, data_dir: str, radius_m: float = 100.0) -> DataFrame:
    """Same-city pairs of places within ``radius_m`` ground metres."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    return neighbors.neighbor_pairs(places, radius_m)


def neighbor_counts(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Per place, the other places of its city within ``radius_m`` ground metres."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    return neighbors.neighbor_counts(places, radius_m)


def mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours within 5 km whose name or alias mentions a place."""
    return Pipeline(spark, data_dir, False, reviews=False).mention_pairs


def mention_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mentioning neighbours per place; written to ``mentions``."""
    return _write(Pipeline(spark, data_dir, False, reviews=False).mentions, output_path(spark, "mentions", out_dir))


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude in degrees of every located place."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    pts = neighbors.with_lonlat(places)
    return pts.select("poi_id", F.degrees("lon").alias("lon"), F.degrees("lat").alias("lat"))


def radius_bounds(spark: SparkSession, data_dir: str, radius_m: float = 5000.0) -> DataFrame:
    """Longitude-latitude box holding every point within ``radius_m`` of each place."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    pts = neighbors.with_lonlat(places)
    r = radius_m / geo.EARTH_RADIUS_M
    d = F.asin(F.least(F.lit(1.0), F.lit(math.sin(r)) / F.cos("lat")))
    return pts.select(
        "poi_id",
        F.degrees(F.col("lon") - d).alias("lon_min"), F.degrees(F.col("lon") + d).alias("lon_max"),
        F.degrees(F.col("lat") - F.lit(r)).alias("lat_min"), F.degrees(F.col("lat") + F.lit(r)).alias("lat_max"))


# -- footprints and traffic ----------------------------------------------------

def gps_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS rows and 64-bit traffic per 50-unit cell."""
    return spatial.gps_cell_counts(read_table(spark, data_dir, "gps_traffic"), spatial.POI_CELL)


def category_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square footprint of each located place from its category radius."""
    return Pipeline(spark, data_dir, False, reviews=False).squares


def cover_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-unit cells each category square touches."""
    return spatial.cover_cells(Pipeline(spark, data_dir, False, reviews=False).squares, spatial.POI_CELL)


def rasterize_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the 50-unit lattice samples strictly inside each area."""
    return Pipeline(spark, data_dir, False).area_cells


def area_place_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place each area's keywords name; places named twice are dropped."""
    return Pipeline(spark, data_dir, False).area_links


def choose_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One footprint per place as cells: polygon, else children's box, else square."""
    return Pipeline(spark, data_dir, reviews=False).footprints


def gps_popularity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Traffic inside each place's footprint; written to ``popularity``."""
    return _write(Pipeline(spark, data_dir, reviews=False).popularity, output_path(spark, "popularity", out_dir))


def footprint_kind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many places of each city have a polygon, a children's box or a square as footprint."""
    p = Pipeline(spark, data_dir, reviews=False)
    return spatial.footprint_kind_summary(p.footprints, p.places)


def points_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS rows strictly inside each area, with their traffic."""
    areas = spatial.parse_areas(read_table(spark, data_dir, "area_xml"))
    return spatial.points_in_areas(areas, read_table(spark, data_dir, "gps_traffic"))


def area_gps_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of each area measured on the 10-unit grid."""
    return Pipeline(spark, data_dir).area_totals.drop("wkt")


# -- features and scores -------------------------------------------------------

def combine_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every importance signal per place; written to ``features``."""
    return _write(Pipeline(spark, data_dir).features, output_path(spark, "features", out_dir))


def parse_score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed step functions, one row per rule row and counted feature."""
    return scoring.parse_score_rules(read_table(spark, data_dir, "score_rules"))


def score_rule_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spec or key of the rule table that would make scoring ambiguous."""
    return scoring.score_rule_problems(read_table(spark, data_dir, "score_rules"))


def parse_category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 12-weight vector per category, in score order."""
    return scoring.parse_category_weights(read_table(spark, data_dir, "category_weights"))


def tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best tag score of each place against its rule's tag table."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    return scoring.tag_scores(places, read_table(spark, data_dir, "score_rules"))


def step_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and counted feature: the value and its step score."""
    p = Pipeline(spark, data_dir)
    return scoring.step_scores(p.features, p.rules)


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores times the category's weights, and their sum."""
    return Pipeline(spark, data_dir).weighted


def calibrate_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score weights per category learnt from hand-set ranks; written to ``calibrated/category_weights.parquet``,
    where a ranking run can read them in place of the hand-made table."""
    p = Pipeline(spark, data_dir)
    fitted = materialize(calibration.calibrate_weights(p.scores, adjust.hand_ranks(p.table("rank_overrides"))))
    _write(calibration.weight_table(fitted), table_path(output_path(spark, "calibrated", out_dir), "category_weights"))
    return fitted


# -- clustering and ranks ----------------------------------------------------

def choose_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and tier counts of every ranking group, for the four modes."""
    p = Pipeline(spark, data_dir)
    return ranking.choose_cluster_counts(p.weighted, p.scores, p.area_totals)


def grouped_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster label and centre of every place within its city and category."""
    return Pipeline(spark, data_dir).importance_labels.select("poi_id", "city", "category", "cluster", "centre")


def kmeans_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares per group for k = 6, 8, ..., 20."""
    return ranking.kmeans_cost_sweep(Pipeline(spark, data_dir).weighted)


def cluster_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and cluster: the centre's coordinate sum and its tier."""
    labels = Pipeline(spark, data_dir).importance_labels
    return (labels.groupBy("city", "category", "cluster")
            .agg(F.first("value").alias("value"), F.first("rank").alias("tier"),
                 F.count(F.lit(1)).alias("places")))


def order_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, tiers numbered down from the tier count, with their centres."""
    tiers = cluster_tiers(spark, data_dir)
    return (tiers.groupBy("city", "category", "tier")
            .agg(F.avg("value").alias("tier_centre"), F.count(F.lit(1)).alias("clusters"),
                 F.sum("places").alias("places")))


# -- adjustment and reports ----------------------------------------------------

def brand_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brand leaderboard, written sorted by position to ``brand_rank``."""
    brands = Pipeline(spark, data_dir).brands.orderBy("position")
    return _write(brands, output_path(spark, "brand_rank", out_dir)).orderBy("position")


def apply_rank_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance rank after hand-set overrides."""
    p = Pipeline(spark, data_dir)
    return adjust.apply_rank_overrides(p.combined, p.table("rank_overrides"))


def clamp_to_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance rank pulled to within one of the brand's level."""
    p = Pipeline(spark, data_dir)
    return adjust.clamp_to_brand(p.combined, p.brands)


def rank_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose final rank differs from the unadjusted one, with the cause."""
    return adjust.rank_changes(Pipeline(spark, data_dir).adjusted)


def rank_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per final rank within each city and category."""
    return adjust.rank_tier_summary(Pipeline(spark, data_dir).adjusted)


def _family(p: Pipeline) -> DataFrame:
    c = p.combined
    child = c.select(F.col("poi_id").alias("child_id"), F.col("category").alias("child_category"),
                     F.col("rank").alias("child_rank"), F.col("weighted_score").alias("child_weighted_score"))
    parent = c.select(F.col("poi_id").alias("parent_id"), F.col("category").alias("parent_category"),
                      F.col("rank").alias("parent_rank"), F.col("weighted_score").alias("parent_weighted_score"))
    return p.links.select("child_id", "parent_id").join(large(child), "child_id").join(large(parent), "parent_id")


def family_rank_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parent and child ranks of linked places of one category; written to ``family_pairs``."""
    p = Pipeline(spark, data_dir)
    fam = _family(p).where(F.col("child_category") == F.col("parent_category"))
    names_ = p.places.select("poi_id", "name", "city")
    out = (fam.join(large(names_.select(F.col("poi_id").alias("parent_id"), F.col("name").alias("parent_name"),
                                  "city")), "parent_id")
           .join(large(names_.select(F.col("poi_id").alias("child_id"), F.col("name").alias("child_name"))), "child_id")
           .select("parent_id", "parent_name", "child_id", "child_name", "city",
                   F.col("parent_category").alias("category"), "parent_rank", "child_rank"))
    return _write(out, output_path(spark, "family_pairs", out_dir))


def family_rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linked parent and child with ranks, tag scores, keywords and weighted scores."""
    p = Pipeline(spark, data_dir)
    s = p.scores.select("poi_id", "s_tag")
    kw = p.places.select("poi_id", "keywords")
    return (_family(p)
            .join(large(s.select(F.col("poi_id").alias("parent_id"), F.col("s_tag").alias("parent_tag_score"))), "parent_id")
            .join(large(s.select(F.col("poi_id").alias("child_id"), F.col("s_tag").alias("child_tag_score"))), "child_id")
            .join(large(kw.select(F.col("poi_id").alias("parent_id"), F.col("keywords").alias("parent_keywords"))),
                  "parent_id")
            .join(large(kw.select(F.col("poi_id").alias("child_id"), F.col("keywords").alias("child_keywords"))),
                  "child_id")
            .select("parent_id", "child_id", "parent_category", "child_category", "parent_rank", "child_rank",
                    "parent_weighted_score", "child_weighted_score", "parent_tag_score", "child_tag_score",
                    "parent_keywords", "child_keywords"))


def brand_city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand levels per city beside the brand's overall level."""
    p = Pipeline(spark, data_dir)
    return adjust.brand_city_levels(p.importance, p.scores, p.brands)


def family_rank_inversions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Same-category parent-child pairs where the child outranks the parent."""
    pairs = family_rank_pairs(spark, data_dir, out_dir)
    return (pairs.where(F.col("child_rank") > F.col("parent_rank"))
            .select("parent_id", "child_id", "city", "category", "parent_rank", "child_rank",
                    (F.col("child_rank") - F.col("parent_rank")).cast("int").alias("gap")))


# -- whole pipeline ------------------------------------------------------------

FINAL_COLUMNS = ["poi_id", "city", "category", "brand", "rank", "override_rank", "level", "final_rank",
                 ]


def ranking_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the full ranking of one data folder, apart from other data and from single jobs."""
    return f"{output_root(spark)}/ranking-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


RERANK_CITY = "运陵市"


# -- published ranks -------------------------------------------------------------


PUBLISHED = T.StructType([T.StructField(n, T.StringType()) for n in ("poi_id", "city", "category")])


# -- exports ---------------------------------------------------------------------

EXPORT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("name", T.StringType()), ("poi_id", T.StringType()), ("point", T.StringType()),
    ("city", T.StringType()), ("category", T.StringType()), ("sub_category", T.StringType()),
    ("brand", T.StringType()), ("keywords", T.StringType()), ("comment_count", T.LongType()),
    ("price", T.LongType()), ("grade", T.LongType()), ("guid", T.StringType()), ("alias", T.StringType())]])


def plain_decimal(name: str) -> Column:
    """A number as text without exponent or trailing zeros."""
    return F.regexp_replace(F.col(name).cast("decimal(38,9)").cast("string"), r"\.?0+$", "")


def export_poi_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place table as gzip GB18030 tab-separated text; read back with the schema."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"))
    point = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
                   F.concat_ws(",", plain_decimal("x"), plain_decimal("y")))
    rows = places.select("name", "poi_id", point.alias("point"), "city", "category", "sub_category", "brand",
                         "keywords", "comment_count", "price", "grade", "guid", "alias")
    path = output_path(spark, "exports/poi_tsv", out_dir)
    encoded_text.write_encoded_table(rows, path)
    return encoded_text.read_encoded_table(spark, path, EXPORT_SCHEMA)


# Reference SQL (DuckDB): the round trip returns the search_hits rows as they are.
SEARCH_HITS_SQL = "SELECT poi_id, hit_count FROM search_hits"


def read_encoded_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search hits round-tripped through GB18030 tab-separated text."""
    path = output_path(spark, "exports/search_hits_tsv", out_dir)
    encoded_text.write_encoded_table(read_table(spark, data_dir, "search_hits"), path, compression=None)
    return encoded_text.read_encoded_table(spark, path, SCHEMAS["search_hits"])


# -- text ------------------------------------------------------------------------

def city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Romanized keys of the city and category names."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    return names.city_keys(places, read_table(spark, data_dir, "char_readings"))


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names in simplified script, half width and ASCII brackets."""
    places = place_feed.ingest_places(read_table(spark, data_dir, "place_xml"), reviews=False)
    return names.normalize_place_names(places, read_table(spark, data_dir, "script_pairs"))


# -- streams ---------------------------------------------------------------------
