"""The ranking pipeline as lazily built DataFrames.

``Pipeline(spark, data_dir)`` exposes every intermediate table of the ranking
(places, links, structure, mentions, popularity, features, scores, weighted
scores, ranks, brand table, final ranks) as properties.  Each is built once per
pipeline object.  Tables that feed several branches (places, features,
scores, importance ranks) are written to the checkpoint folder and read back,
so later stages start from files rather than from the raw feeds, and the
k-means stage runs once per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placerank.operators import adjust, features, hierarchy, neighbors, ranking, scoring, spatial
from placerank.operators.util import large
from placerank.session import materialize
from placerank.sources import place_feed
from placerank.sources.tables import read_table


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, materialize_shared: bool = True, reviews: bool = True):
        """``reviews`` tells whether places carry what is read from their reviews; features and all after them need it."""
        self.spark = spark
        self.data_dir = data_dir
        self._share = materialize_shared
        self._reviews = reviews

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.spark) if self._share else df

    # -- ingestion ---------------------------------------------------------
    @cached_property
    def places(self) -> DataFrame:
        return self._shared(place_feed.ingest_places(self.table("place_xml"), self._reviews))

    @cached_property
    def areas(self) -> DataFrame:
        return self._shared(spatial.parse_areas(self.table("area_xml")))

    # -- hierarchy ---------------------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return self._shared(hierarchy.resolve_hierarchy(self.places, self.table("place_edges")))

    @cached_property
    def structure(self) -> DataFrame:
        return hierarchy.structure_stats(self.places, self.links)

    @cached_property
    def child_boxes(self) -> DataFrame:
        return hierarchy.children_bounds(self.places, self.links)

    # -- mentions ----------------------------------------------------------
    @cached_property
    def mention_pairs(self) -> DataFrame:
        return neighbors.mention_pairs(self.places)

    @cached_property
    def mentions(self) -> DataFrame:
        return neighbors.mention_counts(self.places, self.mention_pairs)

    # -- footprints and traffic --------------------------------------------
    @cached_property
    def gps_cells(self) -> DataFrame:
        return spatial.gps_cell_counts(self.table("gps_traffic"), spatial.POI_CELL)

    @cached_property
    def squares(self) -> DataFrame:
        return spatial.category_footprints(self.places, self.table("category_radii"))

    @cached_property
    def area_links(self) -> DataFrame:
        return spatial.area_place_links(self.areas)

    @cached_property
    def area_runs(self) -> DataFrame:
        return self._shared(spatial.raster_runs(self.areas, spatial.POI_CELL))

    @cached_property
    def area_cells(self) -> DataFrame:
        return spatial.run_cells(self.area_runs)

    @cached_property
    def footprints(self) -> DataFrame:
        return spatial.choose_footprints(self.squares, self.area_links, self.area_cells, self.child_boxes)

    @cached_property
    def popularity(self) -> DataFrame:
        return spatial.footprint_traffic(self.squares, self.area_links, self.area_runs, self.child_boxes, self.gps_cells)

    @cached_property
    def area_totals(self) -> DataFrame:
        cells = spatial.gps_cell_counts(self.table("gps_traffic"), spatial.AREA_CELL)
        totals = spatial.run_traffic(self._shared(spatial.raster_runs(self.areas, spatial.AREA_CELL)), cells)
        return self._shared(totals.join(large(self.areas.select("area_id", "name", "city", "category", "sub_category", "wkt")),
                           "area_id").select("area_id", "name", "city", "category", "sub_category", "wkt",
                                             "gps_count"))

    # -- features and scores ------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return self._shared(features.combine_features(
            self.places, self.mentions, self.structure, self.popularity, self.table("search_hits")))

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("score_rules")

    @cached_property
    def scores(self) -> DataFrame:
        scoring.require_valid_rules(self.rules)
        return self._shared(scoring.score_features(self.features, self.rules))

    @cached_property
    def weighted(self) -> DataFrame:
        return scoring.weighted_scores(self.scores, self.table("category_weights"))

    # -- ranks ---------------------------------------------------------------
    @cached_property
    def importance_labels(self) -> DataFrame:
        return self._shared(ranking.importance_labels(self.weighted))

    @cached_property
    def importance(self) -> DataFrame:
        return self.importance_labels.select("poi_id", "city", "category", "weighted_score", "rank")

    @cached_property
    def hot(self) -> DataFrame:
        return ranking.hot_rank(self.scores)

    @cached_property
    def hit(self) -> DataFrame:
        return ranking.hit_rank(self.scores)

    @cached_property
    def combined(self) -> DataFrame:
        return self._shared(ranking.combine_ranks(self.scores, self.importance, self.hot, self.hit))

    @cached_property
    def brands(self) -> DataFrame:
        return adjust.brand_rank(self.importance, self.scores)

    @cached_property
    def adjusted(self) -> DataFrame:
        return adjust.adjust_ranks(self.combined, self.table("rank_overrides"), self.brands)
