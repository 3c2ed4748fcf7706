"""Spark jobs against reference SQL run in DuckDB."""

import pytest

from placerank.operators import hierarchy, scoring, spatial
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline
from placerank.sources.tables import table_path

from compare import assert_same_rows, duck, rows_of, sql_rows


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, data_dir)


@pytest.fixture(scope="module")
def con(pipe, data_dir):
    tables = {t: table_path(data_dir, t) for t in
              ["gps_traffic", "place_edges", "category_radii", "score_rules", "category_weights", "search_hits"]}
    tables["places"] = pipe.places.toPandas()
    tables["links"] = pipe.links.toPandas()
    return duck(tables)


def check(df, con, sql, digits=6):
    cols = df.columns
    assert_same_rows(rows_of(df, cols), sql_rows(con, sql, cols), digits)


def test_resolved_hierarchy(pipe, con):
    check(pipe.links, con, hierarchy.RESOLVED_HIERARCHY_SQL)


def test_structure_stats(pipe, con):
    check(pipe.structure, con, hierarchy.STRUCTURE_STATS_SQL)


def test_children_bounds(pipe, con):
    check(pipe.child_boxes, con, hierarchy.CHILDREN_BOUNDS_SQL)


def test_gps_cell_counts(spark, data_dir, con):
    check(q.gps_cell_counts(spark, data_dir), con, spatial.GPS_CELL_COUNTS_SQL)


def test_category_footprints_and_cells(pipe, con):
    check(pipe.squares, con, spatial.CATEGORY_FOOTPRINTS_SQL)
    con.register("boxes", pipe.squares.toPandas())
    check(spatial.cover_cells(pipe.squares), con, spatial.COVER_CELLS_SQL)


def test_gps_popularity(pipe, con):
    con.register("cells", pipe.footprints.toPandas())
    con.register("gps_cells", pipe.gps_cells.toPandas())
    check(pipe.popularity, con, spatial.FOOTPRINT_TRAFFIC_SQL)


def test_parse_rules_and_weights(spark, data_dir, con):
    check(q.parse_score_rules(spark, data_dir), con, scoring.PARSE_SCORE_RULES_SQL)
    check(q.parse_category_weights(spark, data_dir), con, scoring.PARSE_CATEGORY_WEIGHTS_SQL)


def test_read_encoded_tsv_round_trip(spark, data_dir, con):
    check(q.read_encoded_tsv(spark, data_dir), con, q.SEARCH_HITS_SQL)
