"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python."""

import re

import pytest

from placerank.operators import spatial
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
TABLES = ["mention_pairs", "footprints", "popularity", "area_totals", "features"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipe(spark, small_dir):
    return Pipeline(spark, small_dir, materialize_shared=False)


@pytest.mark.parametrize("table", TABLES)
def test_no_forbidden_operators(pipe, table):
    text = plan_text(getattr(pipe, table))
    for op in FORBIDDEN:
        assert op not in text, (table, op)


@pytest.mark.parametrize("table", TABLES)
def test_only_lookup_tables_are_broadcast(pipe, table):
    joins = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan_text(getattr(pipe, table)))
    keys = {tuple(dict.fromkeys(re.findall(r"(\w+)#", own))) for own in joins}
    assert keys <= {("category", "sub_category"), ("city",)}


def test_neighbour_jobs_are_equi_joins(spark, small_dir, pipe):
    for df in (q.neighbor_pairs(spark, small_dir), q.neighbor_counts(spark, small_dir),
               spatial.points_in_areas(pipe.areas, pipe.table("gps_traffic"))):
        text = plan_text(df)
        assert not any(op in text for op in FORBIDDEN)


def test_scan_prunes_columns(spark, small_dir):
    text = plan_text(q.gps_cell_counts(spark, small_dir))
    assert "ReadSchema: struct<point:string,gps_count:bigint>" in text
