"""Declared schemas of the input tables and a reader that applies them.

Inputs are read with an explicit schema so that a changed file fails loudly
instead of being re-inferred, and so that Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SPEC_COLUMNS = [
    "mention_spec", "grade_spec", "comment_spec", "price_spec", "area_spec",
    "child_spec", "door_spec", "parking_spec", "scenery_spec", "building_spec",
]
WEIGHT_COLUMNS = [
    "w_category", "w_tag", "w_mention", "w_grade", "w_comment", "w_price",
    "w_area", "w_child", "w_door", "w_parking", "w_scenery", "w_building",
]

SCHEMAS: dict[str, T.StructType] = {
    "place_xml": _schema(("line_id", L), ("feed", S), ("line", S)),
    "area_xml": _schema(("line_id", L), ("line", S)),
    "place_edges": _schema(("edge_id", L), ("parent_guid", S), ("child_guid", S)),
    "gps_traffic": _schema(("point", S), ("gps_count", L)),
    "search_hits": _schema(("poi_id", S), ("hit_count", L)),
    "search_log": _schema(
        ("logged_at", T.TimestampType()), ("received_at", T.TimestampType()),
        ("source", S), ("before_text", S), ("candidate", S), ("after_text", S),
    ),
    "rank_overrides": _schema(
        ("poi_id", S), ("source", S), ("editor", S), ("note", S),
        ("edited_on", S), ("override_rank", I),
    ),
    "override_log": _schema(
        ("override_id", L), ("poi_id", S), ("override_rank", I),
        ("valid_from", T.TimestampType()), ("expires_at", T.TimestampType()),
    ),
    "ranking_runs": _schema(("run_id", L), ("started_at", T.TimestampType()), ("city", S)),
    "score_rules": _schema(
        ("category", S), ("sub_category", S), ("category_score", I), ("tag_spec", S),
        *[(c, S) for c in SPEC_COLUMNS],
    ),
    "category_weights": _schema(("category", S), ("note", S), *[(c, D) for c in WEIGHT_COLUMNS]),
    "category_radii": _schema(("category", S), ("sub_category", S), ("radius", I)),
    "char_readings": _schema(("ch", S), ("readings", T.ArrayType(S))),
    "script_pairs": _schema(("traditional", S), ("simplified", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
