"""Jobs that keep the inputs in order: accounting, duplicate places, renewed clicks, unmapped traffic, learnt weights."""

import math
import random
from collections import Counter

import numpy as np

from placerank.operators.calibration import calibrate_weights, fit_weights
from placerank.operators.duplicates import merge_duplicates
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline


def test_every_input_row_has_one_fate(spark, data_dir):
    p = Pipeline(spark, data_dir)
    got = {(r.input_table, r.fate): r.row_count for r in q.account_for_inputs(spark, data_dir).collect()}
    for table in {t for t, _ in got}:
        assert sum(n for (t, _), n in got.items() if t == table) == p.table(table).count(), table
    places = {r.poi_id for r in p.places.select("poi_id").collect()}
    assert got["place_xml", "used"] == len(places)
    assert got["place_xml", "malformed"] == q.malformed_place_lines(spark, data_dir).count()
    assert got["area_xml", "used"] == p.areas.count()
    assert got["place_edges", "used"] == p.links.count()
    for table, value in [("search_hits", "hit_count"), ("rank_overrides", "override_rank")]:
        want = Counter("unknown place" if r.poi_id not in places else "no value" if r[value] is None else "used"
                       for r in p.table(table).collect())
        assert {f: n for (t, f), n in got.items() if t == table} == dict(want)

    def usable(r):
        try:
            x, y = map(float, (r.point or "").split(","))
        except ValueError:
            return False
        return math.isfinite(x) and math.isfinite(y) and r.gps_count is not None

    want = Counter("used" if usable(r) else "unusable" for r in p.table("gps_traffic").collect())
    assert {f: n for (t, f), n in got.items() if t == "gps_traffic"} == dict(want)


def test_merged_places_form_chains(spark):
    # Made-up places about 90 projected units apart, under 100 m on the ground at this latitude.
    x, y = 12_946_000.0, 4_798_000.0
    rows = [("c", 1, 5, "甲", "馆", x, y), ("b", 0, 9, "甲", " 馆　", x + 90, y), ("a", 2, 1, "甲", "館", x + 180, y),
            ("d", 0, 1, "甲", "馆", x + 5000, y), ("e", 0, 2, "乙", "馆", x, y), ("f", 0, 3, "甲", "", x, y), ("g", 0, 4, "甲", "", x, y),
            ("h", 0, 6, "甲", None, x, y), ("i", 0, 7, "甲", "馆", None, None), ("j", 0, 8, None, "馆", x, y)]
    rows += [(f"k{i:03}", 1, 100 + i, "丙", "同", x, y) for i in range(300)]
    df = spark.createDataFrame(rows, "poi_id string, _rank int, _line long, city string, name string, x double, y double")
    got = {r.poi_id: (r.kept_id, r.group_size) for r in merge_duplicates(df, "館", "馆").collect()}
    want = {i: (i, 1) for i in "defghij"} | {i: ("b", 3) for i in "abc"} | {f"k{i:03}": ("k000", 300) for i in range(300)}
    assert got == want


def test_fitted_weights_are_the_best(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 8, (400, 12))
    scores[:, 4] = scores[:, 3]
    scores[:, 5] = 2
    ranks = np.clip(np.round(0.4 * scores[:, 0] - 0.3 * scores[:, 1] + 0.2 * scores[:, 3] + rng.normal(1, 0.5, 400)), 0, 6).astype(int)
    rows = [(f"p{i}", "店", s.tolist()) for i, s in enumerate(scores)]
    hand = [(f"p{i}", int(r)) for i, r in enumerate(ranks)]
    got = calibrate_weights(spark.createDataFrame(rows, "poi_id string, category string, scores array<int>"),
                            spark.createDataFrame(hand, "poi_id string, override_rank int")).collect()
    used = (ranks >= 1) & (ranks <= 5)
    a, b = scores[used].astype(float), ranks[used].astype(float)
    (row,) = got
    weights = np.array(row.weights)
    errors = row.intercept + a @ weights - b
    assert row.places == used.sum() and (weights >= 0).all() and abs(np.sqrt((errors**2).mean()) - row.rmse) < 1e-6
    # At the best fit no weight can move inwards to lower the error, and those above 0 have no slope.
    slope = (a - a.mean(0)).T @ errors / len(b)
    assert abs(errors.mean()) < 1e-6 and (slope > -1e-4).all() and (np.abs(slope[weights > 0]) < 1e-4).all()


def test_one_place_is_fitted_by_the_intercept():
    v = np.array([1.0] * 12 + [4.0])
    weights, intercept, error = fit_weights(1, v, np.outer(v, v))
    assert not weights.any() and intercept == 4 and error == 0
