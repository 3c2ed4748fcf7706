"""Jobs on final ranks, the override log and searches, against plain Python over small made-up tables."""

import datetime as dt
import random

from placerank.operators import hierarchy, spatial

RANKED = "poi_id string, city string, final_rank int, hot_rank int, hit_rank int"


def random_ranks(rng, n):
    return [(f"p{i}", rng.choice(["a", "b", None]), rng.randint(1, 5), rng.randint(1, 3), rng.randint(1, 3)) for i in range(n)]


def test_proposed_links_close_no_loop(spark):
    # A chain t > c1 > c2 > ... > c9, a loop l1 > l2 > l1 with m below it, and two free places f and g.
    parents = {"c1": "t"} | {f"c{i}": f"c{i - 1}" for i in range(2, 10)} | {"l1": "l2", "l2": "l1", "m": "l1"}
    links = spark.createDataFrame(list(parents.items()), "child_id string, parent_id string")
    tops = {r.poi_id: r.top_id for r in hierarchy.top_ancestors(links).collect()}
    assert tops == {f"c{i}": "t" for i in range(1, 10)}
    inside = [("t", "c9"), ("t", "m"), ("c3", "f"), ("f", "g"), ("g", "f"), ("f", "c9"), ("f", "gone")]
    places = spark.createDataFrame([(p,) for p in {*parents, "t", "f", "g"}], "poi_id string")
    got = hierarchy.propose_parent_links(spark.createDataFrame([(*p, "1") for p in inside], "child_id string, parent_id string, area_id string"),
                                         places, links)
    assert {(r.child_id, r.parent_id) for r in got.collect()} == {("t", "m"), ("f", "g"), ("g", "f"), ("f", "c9")}


def test_places_inside_large_outlines(spark):
    # A square of 5,000 units with a hole of 1,500 and, as a second part, a small square far off.
    wkt = ("MULTIPOLYGON (((0 0, 5000 0, 5000 5000, 0 5000, 0 0), (1500 1500, 3000 1500, 3000 3000, 1500 3000, 1500 1500)),"
           " ((9000 0, 9100 0, 9100 100, 9000 100, 9000 0)))")
    rng = random.Random(7)
    points = [(f"p{i}", rng.uniform(-500, 9500), rng.uniform(-500, 5500)) for i in range(500)]
    points += [("edge", 0.0, 2500.0), ("corner", 5000.0, 5000.0), ("hole", 3000.0, 2000.0), ("far", 9050.0, 50.0), ("own", 4500.0, 4500.0), ("none", None, 1.0)]
    got = spatial.places_in_outlines(spark.createDataFrame(points, "poi_id string, x double, y double"),
                                     spark.createDataFrame([("own", "7", wkt)], "poi_id string, area_id string, wkt string")).collect()
    want = {i for i, x, y in points[:-2] if (0 < x < 5000 and 0 < y < 5000 and not (1500 <= x <= 3000 and 1500 <= y <= 3000))
            or (9000 < x < 9100 and 0 < y < 100)}
    assert {r.child_id for r in got} == want and len(got) == len(want)
    assert {(r.parent_id, r.area_id) for r in got} == {("own", "7")}
