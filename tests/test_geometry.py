"""Grid joins, mentions and polygon rasters against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placerank.functions import geo
from placerank.operators import neighbors, spatial
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline

A, B = 6378206.4, 6356583.8
E = math.sqrt(1 - B * B / (A * A))
R = 6370996.81


def inverse_lat(y):
    """Latitude by fixed-point iteration (independent of the library's series)."""
    t = math.exp(-y / A)
    lat = math.pi / 2 - 2 * math.atan(t)
    for _ in range(50):
        es = E * math.sin(lat)
        lat = math.pi / 2 - 2 * math.atan(t * ((1 - es) / (1 + es)) ** (E / 2))
    return lat


def forward_y(lat):
    s = math.sin(lat)
    return A * (math.atanh(s) - E * math.atanh(E * s))


def dist(p, q_):
    if p == q_:
        return 0.0
    (lo1, la1), (lo2, la2) = p, q_
    c = math.sin(la1) * math.sin(la2) + math.cos(la1) * math.cos(la2) * math.cos(lo2 - lo1)
    return R * math.acos(max(-1.0, min(1.0, c)))


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, data_dir)


@pytest.fixture(scope="module")
def located(pipe):
    rows = pipe.places.where("x is not null and y is not null").collect()
    return [(r.poi_id, r.city, r.name, r.alias, r.sub_category, (r.x / A, inverse_lat(r.y))) for r in rows]


def test_reproject_round_trip(spark, data_dir, located):
    got = {r.poi_id: r for r in q.reproject_points(spark, data_dir).collect()}
    assert len(got) == len(located)
    for pid, *_, (lon, lat) in located:
        assert abs(got[pid].lon - math.degrees(lon)) < 1e-6
        assert abs(got[pid].lat - math.degrees(lat)) < 1e-6
        assert abs(forward_y(math.radians(got[pid].lat)) - forward_y(lat)) < 0.1


def _pairs_within(located, radius):
    by_city = {}
    for row in located:
        by_city.setdefault(row[1], []).append(row)
    out = {}
    for rows in by_city.values():
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                d = dist(a[5], b[5])
                if d <= radius:
                    out[tuple(sorted((a[0], b[0])))] = d
    return out


def test_neighbor_pairs_equal_brute_force(spark, data_dir, located):
    expected = _pairs_within(located, 100.0)
    got = {(r.a_id, r.b_id): r.distance_m for r in q.neighbor_pairs(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, d in expected.items():
        assert abs(got[k] - d) < 0.05  # acos near 1 limits the formula to centimetres


def test_neighbor_counts_equal_brute_force(spark, data_dir, located):
    pairs = _pairs_within(located, 500.0)
    counts = {row[0]: 0 for row in located}
    for a, b in pairs:
        counts[a] += 1
        counts[b] += 1
    got = {r.poi_id: r.neighbor_count for r in q.neighbor_counts(spark, data_dir).collect()}
    assert got == counts


def _m(p, t):
    return bool(p) and bool(t) and p in t and not t.endswith(p)


def test_mention_pairs_equal_brute_force(pipe, located):
    expected = set()
    for a in located:
        for b in located:
            if a[1] != b[1] or a[2] == b[2] or dist(a[5], b[5]) > 5000:
                continue
            ok = _m(a[2], b[2]) or (b[3] is not None and _m(a[2], b[3])) or (
                b[3] is None and a[3] is not None and a[4] not in ("地铁站出入口", "公交线路")
                and _m(a[3], b[2]))
            if ok:
                expected.add((a[0], b[0]))
    got = {(r.poi_id, r.by_id) for r in pipe.mention_pairs.collect()}
    assert got == expected
    counts = {r.poi_id: r for r in pipe.mentions.collect()}
    names = {row[0]: row[2] for row in located}
    for pid in {a for a, _ in expected}:
        bys = sorted(names[b] for a, b in expected if a == pid)
        assert counts[pid].mention_count == len(bys)
        assert counts[pid].mentioned_by == bys


def test_mentions_handmade(spark):
    # Made-up places: a temple, a shop named after it, and one whose name ends with it.
    rows = [("1", "寺", "c", 12940000.0, 4820000.0, "林福寺", None),
            ("2", "店", "c", 12940100.0, 4820000.0, "林福寺商店", None),
            ("3", "店", "c", 12940200.0, 4820000.0, "老林福寺", None),
            ("4", "店", "c", 12950000.0, 4820000.0, "林福寺小吃", None),
            ("5", "站", "c", 12940300.0, 4820000.0, "大门站", "林福"),
            ("6", "店", "d", 12940100.0, 4820000.0, "林福寺饭店", None)]
    df = spark.createDataFrame(rows, "poi_id string, sub_category string, city string, x double, y double, "
                                     "name string, alias string")
    got = {(r.poi_id, r.by_id) for r in neighbors.mention_pairs(df).collect()}
    # 2 mentions 1 (contains, not at the end); 3 ends with it; 4 is 10 km away;
    # 6 is in another city; 5's alias is found inside the names of 1, 2 and 3.
    assert got == {("1", "2"), ("5", "1"), ("5", "2"), ("5", "3")}


def _inside(px, py, rings):
    eps = 1e-7
    crossings = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            length = math.hypot(x2 - x1, y2 - y1)
            if (abs(cross) <= eps * max(length, 1.0) and min(x1, x2) - eps <= px <= max(x1, x2) + eps
                    and min(y1, y2) - eps <= py <= max(y1, y2) + eps):
                return False
            if (y1 > py) != (y2 > py):
                xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                if px < xc:
                    crossings += 1
    return crossings % 2 == 1


def _raster(parts, step):
    pts = [p for part in parts for ring in part for p in ring]
    x0, y0 = min(p[0] for p in pts), min(p[1] for p in pts)
    x1, y1 = max(p[0] for p in pts), max(p[1] for p in pts)
    cells = set()
    j = 0
    while y0 + step * j < y1:
        py = y0 + step * j
        i = 0
        while x0 + step * i < x1:
            px = x0 + step * i
            if any(_inside(px, py, part) for part in parts):
                cells.add((math.floor(px / step), math.floor(py / step)))
            i += 1
        j += 1
    return cells


def test_rasterize_equals_brute_force(pipe):
    areas = pipe.areas.select("area_id", "parts").collect()
    expected = set()
    for a in areas:
        parts = [[[(p.x, p.y) for p in ring] for ring in part] for part in a.parts]
        expected |= {(a.area_id, cx, cy) for cx, cy in _raster(parts, 50.0)}
    got = {(r.area_id, r.cx, r.cy) for r in pipe.area_cells.collect()}
    assert got == expected


def test_rasterize_holes_edges_and_multipolygons(spark):
    # Made-up area lines: a square with a hole, a two-part polygon, a cut-off text.
    lines = [
        (1, "<POI><DATAID>A1</DATAID><SRC_TYPE>地名;;地名</SRC_TYPE><GEOMETRY>POLYGON ((0 0, 200 0, 200 200, "
            "0 200, 0 0), (50 50, 150 50, 150 150, 50 150, 50 50))</GEOMETRY></POI>"),
        (2, "<POI><DATAID>A2</DATAID><GEOMETRY>MULTIPOLYGON (((0 0, 60 0, 60 60, 0 60, 0 0)), "
            "((100 0, 160 0, 160 60, 100 60, 100 0)))</GEOMETRY></POI>"),
        (3, "<POI><DATAID>A3</DATAID><GEOMETRY>POLYGON ((0 0, 10 0, 10</GEOMETRY></POI>"),
        (4, "<POI><DATAID>A4</DATAID><GEOMETRY>POLYGON EMPTY</GEOMETRY></POI>"),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    areas = spatial.parse_areas(df)
    assert {r.area_id for r in areas.collect()} == {"1_A1", "1_A2"}
    got = {(r.area_id, r.cx, r.cy) for r in spatial.rasterize(areas, 50.0).collect()}
    # A1 samples at 0/50/100/150: (0,*) and (*,0) lie on the outer edges; (50..150, 50..150)
    # lie on or inside the hole, except none; so only ring samples strictly between remain.
    exp1 = {("1_A1", cx, cy) for cx, cy in _raster(
        [[[(0, 0), (200, 0), (200, 200), (0, 200), (0, 0)], [(50, 50), (150, 50), (150, 150), (50, 150), (50, 50)]]],
        50.0)}
    exp2 = {("1_A2", cx, cy) for cx, cy in _raster(
        [[[(0, 0), (60, 0), (60, 60), (0, 60), (0, 0)]], [[(100, 0), (160, 0), (160, 60), (100, 60), (100, 0)]]],
        50.0)}
    assert got == exp1 | exp2
    assert ("1_A2", 1, 1) in got and ("1_A1", 0, 0) not in got


def _area_rows(spark, *shapes):
    """Area feed lines made up for a test, one per WKT text."""
    lines = [(i, f"<POI><DATAID>A{i}</DATAID><SRC_NAME>n</SRC_NAME><SRC_CITY>c</SRC_CITY><SRC_TYPE>a;;b</SRC_TYPE>"
                 f"<KEYWORDS></KEYWORDS><GEOMETRY>{w}</GEOMETRY></POI>") for i, w in enumerate(shapes)]
    return spatial.parse_areas(spark.createDataFrame(lines, "line_id long, line string"))


def test_part_that_ends_on_a_lattice_row(spark):
    # The upper side of the lower part lies on the lattice row at y = 100.
    areas = _area_rows(spark, "MULTIPOLYGON (((0 0, 200 0, 100 100, 0 0)), ((0 300, 200 300, 200 500, 0 500, 0 300)))")
    got = {(r.cx, r.cy) for r in spatial.rasterize(areas, 50.0).collect()}
    assert got == {(2, 1)} | {(x, y) for x in (1, 2, 3) for y in (7, 8, 9)}


def test_polygon_of_very_many_points(spark):
    n = 20_000
    ring = [(1000 * math.cos(2 * math.pi * i / n), 1000 * math.sin(2 * math.pi * i / n)) for i in range(n)]
    text = ", ".join(f"{x:.6f} {y:.6f}" for x, y in [*ring, ring[0]])
    areas = _area_rows(spark, f"POLYGON (({text}))", f"POLYGON (({text}", "POLYGON EMPTY", "POLYGON ((1 2, 3 x, 5 6, 1 2))")
    row, = areas.collect()
    assert row.area_id == "1_A0" and len(row.parts[0][0]) == n + 1
    cells = spatial.rasterize(areas, 50.0).count()
    assert abs(cells * 2500 - math.pi * 1e6) < 0.05 * math.pi * 1e6


def test_area_token_must_close(spark):
    df = spark.createDataFrame([("a", "c", "$$POI:12-x$$", "w"), ("b", "c", "$$POI:13-x", "w")], "area_id string, category string, keywords string, wkt string")
    assert [r.poi_id for r in spatial.area_place_links(df).collect()] == ["1_12"]


def test_points_in_areas_equal_brute_force(spark, data_dir, pipe):
    areas = [(a.area_id, [[[(p.x, p.y) for p in ring] for ring in part] for part in a.parts])
             for a in pipe.areas.select("area_id", "parts").collect()]
    pts = spatial.gps_points(pipe.table("gps_traffic")).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gps_count").alias("s")).collect()
    expected = {}
    for aid, parts in areas:
        xs = [p[0] for part in parts for ring in part for p in ring]
        ys = [p[1] for part in parts for ring in part for p in ring]
        for p in pts:
            if min(xs) < p.x < max(xs) and min(ys) < p.y < max(ys):
                if any(_inside(p.x, p.y, part) for part in parts):
                    n, s = expected.get(aid, (0, 0))
                    expected[aid] = (n + p.n, s + p.s)
    got = {r.area_id: (r.point_rows, r.gps_count) for r in q.points_in_areas(spark, data_dir).collect()}
    assert got == expected


def test_family_distances(spark, data_dir, located):
    pts = {row[0]: row[5] for row in located}
    got = q.family_distances(spark, data_dir).collect()
    assert got
    for r in got:
        assert abs(r.distance_m - dist(pts[r.child_id], pts[r.parent_id])) < 0.05


def test_radius_bounds_contain_the_circle(spark, data_dir, located):
    got = {r.poi_id: r for r in q.radius_bounds(spark, data_dir).collect()}
    for pid, *_, (lon, lat) in located[:200]:
        b = got[pid]
        for k in range(16):
            ang = 2 * math.pi * k / 16
            # a point 4,999 m away in direction ang
            d = 4999.0 / R
            la2 = math.asin(math.sin(lat) * math.cos(d) + math.cos(lat) * math.sin(d) * math.cos(ang))
            lo2 = lon + math.atan2(math.sin(ang) * math.sin(d) * math.cos(lat),
                                   math.cos(d) - math.sin(lat) * math.sin(la2))
            assert b.lat_min <= math.degrees(la2) <= b.lat_max
            assert b.lon_min <= math.degrees(lo2) <= b.lon_max


def test_footprint_choice_order(pipe):
    squares = {r.poi_id: r for r in pipe.squares.collect()}
    rasterized = {r.area_id for r in pipe.area_cells.select("area_id").distinct().collect()}
    linked = {r.poi_id: r.area_id for r in pipe.area_links.collect()}
    kids = {r.poi_id for r in pipe.child_boxes.collect()}
    kinds = {}
    for r in pipe.footprints.select("poi_id", "kind").distinct().collect():
        assert kinds.setdefault(r.poi_id, r.kind) == r.kind
    assert set(kinds) == set(squares)
    for pid in squares:
        if linked.get(pid) in rasterized:
            expected = "polygon"
        elif pid in kids:
            expected = "children"
        else:
            expected = "square"
        assert kinds[pid] == expected, pid


def test_area_totals_equal_listed_cells(pipe):
    traffic = {(r.cx, r.cy): r.gps_count for r in spatial.gps_cell_counts(pipe.table("gps_traffic"), 10).collect()}
    want = {}
    for r in spatial.rasterize(pipe.areas, 10).distinct().collect():
        want[r.area_id] = want.get(r.area_id, 0) + traffic.get((r.cx, r.cy), 0)
    assert {r.area_id: r.gps_count for r in pipe.area_totals.collect()} == want and any(want.values())


def test_box_traffic_at_every_width(spark):
    # Made-up traffic cells and boxes from a single cell to thousands of cells wide.
    rng = random.Random(2)
    cells = {(int(rng.gauss(0, s)), int(rng.gauss(0, s))): rng.randint(0, 9) for s in (5, 50, 500, 5000) for _ in range(300)}
    boxes = []
    for i, side in enumerate([0, 300, 390, 410, 3190, 3210, 25_590, 25_610, 204_790, 204_810, 600_000] * 4):
        x, y = rng.gauss(-side / 2, 100), rng.gauss(-side / 2, 100)
        boxes.append((f"p{i}", x, x + side, y, y + side / (1 + i % 3)))
    got = spatial.box_traffic(spark.createDataFrame(boxes, "poi_id string, xmin double, xmax double, ymin double, ymax double"),
                              spark.createDataFrame([(*c, n) for c, n in cells.items()], "cx long, cy long, gps_count long"))
    want = {i: sum(n for (cx, cy), n in cells.items() if x1 // 50 <= cx <= x2 // 50 and y1 // 50 <= cy <= y2 // 50)
            for i, x1, x2, y1, y2 in boxes}
    assert {r.poi_id: r.hot_count for r in got.collect()} == want


def test_only_finite_decimal_points_are_used(spark):
    # Made-up points, each on its own.
    good = ["1,2", " 1.5 , -2 ", "+.5,1e2", "0,0."]
    bad = ["12.5d,3f", "0x1p3,2", "NaN,1", "Infinity,1", "1,2,3", "1", "", "1;2", "1e999,1", ",", "1,\t2", None]
    rows = spark.createDataFrame([(p, 1) for p in good + bad] + [("5,5", None)], "point string, gps_count long")
    assert spatial.gps_points(rows).count() == len(good)
