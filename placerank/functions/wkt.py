"""Read WKT polygons into nested arrays with Spark regex functions.

A geometry becomes ``parts: array<array<array<struct<x,y>>>>`` (polygon parts,
their rings, ring points).  Text that is not a complete POLYGON or
MULTIPOLYGON (cut off, EMPTY, other types) gives null, so callers can drop it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT = rf"^{_NUM}\s+{_NUM}$"


def parse_parts(wkt: Column) -> Column:
    """Nested point arrays of a readable polygon; null otherwise.

    The text is split on its brackets and commas, and every point is checked by
    itself, so a polygon may have any number of points.
    """
    body = F.regexp_extract(wkt, r"(?is)^\s*(?:MULTI)?POLYGON\s*(\(.*\))\s*$", 1)
    tight = F.regexp_replace(body, r"\s*([(),])\s*", "$1")
    parts = F.when(wkt.rlike(r"(?i)^\s*MULTI"), tight).otherwise(F.concat(F.lit("("), tight, F.lit(")")))
    inner = F.when(parts.startswith("(((") & parts.endswith(")))"), F.substr(parts, F.lit(4), F.length(parts) - 6))
    points = F.transform(F.split(inner, r"\)\),\(\("), lambda part: F.transform(
        F.split(part, r"\),\("), lambda ring: F.split(ring, ",")))
    complete = F.forall(F.flatten(F.flatten(points)), lambda p: p.rlike(_POINT))

    def point(p):
        xy = F.split(p, r"\s+")
        return F.struct(xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y"))

    return F.when(complete, F.transform(points, lambda part: F.transform(part, lambda ring: F.transform(ring, point))))


def part_edges(parts: Column) -> Column:
    """Edges of every part: array (per part) of structs x1, y1, x2, y2.

    Each ring is closed implicitly (last point back to the first).
    """
    def ring_edges(ring):
        n = F.size(ring)
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
            ring[i]["x"].alias("x1"), ring[i]["y"].alias("y1"),
            ring[F.pmod(i + 1, n)]["x"].alias("x2"), ring[F.pmod(i + 1, n)]["y"].alias("y2")))

    return F.transform(parts, lambda part: F.flatten(F.transform(part, ring_edges)))


def bbox(parts: Column) -> tuple[Column, Column, Column, Column]:
    pts = F.flatten(F.flatten(parts))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


EDGE_EPS = 1e-7


def strictly_inside(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd test of one part: strictly inside, not on any edge."""
    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        xc = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return straddles & (px < xc)

    def on_edge(e):
        cross = ((e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"]))
        length = F.sqrt((e["x2"] - e["x1"]) ** 2 + (e["y2"] - e["y1"]) ** 2)
        near_line = F.abs(cross) <= F.lit(EDGE_EPS) * F.greatest(length, F.lit(1.0))
        in_box = ((px >= F.least(e["x1"], e["x2"]) - EDGE_EPS) & (px <= F.greatest(e["x1"], e["x2"]) + EDGE_EPS)
                  & (py >= F.least(e["y1"], e["y2"]) - EDGE_EPS) & (py <= F.greatest(e["y1"], e["y2"]) + EDGE_EPS))
        return near_line & in_box

    odd = F.size(F.filter(edges, crosses)) % 2 == 1
    return odd & ~F.exists(edges, on_edge)
