"""Footprints, grid cells and polygon rasters, all as equi-joins on cells.

Range and polygon joins are rewritten as joins on integer grid cells
``(cx, cy) = (floor(x / s), floor(y / s))``, so Spark plans them as hash or
sort-merge joins instead of nested loops.  GPS rows are pre-aggregated per
cell (partial aggregation absorbs a hot point) before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.functions import wkt as W
from placerank.functions.text import split_type
from placerank.sources.place_feed import AREA_ELEMENTS, parse_lines
from placerank.operators.util import broadcast_if_small, large, spread
from placerank.session import materialize

POI_CELL = 50
AREA_CELL = 10


def cell_of(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(float(size))).cast("bigint")


# ---------------------------------------------------------------------------
# GPS traffic

def read_points(gps: DataFrame) -> DataFrame:
    """Every GPS row as x, y, gps_count and ``usable``.

    A row is usable when the point has exactly one comma, both sides (trimmed)
    read as finite decimal numbers, and the count is not null.
    """
    parts = F.split(F.col("point"), ",", -1)
    x = F.trim(F.get(parts, 0)).try_cast("double")
    y = F.trim(F.get(parts, 1)).try_cast("double")

    def finite(v):
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))

    # A cast also takes suffixes (1.5d), hexadecimal numbers and words.
    decimal = ~F.col("point").rlike(r"[^0-9eE+\-., ]")
    usable = decimal & (F.size(parts) == 2) & F.col("gps_count").isNotNull() & finite(x) & finite(y)
    return gps.select(x.alias("x"), y.alias("y"), "gps_count", F.coalesce(usable, F.lit(False)).alias("usable"))


def gps_points(gps: DataFrame) -> DataFrame:
    """Usable GPS rows as x, y, gps_count."""
    return read_points(gps).where("usable").drop("usable")


def gps_cell_counts(gps: DataFrame, cell: float = POI_CELL) -> DataFrame:
    """Rows and 64-bit traffic sum per grid cell."""
    pts = gps_points(gps)
    return (pts.groupBy(cell_of(F.col("x"), cell).alias("cx"), cell_of(F.col("y"), cell).alias("cy"))
            .agg(F.count(F.lit(1)).alias("gps_rows"), F.sum("gps_count").cast("bigint").alias("gps_count")))


# ---------------------------------------------------------------------------
# Boxes and the cells they touch

def category_footprints(places: DataFrame, radii: DataFrame) -> DataFrame:
    """Square footprint per place from its (category, sub_category) radius."""
    r = broadcast_if_small(radii.select("category", "sub_category", "radius").distinct(), 100_000)
    pts = places.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return (pts.join(r, ["category", "sub_category"])
            .select("poi_id", "radius",
                    (F.col("x") - F.col("radius")).alias("xmin"), (F.col("x") + F.col("radius")).alias("xmax"),
                    (F.col("y") - F.col("radius")).alias("ymin"), (F.col("y") + F.col("radius")).alias("ymax")))


def cover_cells(boxes: DataFrame, cell: float = POI_CELL, id_col: str = "poi_id") -> DataFrame:
    """Every cell a box touches, both ends inclusive."""
    xs = F.sequence(cell_of(F.col("xmin"), cell), cell_of(F.col("xmax"), cell))
    ys = F.sequence(cell_of(F.col("ymin"), cell), cell_of(F.col("ymax"), cell))
    return (boxes.select(id_col, F.explode(xs).alias("cx"), ys.alias("_ys"))
            .select(id_col, "cx", F.explode("_ys").alias("cy")))


# ---------------------------------------------------------------------------
# Area polygons

def read_areas(area_xml: DataFrame) -> DataFrame:
    """Every area line: whether it is well-formed, ids, attributes and polygon parts (null or empty without a polygon)."""
    parsed = parse_lines(area_xml, AREA_ELEMENTS)
    d = F.col("doc")

    def text(name):
        return F.coalesce(d[name], F.lit(""))

    cat, sub = split_type(text("SRC_TYPE"))
    wkt = text("GEOMETRY")
    return parsed.select(
        "line_id", "well_formed",
        F.concat(F.lit("1_"), text("DATAID")).alias("area_id"),
        text("SRC_NAME").alias("name"), text("SRC_CITY").alias("city"),
        cat.alias("category"), sub.alias("sub_category"),
        text("KEYWORDS").alias("keywords"),
        wkt.alias("wkt"), W.parse_parts(wkt).alias("parts"))


def parse_areas(area_xml: DataFrame) -> DataFrame:
    """Well-formed area lines with readable WKT: ids, attributes and parts."""
    return read_areas(area_xml).where("well_formed").where(
        F.col("parts").isNotNull() & (F.size("parts") > 0)).drop("well_formed")


def raster_runs(areas: DataFrame, step: float = POI_CELL) -> DataFrame:
    """The lattice samples strictly inside each area, as runs of grid cells.

    One row per run: area_id, multi (the area has several parts), the row cy, its
    first and last cell (lo, hi) and the cells between them to leave out (gaps).

    Samples sit at (xmin + step*i, ymin + step*j) from the area's own box.
    Edge crossings are computed once per lattice row and polygon part (an
    edge is exploded only over the rows it spans); each pair of crossings
    gives a run of sample indices, from which the few samples lying on an
    edge (a crossing point or a horizontal edge) are subtracted as small
    index sets.  Holes fall out of the even-odd pairing.  Step equals the
    cell size, so neighbouring samples lie in neighbouring cells and the runs of
    one part don't overlap; those of an area with several parts may.
    """
    xmin, _xmax, ymin, ymax = W.bbox(F.col("parts"))
    a = spread(areas).select("area_id", "parts", xmin.alias("x0"), ymin.alias("y0"), ymax.alias("ymax"),
                     (F.size("parts") > 1).alias("multi"))
    edges = (a.select("area_id", "x0", "y0", "ymax", "multi",
                      F.posexplode(W.part_edges(F.col("parts"))).alias("part", "edges"))
             .select("area_id", "x0", "y0", "ymax", "multi", "part", F.explode("edges").alias("e"))
             .select("area_id", "x0", "y0", "ymax", "multi", "part", "e.*"))
    s = F.lit(float(step))
    ylo, yhi = F.least("y1", "y2"), F.greatest("y1", "y2")
    j_lo = F.greatest(F.lit(0).cast("bigint"), F.ceil((ylo - F.col("y0")) / s).cast("bigint") - 1)
    j_hi = F.floor((yhi - F.col("y0")) / s).cast("bigint") + 1
    rows = (edges.where(j_lo <= j_hi)
            .select("*", F.explode(F.sequence(j_lo, j_hi)).alias("j"))
            .withColumn("py", F.col("y0") + s * F.col("j"))
            .where((F.col("py") >= ylo) & (F.col("py") <= yhi) & (F.col("py") < F.col("ymax"))))
    horizontal = F.col("y1") == F.col("y2")
    xc = F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    counted = ~horizontal & ((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py")))
    eps = W.EDGE_EPS
    x0 = F.col("x0")

    def index_of(x):
        return F.round((x - x0) / s).cast("bigint")

    # Lattice indices that lie on an edge of this row: touching points and horizontal edges.
    on_point = F.when(~horizontal & (F.abs(x0 + s * index_of(xc) - xc) <= eps), F.array(index_of(xc)))
    flat_lo = F.ceil((F.least("x1", "x2") - eps - x0) / s).cast("bigint")
    flat_hi = F.floor((F.greatest("x1", "x2") + eps - x0) / s).cast("bigint")
    on_flat = F.when(horizontal & (flat_lo <= flat_hi), F.sequence(flat_lo, flat_hi))
    per_row = (rows.groupBy("area_id", "part", "j", "multi", "x0", "py")
               .agg(F.sort_array(F.collect_list(F.when(counted, xc))).alias("cross"),
                    F.array_distinct(F.flatten(F.collect_list(F.coalesce(on_point, on_flat)))).alias("edge_idx")))
    # A row that only touches a part has no crossings.
    runs = per_row.where(F.size("cross") >= 2).select(
        "area_id", "multi", "j", "x0", "py", "edge_idx",
        F.explode(F.transform(F.sequence(F.lit(0), F.floor(F.size("cross") / 2).cast("int") - 1),
                              lambda m: F.struct(F.col("cross")[2 * m].alias("lo"),
                                                 F.col("cross")[2 * m + 1].alias("hi")))).alias("run"))
    # Samples strictly between the crossings, by index.
    i_lo = F.greatest(F.lit(0).cast("bigint"), F.floor((F.col("run.lo") + eps - x0) / s).cast("bigint") + 1)
    i_hi = F.ceil((F.col("run.hi") - eps - x0) / s).cast("bigint") - 1
    def cx(i):
        return cell_of(x0 + s * i, step)

    gaps = F.transform(F.filter("edge_idx", lambda i: (i >= i_lo) & (i <= i_hi)), cx)
    return runs.where(i_lo <= i_hi).select(
        "area_id", "multi", cell_of(F.col("py"), step).alias("cy"), cx(i_lo).alias("lo"), cx(i_hi).alias("hi"),
        gaps.alias("gaps")).where(F.col("hi") - F.col("lo") + 1 > F.size("gaps"))


def run_cells(runs: DataFrame) -> DataFrame:
    """Every grid cell of the areas' runs, once per area."""
    cells = runs.select("area_id", "multi", F.explode(F.array_except(F.sequence("lo", "hi"), "gaps")).alias("cx"), "cy")
    single = cells.where(~F.col("multi")).drop("multi")
    multi = cells.where(F.col("multi")).drop("multi").dropDuplicates(["area_id", "cx", "cy"])
    return single.unionByName(multi)


def rasterize(areas: DataFrame, step: float = POI_CELL) -> DataFrame:
    """Grid cells of the lattice samples strictly inside each area."""
    return run_cells(raster_runs(areas, step))


def area_place_links(areas: DataFrame) -> DataFrame:
    """Place named by each area's keywords; places named twice are dropped."""
    token = F.regexp_extract(F.col("keywords"), r"\$\$POI:(\d+)-[^$]*\$\$", 1)
    named = (areas.where(F.coalesce(F.col("category") != "地名", F.lit(True)) & (token != ""))
             .select(F.concat(F.lit("1_"), token).alias("poi_id"), "area_id", "wkt"))
    return (named.groupBy("poi_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("area_id", "wkt")).alias("a"))
            .where("_n = 1")
            .select("poi_id", "a.area_id", "a.wkt"))


# ---------------------------------------------------------------------------
# Footprints and popularity

def choose_footprints(square: DataFrame, links: DataFrame, area_cells: DataFrame,
                      child_boxes: DataFrame, cell: float = POI_CELL) -> DataFrame:
    """One footprint per place as cells: polygon, else children's box, else square."""
    rasterized = area_cells.select("area_id").distinct()
    poly = (square.select("poi_id")
            .join(large(links.select("poi_id", "area_id")), "poi_id")
            .join(large(rasterized), "area_id", "left_semi"))
    poly_cells = poly.join(large(area_cells), "area_id").select(
        "poi_id", F.lit("polygon").alias("kind"), "cx", "cy")
    rest = square.join(large(poly.select("poi_id")), "poi_id", "left_anti")
    kids = child_boxes.select("poi_id", "xmin", "xmax", "ymin", "ymax")
    with_kids = rest.select("poi_id").join(large(kids), "poi_id")
    only_square = rest.join(large(kids.select("poi_id")), "poi_id", "left_anti").select(
        "poi_id", "xmin", "xmax", "ymin", "ymax")
    kid_cells = cover_cells(with_kids, cell).select("poi_id", F.lit("children").alias("kind"), "cx", "cy")
    sq_cells = cover_cells(only_square, cell).select("poi_id", F.lit("square").alias("kind"), "cx", "cy")
    return poly_cells.unionByName(kid_cells).unionByName(sq_cells)


def footprint_kind_summary(footprints: DataFrame, places: DataFrame) -> DataFrame:
    """Places per city and footprint kind, and their share of the city's places with a footprint."""
    kinds = footprints.select("poi_id", "kind").distinct().join(large(places.select("poi_id", "city")), "poi_id")
    counts = kinds.groupBy("city", "kind").agg(F.count(F.lit(1)).alias("places"))
    return counts.withColumn("share", F.col("places") / F.sum("places").over(Window.partitionBy("city")))


#: Cells in a row that meet the runs of areas under one key.
RUN_BLOCK = 64
#: Side in cells of the finest blocks in which boxes meet traffic; each level is as many times wider.
BOX_BLOCK, LEVELS = 8, 4


def run_traffic(runs: DataFrame, gps_cells: DataFrame) -> DataFrame:
    """(area_id, gps_count): traffic in the cells of each area's runs; 0 when none has any.

    Runs meet traffic by row and block of columns, so the rows joined grow with the
    areas' edges and the traffic in them, not with the cells they cover.
    """
    blocks = F.sequence(F.floor(F.col("lo") / RUN_BLOCK), F.floor(F.col("hi") / RUN_BLOCK))
    keyed = runs.select("area_id", "multi", "cy", "lo", "hi", "gaps", F.explode(blocks).alias("block"))
    traffic = gps_cells.select("cx", "cy", "gps_count", F.floor(F.col("cx") / RUN_BLOCK).alias("block"))
    hit = keyed.join(large(traffic), ["cy", "block"]).where(
        F.col("cx").between(F.col("lo"), F.col("hi")) & ~F.array_contains("gaps", F.col("cx"))).select(
        "area_id", "multi", "cx", "cy", "gps_count")
    once = hit.where(~F.col("multi")).unionByName(hit.where("multi").dropDuplicates(["area_id", "cx", "cy"]))
    sums = once.groupBy("area_id").agg(F.sum("gps_count").alias("gps_count"))
    return runs.select("area_id").distinct().join(large(sums), "area_id", "left").select(
        "area_id", F.coalesce("gps_count", F.lit(0)).cast("bigint").alias("gps_count"))


def box_traffic(boxes: DataFrame, gps_cells: DataFrame, cell: float = POI_CELL) -> DataFrame:
    """(poi_id, hot_count): traffic in the cells each box touches; 0 when none has any.

    A box meets traffic in blocks of cells, wider ones for a wider box, so that a
    children's box with one far-off child is still a few dozen rows.
    """
    corners = boxes.select("poi_id", *(cell_of(F.col(c), cell).alias(c) for c in ["xmin", "xmax", "ymin", "ymax"]))
    wide = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    level, side = F.lit(0), F.lit(BOX_BLOCK)
    for n in range(1, LEVELS):
        over = wide >= BOX_BLOCK ** (n + 1)
        level, side = F.when(over, n).otherwise(level), F.when(over, BOX_BLOCK ** (n + 1)).otherwise(side)

    def block(v):
        return F.floor(v / F.col("side"))

    keyed = corners.select("*", level.alias("level"), side.alias("side")).select(
        "*", F.explode(F.sequence(block(F.col("xmin")), block(F.col("xmax")))).alias("bx")).select(
        "*", F.explode(F.sequence(block(F.col("ymin")), block(F.col("ymax")))).alias("by")).drop("side")
    sides = F.array(*(F.struct(F.lit(n).alias("level"), F.lit(BOX_BLOCK ** (n + 1)).alias("side")) for n in range(LEVELS)))
    traffic = gps_cells.select("cx", "cy", "gps_count", F.explode(sides).alias("s")).select(
        "cx", "cy", "gps_count", "s.level", F.floor(F.col("cx") / F.col("s.side")).alias("bx"), F.floor(F.col("cy") / F.col("s.side")).alias("by"))
    sums = keyed.join(large(traffic), ["level", "bx", "by"]).where(
        F.col("cx").between(F.col("xmin"), F.col("xmax")) & F.col("cy").between(F.col("ymin"), F.col("ymax"))).groupBy(
        "poi_id").agg(F.sum("gps_count").alias("hot_count"))
    return boxes.select("poi_id").join(large(sums), "poi_id", "left").select(
        "poi_id", F.coalesce("hot_count", F.lit(0)).cast("bigint").alias("hot_count"))


def footprint_traffic(square: DataFrame, links: DataFrame, area_runs: DataFrame, child_boxes: DataFrame,
                      gps_cells: DataFrame) -> DataFrame:
    """(poi_id, hot_count): traffic in each place's footprint, chosen as in ``choose_footprints`` but never listed as cells."""
    areas = links.select("poi_id", "area_id").join(large(run_traffic(area_runs, gps_cells)), "area_id").select("poi_id", "gps_count")
    corners = ["xmin", "xmax", "ymin", "ymax"]
    kids = child_boxes.select("poi_id", *(F.col(c).alias(f"kids_{c}") for c in corners))
    chosen = materialize(square.join(large(areas), "poi_id", "left").join(large(kids), "poi_id", "left").select(
        "poi_id", "gps_count", *(F.coalesce(f"kids_{c}", c).alias(c) for c in corners)))
    outlined = chosen.where("gps_count IS NOT NULL").select("poi_id", F.col("gps_count").alias("hot_count"))
    return outlined.unionByName(box_traffic(chosen.where("gps_count IS NULL"), gps_cells))


def area_cover(areas: DataFrame, cell: float, key: str = "area_id") -> DataFrame:
    """(key, cx, cy, edges): the cells that each area touches.

    ``edges`` is null where the whole cell lies inside the area.  Elsewhere it holds, per
    polygon part that has an edge in the cell, the edges that the even-odd test of a
    point there needs: those near its row of cells and not left of it.
    """
    xmin, xmax, ymin, ymax = W.bbox(F.col("parts"))
    shapes = areas.select(key, W.part_edges(F.col("parts")).alias("edges"),
                          F.sequence(cell_of(xmin, cell), cell_of(xmax, cell)).alias("columns"),
                          F.sequence(cell_of(ymin, cell), cell_of(ymax, cell)).alias("rows"))
    rows = shapes.select(key, "edges", "columns", F.explode("rows").alias("cy"))

    def keep(test) -> Column:
        return F.transform("edges", lambda part: F.filter(part, test))

    low, high = F.col("cy") * cell - 1, (F.col("cy") + 1) * cell + 1
    near = keep(lambda e: (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high))
    cells = rows.select(key, "cy", near.alias("edges"), F.explode("columns").alias("cx"))
    left, right = F.col("cx") * cell - 1, (F.col("cx") + 1) * cell + 1
    cells = cells.select(key, "cx", "cy", keep(lambda e: F.greatest(e["x1"], e["x2"]) >= left).alias("edges"))

    def crossed(part):
        return F.exists(part, lambda e: F.least(e["x1"], e["x2"]) <= right)

    middle = [(F.col(c) + 0.5) * cell for c in ("cx", "cy")]
    whole = F.exists("edges", lambda part: ~crossed(part) & W.strictly_inside(*middle, part))
    return cells.select(key, "cx", "cy", F.when(~whole, F.filter("edges", crossed)).alias("edges")).where(
        F.col("edges").isNull() | (F.size("edges") > 0))


def inside_edges() -> Column:
    """Whether the point (x, y) lies strictly inside a part of ``edges``."""
    return F.exists("edges", lambda part: W.strictly_inside(F.col("x"), F.col("y"), part))


def points_in_areas(areas: DataFrame, gps: DataFrame, cell: float = 1000.0) -> DataFrame:
    """GPS rows strictly inside each area, with traffic totals.

    GPS rows are first collapsed to distinct points (a hot point becomes one
    row).  A cell inside an area adds the sums of all its points; only points in
    cells that an edge touches are tested.
    """
    totals = [F.sum("rows").cast("bigint").alias("rows"), F.sum("total").cast("bigint").alias("total")]
    pts = (gps_points(gps).groupBy("x", "y")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("gps_count").alias("total"))
           .withColumn("cx", cell_of(F.col("x"), cell)).withColumn("cy", cell_of(F.col("y"), cell)))
    cover = area_cover(areas, cell)
    whole = cover.where("edges IS NULL").join(large(pts.groupBy("cx", "cy").agg(*totals)), ["cx", "cy"])
    partly = cover.where("edges IS NOT NULL").join(large(pts), ["cx", "cy"]).where(inside_edges())
    found = whole.select("area_id", "rows", "total").unionByName(partly.select("area_id", "rows", "total"))
    return found.groupBy("area_id").agg(*totals).select(
        "area_id", F.col("rows").alias("point_rows"), F.col("total").alias("gps_count"))


def places_in_outlines(places: DataFrame, links: DataFrame, cell: float = 1000.0) -> DataFrame:
    """(child_id, parent_id, area_id): places strictly inside the polygon that outlines another place.

    ``links`` are area-place links; each keeps its own polygon, also where an area id repeats.
    """
    outlines = links.select(F.struct(F.col("poi_id").alias("parent_id"), "area_id").alias("outline"), W.parse_parts(F.col("wkt")).alias("parts"))
    pts = places.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.col("poi_id").alias("child_id"), "x", "y", cell_of(F.col("x"), cell).alias("cx"), cell_of(F.col("y"), cell).alias("cy"))
    return area_cover(outlines, cell, "outline").join(large(pts), ["cx", "cy"]).where(
        (F.col("edges").isNull() | inside_edges()) & (F.col("child_id") != F.col("outline.parent_id"))).select("child_id", "outline.*")


# Reference SQL (DuckDB) over the raw ``gps_traffic`` table: rows and traffic per 50-unit cell.
GPS_CELL_COUNTS_SQL = """
WITH p AS (
  SELECT string_split(point, ',') AS parts, gps_count FROM gps_traffic
  WHERE point IS NOT NULL AND gps_count IS NOT NULL),
q AS (
  SELECT TRY_CAST(trim(parts[1]) AS DOUBLE) AS x, TRY_CAST(trim(parts[2]) AS DOUBLE) AS y, gps_count
  FROM p WHERE len(parts) = 2)
SELECT floor(x / 50)::BIGINT AS cx, floor(y / 50)::BIGINT AS cy,
       count(*)::BIGINT AS gps_rows, sum(gps_count)::BIGINT AS gps_count
FROM q WHERE isfinite(x) AND isfinite(y)
GROUP BY 1, 2
"""

# Reference SQL over views ``places`` and ``category_radii``: category squares.
CATEGORY_FOOTPRINTS_SQL = """
SELECT p.poi_id, r.radius, p.x - r.radius AS xmin, p.x + r.radius AS xmax,
       p.y - r.radius AS ymin, p.y + r.radius AS ymax
FROM places p JOIN (SELECT DISTINCT category, sub_category, radius FROM category_radii) r
  ON r.category = p.category AND r.sub_category = p.sub_category
WHERE p.x IS NOT NULL AND p.y IS NOT NULL
"""

# Reference SQL over view ``boxes`` (category squares): the 50-unit cells each touches.
COVER_CELLS_SQL = """
SELECT poi_id, cx, cy FROM boxes,
  unnest(range(floor(xmin / 50)::BIGINT, floor(xmax / 50)::BIGINT + 1)) AS t1(cx),
  unnest(range(floor(ymin / 50)::BIGINT, floor(ymax / 50)::BIGINT + 1)) AS t2(cy)
"""

# Reference SQL over views ``cells`` (poi_id, cx, cy footprint cells) and
# ``gps_cells`` (cx, cy, gps_count): traffic per footprint.
FOOTPRINT_TRAFFIC_SQL = """
SELECT c.poi_id, coalesce(sum(g.gps_count), 0)::BIGINT AS hot_count
FROM (SELECT DISTINCT poi_id, cx, cy FROM cells) c
LEFT JOIN gps_cells g ON g.cx = c.cx AND g.cy = c.cy
GROUP BY c.poi_id
"""
