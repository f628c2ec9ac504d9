"""Distributed point-in-polygon join.

A point matches a district when it lies strictly inside one of its parts:
inside the outer ring and not inside or on a hole. Points on an edge or vertex
match nothing. Overlapping districts give one match each.

Spark has no spatial predicate, so the join is built from DataFrame
operations:

1. Every ring of every part is cut into edges.
2. Each part's bounding box is covered by square grid cells. A cell that no
   edge touches lies inside the part or outside as a whole: it keeps the
   district's name alone, or nothing. A border cell keeps, per part, only the
   edges whose latitude span meets the cell's band and that reach the cell's
   west side: a ray cast east from a point in the cell can only cross those,
   and any edge through the point is among them.
3. The cell table (one row per cell) is joined to the points on the cell key.
   Its size is measured first; below ``broadcast_limit_bytes`` it is gathered
   once in Arrow form and broadcast, otherwise both sides shuffle on the cell key and
   adaptive execution splits hot cells.
4. Per row, array lambdas count ray crossings per part (odd means inside) and
   test the on-edge case. No row id and no shuffle of the point rows are
   needed on the broadcast path, and every input row is kept.

Containment uses exact comparisons on the stored doubles, so a point equal to
a vertex or on an axis-parallel edge is on the boundary; a point within
rounding error of a slanted edge may fall either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 0.05
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
EDGE_BYTES = 48
MAX_ABS_COORD = 1000.0


def district_edges(boundaries: DataFrame) -> DataFrame:
    """One row per polygon edge: feature_id, SchoolDistrictName, part, x1, y1, x2, y2."""
    parts = boundaries.select("feature_id", "SchoolDistrictName",
                              F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("feature_id", "SchoolDistrictName", "part",
                         F.explode("rings").alias("pts"))
    n = F.size("pts")
    edges = rings.filter(n >= 2).select(
        "feature_id", "SchoolDistrictName", "part",
        F.explode(F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                F.col("pts")[i][0].alias("x1"), F.col("pts")[i][1].alias("y1"),
                F.col("pts")[(i + 1) % n][0].alias("x2"),
                F.col("pts")[(i + 1) % n][1].alias("y2")))).alias("e"))
    return edges.select("feature_id", "SchoolDistrictName", "part", "e.*")


def cell_index(boundaries: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per grid cell (cx, cy) with the districts in it.

    ``districts``: array<struct<feature_id, SchoolDistrictName, covers,
    parts: array<array<struct<x1, y1, x2, y2>>>>>. ``covers`` tells that a
    part of the district holds the whole cell; ``parts`` has the edges of those
    whose border runs through it.
    """
    edges = district_edges(boundaries).filter(
        F.col("x1").isNotNull() & F.col("y1").isNotNull()
        & F.col("x2").isNotNull() & F.col("y2").isNotNull())
    s = F.lit(cell)
    eps = cell * 1e-6
    boxes = edges.groupBy("feature_id", "part").agg(
        F.least(F.min("x1"), F.min("x2")).alias("minx"), F.greatest(F.max("x1"), F.max("x2")).alias("maxx"),
        F.least(F.min("y1"), F.min("y2")).alias("miny"), F.greatest(F.max("y1"), F.max("y2")).alias("maxy"))
    cells = boxes.select(
        "feature_id", "part",
        F.explode(F.sequence(F.floor(F.col("minx") / s), F.floor(F.col("maxx") / s))).alias("cx"),
        F.sequence(F.floor(F.col("miny") / s), F.floor(F.col("maxy") / s)).alias("cys"))
    cells = cells.select("feature_id", "part", "cx", F.explode("cys").alias("cy"))
    band_lo = F.col("cy") * s - eps
    band_hi = (F.col("cy") + 1) * s + eps
    west = F.col("cx") * s - eps
    kept = cells.join(edges, ["feature_id", "part"]).filter(
        (F.least("y1", "y2") <= band_hi) & (F.greatest("y1", "y2") >= band_lo)
        & (F.greatest("x1", "x2") >= west))
    middle = (F.col("cx") + 0.5) * s, (F.col("cy") + 0.5) * s
    per_part = kept.groupBy("cx", "cy", "feature_id", "SchoolDistrictName", "part").agg(
        F.bool_or(_touches(west, (F.col("cx") + 1) * s + eps, band_lo, band_hi)).alias("border"),
        (F.sum(_crosses({c: F.col(c) for c in ("x1", "y1", "x2", "y2")}, *middle)) % 2 == 1).alias("inside"),
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    per_district = per_part.filter("border OR inside").groupBy("cx", "cy", "feature_id", "SchoolDistrictName").agg(
        F.bool_or(~F.col("border")).alias("covers"), F.collect_list(F.when(F.col("border"), F.col("edges"))).alias("parts"))
    return per_district.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("feature_id", "SchoolDistrictName", "covers", "parts")).alias("districts"))


def _touches(west, east, south, north):
    """Whether an edge (x1, y1, x2, y2) may touch a box.

    It does not if it lies beyond a side, or all corners on one side of its line.
    """
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    beside = (F.greatest(x1, x2) < west) | (F.least(x1, x2) > east) | (F.greatest(y1, y2) < south) | (F.least(y1, y2) > north)
    sides = [F.signum((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) for x in (west, east) for y in (south, north)]
    return ~beside & (F.abs(sum(sides[1:], sides[0])) < 4)


def _crosses(e, px, py):
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"])
    return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))


def _on_edge(e, px, py):
    within_box = (px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                  & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return within_box & (cross == 0)


def _strictly_inside(part, px, py):
    crossings = F.aggregate(part, F.lit(0), lambda acc, e: acc + _crosses(e, px, py))
    return ((crossings % 2) == 1) & ~F.exists(part, lambda e: _on_edge(e, px, py))


def _on_boundary(district, px, py):
    return F.exists(district["parts"], lambda p: F.exists(p, lambda e: _on_edge(e, px, py)))


def cell_of(x, y, cell: float = DEFAULT_CELL_DEGREES):
    """Grid cell key of a point; null for null, infinite or far-off values."""
    ok = (x.isNotNull() & y.isNotNull() & (F.abs(x) <= MAX_ABS_COORD)
          & (F.abs(y) <= MAX_ABS_COORD))
    return (F.when(ok, F.floor(x / F.lit(cell))), F.when(ok, F.floor(y / F.lit(cell))))


def index_bytes(index: DataFrame) -> int:
    """Approximate in-memory size of a cell index (one small aggregate)."""
    n = index.select(F.sum(F.aggregate(
        F.transform("districts", lambda d: F.aggregate(
            F.transform(d["parts"], lambda p: F.size(p)), F.lit(0), lambda a, b: a + b)),
        F.lit(0), lambda a, b: a + b)).alias("n"), F.count(F.lit(1)).alias("c")).first()
    edges = n["n"] or 0
    return edges * EDGE_BYTES + (n["c"] or 0) * 64


def prepared_index(boundaries: DataFrame, cell: float = DEFAULT_CELL_DEGREES,
                   broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> tuple[DataFrame, bool]:
    """The cell index and whether it is small enough to broadcast.

    A small index is gathered once into a local relation, so every later use
    broadcasts it without recomputing the polygon work.
    """
    index = cell_index(boundaries, cell)
    if index_bytes(index) > broadcast_limit_bytes:
        return index, False
    spark = boundaries.sparkSession
    return spark.createDataFrame(index.toArrow(), index.schema), True


def assign_districts(df: DataFrame, boundaries: DataFrame, lon: str = "_lon", lat: str = "_lat",
                     cell: float = DEFAULT_CELL_DEGREES,
                     broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
                     index: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Add ``district_matches`` (array of matching feature_id and
    SchoolDistrictName, empty when none) and ``on_district_boundary``.

    ``lon`` and ``lat`` name double columns already present in ``df``.
    Every input row is kept exactly once.
    """
    index, small = index or prepared_index(boundaries, cell, broadcast_limit_bytes)
    cx, cy = cell_of(F.col(lon), F.col(lat), cell)
    keyed = df.withColumn("_cx", cx).withColumn("_cy", cy)
    right = index.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy")
    joined = keyed.join(F.broadcast(right) if small else right, ["_cx", "_cy"], "left")
    px, py = F.col(lon), F.col(lat)
    cands = F.coalesce(F.col("districts"), F.array().cast(
        "array<struct<feature_id:bigint,SchoolDistrictName:string,covers:boolean,"
        "parts:array<array<struct<x1:double,y1:double,x2:double,y2:double>>>>>"))
    matches = F.transform(
        F.filter(cands, lambda d: d["covers"] | F.exists(d["parts"], lambda p: _strictly_inside(p, px, py))),
        lambda d: F.struct(d["feature_id"].alias("feature_id"),
                           d["SchoolDistrictName"].alias("SchoolDistrictName")))
    boundary = F.exists(cands, lambda d: _on_boundary(d, px, py))
    return (joined.withColumn("district_matches", matches)
            .withColumn("on_district_boundary", boundary)
            .drop("districts", "_cx", "_cy"))


def explode_matches(df: DataFrame) -> DataFrame:
    """One row per match, or one row with null district when there is none."""
    return (df.withColumn("_m", F.explode_outer("district_matches"))
            .withColumn("feature_id", F.col("_m.feature_id"))
            .withColumn("SchoolDistrictName", F.col("_m.SchoolDistrictName"))
            .drop("_m"))
