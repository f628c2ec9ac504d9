"""Point-in-polygon join: edges, vertices, holes, overlaps and multipolygons,
and agreement with a brute-force check whatever the grid size."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from estatelens.operators import spatial
from estatelens.sources.districts import district_boundaries


def districts(spark, shapes):
    rows = [(i + 1, name, "Unified", str(i), crs, json.dumps(g)) for i, (name, g, crs) in enumerate(shapes)]
    return spark.createDataFrame(rows, "feature_id long, DistrictName string, DistrictType string, "
                                       "DistrictCode string, crs string, geometry string")


SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}


def run(spark, shapes, points, cell=spatial.DEFAULT_CELL_DEGREES):
    b = district_boundaries(districts(spark, shapes))
    pts = spark.createDataFrame(points, "id int, _lon double, _lat double")
    out = spatial.assign_districts(pts, b, cell=cell)
    return {r["id"]: sorted(m["feature_id"] for m in r["district_matches"]) for r in out.collect()}


def test_square_with_hole(spark):
    pts = [(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 0.0, 2.0), (4, 0.0, 0.0), (5, 5.0, 5.0), (6, None, None),
           (7, 1.0, 1.5), (8, 2.5, 1.5)]
    got = run(spark, [("sq", SQUARE_WITH_HOLE, None)], pts)
    assert got == {1: [1], 2: [], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [1]}


def test_overlap_and_multipolygon(spark):
    a = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}
    b = {"type": "Polygon", "coordinates": [[[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]}
    m = {"type": "MultiPolygon", "coordinates": [[[[10, 10], [11, 10], [11, 11], [10, 10]]],
                                                 [[[20, 20], [21, 20], [21, 21], [20, 21], [20, 20]]]]}
    got = run(spark, [("a", a, "EPSG:4326"), ("b", b, None), ("m", m, None)],
              [(1, 1.5, 1.5), (2, 20.5, 20.5), (3, 0.5, 0.5)])
    assert got == {1: [1, 2], 2: [3], 3: [1]}


def test_mercator_district(spark):
    # (-118, 34) in EPSG:3857 metres; the square around it is given in metres too.
    x, y = -13135699.9136, 4028802.0261
    sq = {"type": "Polygon", "coordinates": [[[x - 1000, y - 1000], [x + 1000, y - 1000], [x + 1000, y + 1000],
                                              [x - 1000, y + 1000], [x - 1000, y - 1000]]]}
    b = district_boundaries(districts(spark, [("merc", sq, "EPSG:3857")]))
    ring = b.first()["geometry"][0][0]
    cx = sum(v[0] for v in ring[:4]) / 4
    cy = sum(v[1] for v in ring[:4]) / 4
    assert abs(cx + 118) < 1e-6 and abs(cy - 34) < 1e-6
    assert run(spark, [("merc", sq, "EPSG:3857")], [(1, -118.0, 34.0)]) == {1: [1]}


def brute_inside(poly, x, y):
    """Even-odd over every ring, with the on-boundary case excluded."""
    crossings = 0
    for ring in poly:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2) \
                    and (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0:
                return False
            if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_grid_agrees_with_brute_force(spark):
    rnd = random.Random(5)
    shapes, polys = [], []
    for i in range(6):
        x0, y0 = rnd.uniform(0, 3), rnd.uniform(0, 3)
        ring = [[round(x0 + rnd.uniform(0, 2), 3), round(y0 + rnd.uniform(0, 2), 3)] for _ in range(5)]
        ring.sort(key=lambda v: v[0])
        ring = ring + [ring[0]]
        polys.append([ring[:-1]])
        shapes.append((f"d{i}", {"type": "Polygon", "coordinates": [ring]}, None))
    pts = [(k, round(rnd.uniform(-0.5, 5.5), 2), round(rnd.uniform(-0.5, 5.5), 2)) for k in range(400)]
    pts += [(1000 + k, v[0], v[1]) for k, v in enumerate(polys[0][0])]
    expected = {pid: sorted(i + 1 for i, p in enumerate(polys) if brute_inside(p, x, y)) for pid, x, y in pts}
    for cell in (0.05, 0.37, 5.0):
        assert run(spark, shapes, pts, cell=cell) == expected


def test_only_border_cells_carry_edges(spark):
    index = spatial.cell_index(district_boundaries(districts(spark, [("sq", SQUARE_WITH_HOLE, None)])), 0.1)
    cells = {(r["cx"], r["cy"]): r["districts"][0] for r in index.collect()}
    assert cells[30, 30]["covers"] and cells[30, 30]["parts"] == []
    assert (15, 15) not in cells  # inside the hole
    assert not cells[0, 5]["covers"] and len(cells[0, 5]["parts"][0]) == 2
    with_edges = sum(bool(d["parts"]) for d in cells.values())
    assert with_edges < 350 < 1000 < len(cells)  # the sides lie on cell edges, so cells on both sides of them count


def test_every_row_kept_once(spark):
    b = district_boundaries(districts(spark, [("sq", SQUARE_WITH_HOLE, None)]))
    pts = spark.createDataFrame([(1, 3.0, 3.0), (1, 3.0, 3.0), (2, None, 1.0)], "id int, _lon double, _lat double")
    out = spatial.explode_matches(spatial.assign_districts(pts, b))
    assert out.count() == 3
    assert out.filter(F.col("feature_id").isNull()).count() == 1


def test_other_crs_fails(spark):
    import pytest
    b = district_boundaries(districts(spark, [("x", SQUARE_WITH_HOLE, "EPSG:2229")]))
    with pytest.raises(Exception):
        b.collect()
