import glob
import json
import math
import os

import pytest

from tests.oracle import duck
from tests.test_spatial import _forward
from wellspring.functions.geo import FLORIDA_EAST_FTUS
from wellspring.operators import contours as C
from wellspring.operators import spatial as G

VERTICES = "line_id long, vertex_no int, layer string, crs string, x double, y double"
WELLS = "dbkey string, station string, xcoord double, ycoord double, aquifer string, data_type string"


def _segment_distance(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _brute_force(data_dir):
    """(dbkey, aquifer, year) -> least distance, over all wells and all segments."""
    con = duck(data_dir)
    lines = {}
    for line, _, layer, crs, x, y in con.execute(
            "SELECT line_id, vertex_no, layer, crs, x, y FROM contour_lines ORDER BY 1, 2").fetchall():
        point = _forward(FLORIDA_EAST_FTUS, x, y) if crs == "EPSG:4326" else (x, y)
        lines.setdefault((line, layer), []).append(point)
    best = {}
    wells = con.execute(G.WELL_CATALOG_SQL).fetchall()
    for (_, layer), points in lines.items():
        stem = layer.removesuffix(".shp")
        year = int(stem[-4:]) if stem[-4:].isdigit() else 2024
        aquifer = stem.removesuffix(str(year)).split("_Coast_")[1].rstrip("_")
        for a, b in zip(points, points[1:] or points):
            for dbkey, _, x, y, _ in wells:
                if abs(x - a[0]) > 40000 and abs(x - b[0]) > 40000:
                    continue
                d = _segment_distance(x, y, *a, *b)
                if d <= G.CONTOUR_BUFFER_FT:
                    key = (dbkey, aquifer, year)
                    best[key] = min(d, best.get(key, d))
    return best


def test_shift_and_buffer_match_brute_force(spark, small_dir):
    want = _brute_force(small_dir)
    rows = C.isochlor_shift(spark, small_dir).collect()
    assert want and {(r.dbkey, r.aquifer, r.year) for r in rows} == set(want)
    for r in rows:
        assert abs(r.distance - want[r.dbkey, r.aquifer, r.year]) < 1e-4
        earlier = [y for k, a, y in want if (k, a) == (r.dbkey, r.aquifer) and y < r.year]
        assert r.previous_year == max(earlier, default=None)
        if earlier:
            assert abs(r.change - (r.distance - want[r.dbkey, r.aquifer, max(earlier)])) < 1e-3
    near = {r.dbkey: r.distance for r in C.within_buffer(spark, small_dir).collect()}
    assert set(near) == {k for k, _, _ in want}
    assert all(abs(d - min(v for (w, _, _), v in want.items() if w == k)) < 1e-4 for k, d in near.items())


def test_same_line_in_both_systems_gives_the_same_segments(spark):
    degrees = [(-80.2, 26.0), (-80.1, 26.1), (-80.3, 26.2)]
    rows = [(1, i, "a.shp", "EPSG:4326", *p) for i, p in enumerate(degrees, 1)]
    rows += [(2, i, "a.shp", "", *_forward(FLORIDA_EAST_FTUS, *p)) for i, p in enumerate(degrees, 1)]
    rows.append((3, 1, "a.shp", "EPSG:2236", 5.0, 6.0))
    found = C.contour_segments(spark.createDataFrame(rows, VERTICES)).orderBy("line_id", "x1").collect()
    by_line = {n: [(r.x1, r.y1, r.x2, r.y2) for r in found if r.line_id == n] for n in (1, 2, 3)}
    assert len(by_line[1]) == 2 and by_line[3] == [(5.0, 6.0, 5.0, 6.0)]
    for a, b in zip(by_line[1], by_line[2]):
        assert all(abs(u - v) < 1e-4 for u, v in zip(a, b))


def test_unknown_coordinate_system_fails(spark):
    rows = spark.createDataFrame([(1, 1, "a.shp", "EPSG:3086", 1.0, 2.0)], VERTICES)
    with pytest.raises(Exception, match="unknown coordinate system"):
        C.contour_segments(rows).collect()


def test_map_layers_hold_every_member_once(spark, sf01_dir):
    rows = C.map_layers(spark, sf01_dir).collect()
    assert len({(r.layer, r.feature_id) for r in rows}) == len(rows)
    groups = G.station_groups(spark, sf01_dir).collect()
    ids = {layer: {r.feature_id for r in rows if r.layer == layer} for layer in {r.layer for r in rows}}
    for layer, column in (("Wells (Searchable)", "dbkey"), ("Rain", "pixel_id"), ("Tidal Stations", "station"),
                          ("Pumpage Stations", "facinv_id")):
        assert ids.get(layer, set()) == {str(g[column]) for g in groups}
    lines = dict(duck(sf01_dir).execute("SELECT CAST(line_id AS VARCHAR), count(*) FROM contour_lines GROUP BY 1").fetchall())
    contours = [r for r in rows if r.layer.startswith("Isochlors ")]
    assert {r.feature_id for r in contours} == set(lines)
    for r in rows:
        feature = json.loads(r.feature)
        assert feature["properties"] == {"name": r["name"], "layer": r.layer}
        where = feature["geometry"]["coordinates"]
        if r.layer.startswith("Isochlors "):
            assert feature["geometry"]["type"] == "LineString" and len(where) == lines[r.feature_id]
            where = where[0]
        assert where == [r.lon, r.lat] and -84 < r.lon < -79 and 24 < r.lat < 30
    written = []
    for path in glob.glob(f"{spark.conf.get('spark.wellspring.output.dir')}/exports/map_layers/layer=*/bucket=*/*.txt"):
        if os.path.getsize(path):
            written += json.load(open(path))["features"]
    assert len(written) == len(rows)
