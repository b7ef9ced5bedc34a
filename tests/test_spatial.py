import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from wellspring.functions.geo import FLORIDA_EAST_FTUS
from wellspring.operators import spatial as G

CASES = [
    (G.well_catalog, G.WELL_CATALOG_SQL),
    (G.nearest_rain_pixel, G.NEAREST_RAIN_PIXEL_SQL),
    (G.nearest_tide_station, G.NEAREST_TIDE_STATION_SQL),
    (G.nearest_pump_facility, G.NEAREST_PUMP_FACILITY_SQL),
    (G.station_groups, G.STATION_GROUPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "sf01_dir", "odd_dir"])
def test_matches_brute_force_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_nearest_keeps_ties_and_drops_far_rows(spark):
    left = spark.createDataFrame([("a", 0.0, 0.0), ("b", 100.0, 100.0), ("c", 9.0, 0.0)],
                                 "k string, x double, y double")
    right = spark.createDataFrame([(1, 3.0, 4.0), (2, -3.0, -4.0), (3, 5.0, 0.0), (4, 14.0, 0.0)],
                                  "r int, x double, y double")
    got = sorted(tuple(r) for r in G.nearest_within(left, right, 5.0, ["k"], ["r"]).collect())
    # a: three right points at exactly 5 (ties kept); b: nothing within 5; c: r=4 at 5 and r=3 at 4.
    assert got == [("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 5.0), ("c", 3, 4.0)]


def test_nearest_sorts_no_pairs_and_takes_repeated_and_null_keys(spark, capsys):
    left = spark.createDataFrame([("a", 0.0, 0.0), ("a", 9.0, 0.0), (None, 0.0, 0.0)], "k string, x double, y double")
    right = spark.createDataFrame([(1, 3.0, 0.0), (2, 8.0, 0.0)], "r int, x double, y double")
    nearest = G.nearest_within(left, right, 5.0, ["k"], ["r"])
    assert {tuple(r) for r in nearest.collect()} == {("a", 2, 1.0), (None, 1, 3.0)}
    nearest.explain()
    # Pairs grow with both sides: a window would hold them all in memory to sort them.
    assert "Window" not in capsys.readouterr().out


def _forward(tm, lon_deg, lat_deg):
    """Transverse Mercator forward (Krueger series), used to check the inverse by round trip."""
    n = tm.n
    e = tm.eccentricity
    lam = math.radians(lon_deg - tm.lon0)
    phi = math.radians(lat_deg)
    tau = math.tan(phi)
    sigma = math.sinh(e * math.atanh(e * tau / math.sqrt(1 + tau * tau)))
    tau_c = tau * math.sqrt(1 + sigma * sigma) - sigma * math.sqrt(1 + tau * tau)
    xi_c = math.atan2(tau_c, math.cos(lam))
    eta_c = math.asinh(math.sin(lam) / math.sqrt(tau_c * tau_c + math.cos(lam) ** 2))
    xi, eta = xi_c, eta_c
    for j, a in enumerate(tm.alpha(), start=1):
        xi += a * math.sin(2 * j * xi_c) * math.cosh(2 * j * eta_c)
        eta += a * math.cos(2 * j * xi_c) * math.sinh(2 * j * eta_c)
    scale = tm.k0 * tm.rectifying_radius
    xi0 = tm._xi_of_lat(math.radians(tm.lat0))
    x = (tm.false_easting_m + scale * eta) / tm.unit
    y = (tm.false_northing_m + scale * (xi - xi0)) / tm.unit
    return x, y


def test_reprojection_round_trip(spark):
    rng = np.random.default_rng(7)
    pts = [(float(lon), float(lat)) for lon, lat in
           zip(rng.uniform(-82.5, -79.8, 200), rng.uniform(24.4, 28.9, 200))]
    pts.append((-81.0, 24.0 + 20.0 / 60.0))  # projection origin
    rows = [(f"p{i}",) + _forward(FLORIDA_EAST_FTUS, lon, lat) for i, (lon, lat) in enumerate(pts)]
    wells = spark.createDataFrame(rows, "dbkey string, xcoord double, ycoord double")
    got = {r.dbkey: (r.lon, r.lat) for r in G.reproject_rows(wells).collect()}
    for i, (lon, lat) in enumerate(pts):
        glon, glat = got[f"p{i}"]
        assert abs(glon - lon) < 1e-9 and abs(glat - lat) < 1e-9
    origin = rows[-1]
    assert abs(origin[1] - 656166.667) < 1e-3 and abs(origin[2]) < 1e-6


def test_point_features_parse_to_geojson(spark, small_dir):
    feats = G.point_feature_rows(G.well_catalog(spark, small_dir)).collect()
    lonlat = {r.dbkey: (r.lon, r.lat) for r in G.reproject_wells(spark, small_dir).collect()}
    assert feats
    for r in feats:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert f["properties"]["dbkey"] == r.dbkey
        lon, lat = f["geometry"]["coordinates"]
        assert abs(lon - lonlat[r.dbkey][0]) < 1e-9 and abs(lat - lonlat[r.dbkey][1]) < 1e-9


def test_within_buffer_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = [(f"w{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 100000, (300, 2)))]
    segs = [tuple(float(v) for v in s) for s in rng.uniform(0, 100000, (25, 4))]
    segs.append((50000.0, 50000.0, 50000.0, 50000.0))  # a degenerate segment (a point)
    points = spark.createDataFrame(pts, "dbkey string, xcoord double, ycoord double")
    lines = spark.createDataFrame(segs, "x1 double, y1 double, x2 double, y2 double")
    d = 8046.72
    got = {r.dbkey: r.distance for r in G.within_buffer_rows(points, lines, d, ["dbkey"]).collect()}

    def dist(p, s):
        px, py = p
        x1, y1, x2, y2 = s
        dx, dy = x2 - x1, y2 - y1
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((px - x1) * dx + (py - y1) * dy) / l2))
        return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))

    want = {}
    for k, x, y in pts:
        m = min(dist((x, y), s) for s in segs)
        if m <= d:
            want[k] = m
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6


def test_layer_labels(spark):
    names = spark.createDataFrame([("East_Coast_Surficial.shp",), ("West_Coast_Mid-Hawthorn2019.shp",),
                                   ("shapefiles/West_Coast_Water_Table2009.shp",)], "layer string")
    got = {r.layer: (r.aquifer_key, r.year) for r in G.layer_label_rows(names).collect()}
    assert got == {"East_Coast_Surficial.shp": ("Surficial", "2024"),
                   "West_Coast_Mid-Hawthorn2019.shp": ("Mid-Hawthorn", "2019"),
                   "shapefiles/West_Coast_Water_Table2009.shp": ("Water_Table", "2009")}


def test_feature_collections_hold_every_well_once(spark, small_dir, tmp_path):
    import glob
    features = G.point_feature_rows(G.well_catalog(spark, small_dir))
    out = str(tmp_path / "features")
    G.write_feature_collection(features, out, collections=5)
    seen = []
    files = [f for f in glob.glob(f"{out}/bucket=*/part-*") if os.path.getsize(f) > 0]
    assert len(files) > 1
    for name in files:
        lines = open(name).read().splitlines()
        assert len(lines) == 1
        doc = json.loads(lines[0])
        assert doc["type"] == "FeatureCollection"
        seen += [f["properties"]["dbkey"] for f in doc["features"]]
    assert sorted(seen) == sorted(r.dbkey for r in features.collect())


def test_nearest_other_point_excludes_itself(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0), ("b", 3.0, 4.0), ("c", 3.0, 0.0), ("d", 50.0, 50.0)],
                                "k string, x double, y double")
    other = pts.select(F.col("k").alias("o"), "x", "y")
    got = sorted(tuple(r) for r in G.nearest_within(pts, other, 10.0, ["k"], ["o"], exclude=("k", "o")).collect())
    # d has no other point within 10.
    assert got == [("a", "c", 3.0), ("b", "c", 4.0), ("c", "a", 3.0)]
