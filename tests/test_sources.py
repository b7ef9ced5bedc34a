import csv
import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.test_spatial import _forward
from wellspring.functions.cleaning import conform
from wellspring.functions.geo import FLORIDA_EAST_FTUS
from wellspring.operators import series as S
from wellspring.operators import spatial as G
from wellspring.sources import files as Fs
from wellspring.sources import jdbc
from wellspring.sources.tables import Tables


def _shp_bytes(records):
    """A shapefile (.shp) holding ``records``: (shape_type, [part point lists]) or (0, None)."""
    bodies = []
    for shape_type, parts in records:
        if shape_type == 0:
            bodies.append(struct.pack("<i", 0))
            continue
        pts = [p for part in parts for p in part]
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        body = struct.pack("<i4d2i", shape_type, min(xs), min(ys), max(xs), max(ys),
                           len(parts), len(pts))
        starts, n = [], 0
        for part in parts:
            starts.append(n)
            n += len(part)
        body += struct.pack(f"<{len(parts)}i", *starts)
        body += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
        if shape_type == 13:  # Z range and values follow the points
            body += struct.pack(f"<2d{len(pts)}d", 0.0, 0.0, *[0.0] * len(pts))
        bodies.append(body)
    content = b"".join(struct.pack(">2i", i + 1, len(b) // 2) + b for i, b in enumerate(bodies))
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(content)) // 2)
    header += struct.pack("<2i", 1000, 3) + struct.pack("<8d", *[0.0] * 8)
    return header + content


# Made-up contour line work in State Plane feet for the tests.
LAYERS = {
    "East_Coast_Biscayne2019.shp": [
        (3, [[(0.0, 0.0), (1000.0, 0.0), (1000.0, 1000.0)], [(5000.0, 5000.0), (5200.0, 5100.0)]]),
        (0, None),
        (13, [[(-300.0, 40.0), (-300.0, 900.0)]]),
    ],
    "West_Coast_Surficial.shp": [
        (5, [[(20000.0, 0.0), (21000.0, 0.0), (21000.0, 1000.0), (20000.0, 0.0)]]),
    ],
}


@pytest.fixture(scope="module")
def contour_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("contours")
    for i, (name, records) in enumerate(LAYERS.items()):
        folder = root / f"set{i}"
        folder.mkdir()
        (folder / name).write_bytes(_shp_bytes(records))
        (folder / name.replace(".shp", ".dbf")).write_bytes(b"not a shape file")
    return str(root)


def _expected_segments():
    out = []
    for name, records in LAYERS.items():
        for rec_no, (shape_type, parts) in enumerate(records, start=1):
            if shape_type == 0:
                continue
            for p, part in enumerate(parts):
                for k in range(len(part) - 1):
                    out.append((name, rec_no, p, k, *part[k], *part[k + 1]))
    return sorted(out)


def test_shapefile_segments_round_trip(spark, contour_dir):
    got = sorted(tuple(r) for r in Fs.read_contour_lines(spark, contour_dir).collect())
    assert got == _expected_segments()


def test_contour_layers_are_converted_by_their_projection_file(spark, tmp_path):
    degrees = [(-80.2, 26.0), (-80.1, 26.1), (-80.3, 26.2)]
    feet = [_forward(FLORIDA_EAST_FTUS, *p) for p in degrees]
    # Made-up projection texts, cut to what tells the systems apart.
    projections = {"geographic": 'GEOGCS["GCS_WGS_1984",UNIT["Degree",0.0174532925199433]]',
                   "plane": 'PROJCS["NAD_1983_StatePlane_Florida_East_FIPS_0901_Feet",UNIT["Foot_US",0.3048006096012192]]',
                   "unstated": None}
    for name, text in projections.items():
        (tmp_path / f"{name}.shp").write_bytes(_shp_bytes([(3, [degrees if name == "geographic" else feet])]))
        if text:
            (tmp_path / f"{name}.prj").write_text(text)
    found = {(r.layer, r.seq): tuple(r)[4:] for r in Fs.read_contour_lines(spark, str(tmp_path)).collect()}
    assert len(found) == 6
    for (_, seq), segment in found.items():
        assert np.allclose(segment, [*feet[seq], *feet[seq + 1]], atol=1e-4, rtol=0)
    (tmp_path / "plane.prj").write_text('PROJCS["NAD_1983_UTM_Zone_17N",UNIT["Meter",1.0]]')
    with pytest.raises(Exception, match="unknown coordinate system"):
        Fs.read_contour_lines(spark, str(tmp_path)).collect()


def test_shape_segments_rejects_other_files():
    with pytest.raises(ValueError):
        Fs.shape_segments(b"\x00" * 120)


def test_wells_near_contours_match_brute_force(spark, contour_dir):
    rng = np.random.default_rng(11)
    xs = rng.uniform(-12000, 32000, 300)
    ys = rng.uniform(-12000, 14000, 300)
    rows = [(f"W{i}", "ST", float(x), float(y), "Biscayne", "WELL") for i, (x, y) in enumerate(zip(xs, ys))]
    rows.append(("WNULL", "ST", None, 10.0, "BISCAYNE", "WELL"))
    wells = spark.createDataFrame(
        rows, "dbkey string, station string, xcoord double, ycoord double, aquifer string, data_type string")
    got = {r.dbkey: r.distance for r in G.wells_near_contours(spark, wells, contour_dir).collect()}

    def seg_dist(px, py, x1, y1, x2, y2):
        dx, dy = x2 - x1, y2 - y1
        t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
        return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))

    segs = [s[4:] for s in _expected_segments()]
    want = {}
    for dbkey, _, x, y, _, _ in rows:
        if x is None:
            continue
        d = min(seg_dist(x, y, *s) for s in segs)
        if d <= G.CONTOUR_BUFFER_FT:
            want[dbkey] = d
    assert set(got) == set(want)
    for k, d in want.items():
        assert math.isclose(got[k], d, rel_tol=1e-9, abs_tol=1e-6)


def test_contour_layer_labels_from_file_names(spark, contour_dir):
    got = sorted(tuple(r) for r in G.contour_layer_labels(spark, contour_dir).collect())
    assert got == [("East_Coast_Biscayne2019.shp", "Biscayne", "2019", "East Coast Biscayne2019"),
                   ("West_Coast_Surficial.shp", "Surficial", "2024", "West Coast Surficial")]


def test_cell_file_lines_numbered_across_splits(spark, small_dir, tmp_path):
    table = Tables(spark, small_dir).boundary_cells
    lines = [r.text for r in table.orderBy("line_no").collect()]
    path = tmp_path / "boundary.chd"
    path.write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = Fs.read_cell_file(spark, str(path))
        assert read.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in read.collect())
        cells = sorted(tuple(r) for r in S.parse_cell_lines(read).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, text) for i, text in enumerate(lines)]
    assert cells == sorted(tuple(r) for r in S.parse_cell_lines(table).collect())


def test_csv_read_types_by_schema(spark, tmp_path):
    # Made-up permit rows with the kinds of damage hand-edited exports carry.
    text = ("APP_NO,Acres,permit_duration,ignored\n"
            "010101-0000001, 12.5 ,20,x\n"
            "010101-0000002,\"1,234\",nan,x\n"
            "010101-0000003,N/A,,x\n"
            "  010101-0000004  ,NULL, 7 ,x\n")
    (tmp_path / "apps.csv").write_text(text)
    from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("app_no", StringType()),
                         StructField("acres_served", DecimalType(38, 4)),
                         StructField("permit_duration", IntegerType()),
                         StructField("fee_category", StringType())])
    df = Fs.read_csv_table(spark, str(tmp_path / "apps.csv"), schema, {"acres": "acres_served"})
    assert df.schema == schema
    got = sorted((r.app_no, None if r.acres_served is None else float(r.acres_served),
                  r.permit_duration, r.fee_category) for r in df.collect())
    assert got == [("010101-0000001", 12.5, 20, None), ("010101-0000002", None, None, None),
                   ("010101-0000003", None, None, None), ("010101-0000004", None, 7, None)]


def test_county_predicates_one_partition_per_county():
    assert jdbc.county_predicates([6, 8, 11]) == ["cnty_code = 6", "cnty_code = 8", "cnty_code = 11"]
    assert len(jdbc.county_predicates()) == 16
    with pytest.raises(ValueError):
        jdbc.county_predicates([6, 6])
    with pytest.raises(ValueError):
        jdbc.county_predicates([])
    assert jdbc.subquery("SELECT a FROM t;\n") == "(SELECT a FROM t) extract"


def test_contour_line_features_follow_vertices(spark, contour_dir, tmp_path):
    import json
    from wellspring.functions.geo import FLORIDA_EAST_FTUS
    feats = G.write_contour_features(spark, contour_dir, str(tmp_path / "lines")).collect()
    parts = {}
    for name, records in LAYERS.items():
        for rec_no, (shape_type, ps) in enumerate(records, start=1):
            for p, pts in enumerate(ps or []):
                parts[(name, rec_no, p)] = pts
    assert {(f.layer, f.record, f.part) for f in feats} == set(parts)
    vertices = [(k, i, x, y) for k, pts in parts.items() for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame([(i, x, y) for i, (_, _, x, y) in enumerate(vertices)],
                               "i int, x double, y double")
    lon, lat = FLORIDA_EAST_FTUS.to_lonlat(F.col("x"), F.col("y"))
    projected = {r.i: (r.lon, r.lat) for r in df.select("i", lon.alias("lon"), lat.alias("lat")).collect()}
    want = {}
    for i, (k, _, _, _) in enumerate(vertices):
        want.setdefault(k, []).append(list(projected[i]))
    for f in feats:
        doc = json.loads(f.feature)
        assert doc["geometry"]["type"] == "LineString"
        got = doc["geometry"]["coordinates"]
        assert len(got) == len(want[(f.layer, f.record, f.part)])
        assert np.allclose(got, want[(f.layer, f.record, f.part)], rtol=0, atol=1e-12)
        assert doc["properties"]["year"] in ("2019", "2024")


def test_quotes_commas_and_line_breaks_survive_other_csv_readers(spark, tmp_path):
    values = ['say "hi", now', "two\nlines", " spaced ", "é,;", 'ends with "']  # made up for the test
    rows = spark.createDataFrame(list(enumerate(values)), "n int, text string")
    Fs.write_csv(rows.coalesce(1), str(tmp_path / "out"), quote_all=True)
    file, = (tmp_path / "out").glob("part-*")
    with open(file, newline="", encoding="utf-8") as lines:
        assert [r["text"] for r in csv.DictReader(lines)] == values
    back = Fs.read_csv_table(spark, str(tmp_path / "out"), rows.schema)
    assert [r.text for r in back.orderBy("n").collect()] == [v.strip() for v in values]


def test_conform_drops_columns_that_the_mapping_leaves_out(spark):
    raw = spark.createDataFrame([("a", 1, 2)], "App string, n int, v int")
    schema = StructType.fromDDL("app_no string, v int, n long")
    assert list(conform(raw, {"app": "app_no", "N": "n"}, schema).toLocalIterator()) == [("a", None, 1)]
    assert list(conform(raw, {}, schema).toLocalIterator()) == [(None, 2, 1)]
