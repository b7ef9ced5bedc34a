"""Property checks of the grid-cell spatial joins against brute force, and of line numbering.

Points are made up on a small integer lattice so that ties, shared cells and
points exactly on cell edges and at the distance limit are common.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wellspring.operators import spatial as G

coord = st.integers(min_value=-20, max_value=20).map(float)
point = st.tuples(coord, coord)
PROPERTY_SETTINGS = settings(max_examples=12, deadline=None,
                             suppress_health_check=[HealthCheck.function_scoped_fixture])


def _seg_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


@PROPERTY_SETTINGS
@given(lefts=st.lists(point, min_size=1, max_size=12), rights=st.lists(point, min_size=0, max_size=12),
       limit=st.integers(min_value=1, max_value=15).map(float))
def test_nearest_within_equals_brute_force(spark, lefts, rights, limit):
    left = spark.createDataFrame([(f"L{i}", x, y) for i, (x, y) in enumerate(lefts)], "k string, x double, y double")
    right = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(rights)], "r int, x double, y double")
    got = sorted(tuple(r) for r in G.nearest_within(left, right, limit, ["k"], ["r"]).collect())
    want = []
    for i, (lx, ly) in enumerate(lefts):
        d = [(math.sqrt((lx - rx) ** 2 + (ly - ry) ** 2), j) for j, (rx, ry) in enumerate(rights)]
        if d and min(d)[0] <= limit:
            best = min(d)[0]
            want += [(f"L{i}", j, dist) for dist, j in d if dist == best]
    assert got == sorted(want)


@PROPERTY_SETTINGS
@given(points=st.lists(point, min_size=1, max_size=12),
       segments=st.lists(st.tuples(point, point), min_size=1, max_size=6),
       distance=st.integers(min_value=1, max_value=12).map(float))
def test_within_buffer_equals_brute_force(spark, points, segments, distance):
    pts = spark.createDataFrame([(f"P{i}", x, y) for i, (x, y) in enumerate(points)],
                                "k string, xcoord double, ycoord double")
    segs = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b in segments],
                                 "x1 double, y1 double, x2 double, y2 double")
    got = {r.k: r.distance for r in G.within_buffer_rows(pts, segs, distance, ["k"]).collect()}
    want = {}
    for i, (x, y) in enumerate(points):
        d = min(_seg_dist(x, y, a[0], a[1], b[0], b[1]) for a, b in segments)
        if d <= distance:
            want[f"P{i}"] = d
    assert set(got) == set(want)
    for k, d in want.items():
        assert math.isclose(got[k], d, rel_tol=1e-12, abs_tol=1e-12)


line_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=40)


@PROPERTY_SETTINGS
@given(lines=st.lists(line_text, min_size=1, max_size=120),
       split_bytes=st.integers(min_value=64, max_value=400))
def test_numbered_lines_exact_for_any_split(spark, tmp_path_factory, lines, split_bytes):
    from wellspring.sources.files import numbered_lines
    path = tmp_path_factory.mktemp("lines") / "model.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = sorted(tuple(r) for r in numbered_lines(spark, str(path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, text) for i, text in enumerate(lines)]
