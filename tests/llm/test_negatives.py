"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspring.llm import negatives


def expected(rows, is_anchor):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, vector, label in {i: (i, v, l) for i, v, l in usable if is_anchor(i)}.values():
        scored = sorted((-score(vector, v), i, l == label) for i, v, l in usable if i != anchor)
        for high, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 80 * -high <= 100 * -s[0] <= 100 * -high][:5]
            out += [(anchor, positive, rank + 1, i, -high, -s) for rank, (s, i, _) in enumerate(near)]
    return sorted(out)


def found(spark, rows, is_anchor):
    frame = spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    return sorted(map(tuple, negatives.hard_negatives(frame.repartition(4), is_anchor).collect()))


@pytest.mark.parametrize("sizes", [(32_768, 65_536, 64, 16), (11, 9, 4, 3)])
def test_same_as_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK_ROWS", "ANCHORS_PER_ROUND", "ANCHORS_AT_ONCE", "FIRST_LOOK"), sizes):
        monkeypatch.setattr(negatives, name, size)
    made = random.Random(5)  # made-up vectors around a few centres, with many ties
    centres = [[made.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = [(n, [round(c + made.gauss(0, 0.2), 1) for c in made.choice(centres)], made.randrange(3)) for n in range(200)]
    rows += [(n, [0.4] * 5, n % 2) for n in range(300, 330)] + [(400, [0.0] * 5, 1), (401, [0.0] * 5, 2)]
    rows += [(500, None, 1), (510, [1.0, None], 1), (520, [math.nan] * 5, 1), (530, [1.0] * 5, None), (None, [1.0] * 5, 1),
             (540, [0.7], 0), (550, [], 0)]
    assert found(spark, rows, F.expr("vec_id % 10 = 0")) == expected(rows, lambda i: i % 10 == 0)


def test_windows_keep_every_row_in_range():
    made = np.random.default_rng(3)
    rows, anchors = made.standard_normal((400, 3)) * made.uniform(0, 9, (400, 1)), made.standard_normal((30, 3))
    direction = np.eye(1, 3)
    to_rows, to_anchors = (negatives.angles_to(x, direction)[:, 0] for x in (rows, anchors))
    scores = anchors @ rows.T
    for low, high in ((-1, 1), (2, 3), (-4, -2), (0, 0.1), (5, 50)):
        begins, ends = negatives.angle_window(to_anchors, np.linalg.norm(anchors, axis=1), np.full(30, low), np.full(30, high),
                                              np.linalg.norm(rows, axis=1))
        inside = (to_rows >= begins[:, None]) & (to_rows <= ends[:, None])
        assert inside[(scores >= low) & (scores <= high)].all()


def test_huge_components_and_empty_tables(spark):
    rows = [(n, [3e6 + n * 0.7, -1e6, float(n)], n % 2) for n in range(12)]
    assert found(spark, rows, F.col("vec_id") < 3) == expected(rows, lambda i: i < 3)
    assert found(spark, [], F.lit(True)) == [] and found(spark, [(1, [1.0], 1)], F.lit(True)) == []
