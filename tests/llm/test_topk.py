"""Top-k search against scores of all pairs."""

import math
import random

import pytest

from wellspring.llm import topk


def expected(queries, vectors, k):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(64 * x) for x in v]
    out = []
    for q, a in dict(queries).items():
        if q is None or not usable(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(whole(a), whole(b))), v)
                        for v, b in vectors if v is not None and v != q and usable(b))[:k]
        out += [(q, n + 1, v, max(-2**63, min(2**63 - 1, -s))) for n, (s, v) in enumerate(scores)]
    return sorted(out)


def found(spark, queries, vectors, k, parts=5):
    frame = lambda rows: spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, block int")
    return sorted(map(tuple, topk.top_k(frame(queries), frame(vectors).repartition(parts), k).collect()))


@pytest.mark.parametrize("blocks", [(3, 17), (1024, 8192)])
def test_same_as_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", blocks[1])
    made = random.Random(2)  # made-up vectors: many ties, copies, and rows that take no part
    vectors = [(n, [made.choice([-1.0, -0.3, 0.0, 0.26, 0.9]) for _ in range(6)]) for n in range(150)]
    vectors += [(n + 200, [0.5] * 6) for n in range(60)] + [(300, None), (301, [1.0, None]), (302, [math.nan] * 6),
                                                            (303, [math.inf] * 6), (304, [0.7]), (305, []), (None, [1.0] * 6)]
    queries = [v for v in vectors if v[0] is None or v[0] % 20 == 0 or v[0] > 299]
    assert found(spark, [*queries, queries[0]], vectors, 5) == expected(queries, vectors, 5)


def test_huge_components_are_exact(spark):
    vectors = [(n, [1e7 + n * 0.7, -3e6, float(n)]) for n in range(12)]
    assert found(spark, vectors[:2], vectors, 4) == expected(vectors[:2], vectors, 4)


def test_fewer_than_k_and_none(spark):
    vectors = [(1, [1.0]), (2, [2.0]), (3, [-2.0])]
    assert found(spark, vectors[:1], vectors, 20) == expected(vectors[:1], vectors, 20)
    assert found(spark, [], vectors, 20) == [] and found(spark, vectors, [], 20) == []
