"""Exact top-k search by inner product, with one safe cutoff for each query.

A vector's score is the sum of its scores over slices of the dimensions. In a
first pass every slice of every block lists its best vectors, and the k-th best
total among them is a cutoff that no true result lies below. A result that
reaches the cutoff reaches an equal share of it in at least one slice, so a second
pass gathers the entries with such a share, drops those whose upper bound is too low,
and works out the totals of the rest.

Queries and vectors travel in packed blocks. Each pair of blocks is a row of
its own, so work spreads evenly and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.session import cut_lineage, ship_package

SLICES = 2
QUERIES_PER_BLOCK = 1024
VECTORS_PER_BLOCK = 8192

# Doubles hold whole numbers exactly up to here.
EXACT = 2.0 ** 53
LONG = np.iinfo(np.int64)

BLOCK_SCHEMA = "block long, ids binary, vectors binary"
FOUND_SCHEMA = "block long, query_id long, vec_id long, score long"


def packed(vectors: DataFrame, scale: float, most: int) -> DataFrame:
    """Vectors as blocks of at most ``most`` rows, each component x turned into floor(scale * x).

    Rows without an id take no part, nor do vectors that are null or hold null or
    non-finite components. Shorter vectors count as filled up with zeros.
    """
    ship_package(vectors.sparkSession)

    def block(ids: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.zeros((len(rows), max(map(len, rows))))
        for at, row in enumerate(rows):
            matrix[at, :len(row)] = row
        return pa.record_batch({"block": pa.array([ids[0]], pa.int64()), "ids": pa.array([np.array(ids, np.int64).tobytes()]),
                                "vectors": pa.array([matrix.tobytes()])})

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            for number, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if number is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(values).all():
                    ids.append(number)
                    rows.append(values)
                if len(rows) == most:
                    yield block(ids, rows)
                    ids, rows = [], []
        if rows:
            yield block(ids, rows)

    return vectors.select("vec_id", "embedding").mapInArrow(blocks, BLOCK_SCHEMA)


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)


def products(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Whole-number scores of every slice; as Python integers where doubles can't hold them."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    if not most < EXACT:
        as_integers = np.frompyfunc(int, 1, 1)
        queries, vectors = as_integers(queries), as_integers(vectors)
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at_least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= at_least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def local_lists(query_ids: np.ndarray, ids: np.ndarray, slices: list[np.ndarray], k: int) -> Iterator[tuple]:
    """Per query, the best totals among the vectors that lead in some slice."""
    total = sum(slices)
    lead = [np.argpartition(-s, min(k, len(ids) - 1), axis=1)[:, :k + 1] for s in slices]
    for row, query in enumerate(query_ids):
        seen = np.unique(np.concatenate([places[row] for places in lead]))
        seen = seen[ids[seen] != query]
        yield row, seen[best(total[row, seen], ids[seen], k)], total


def sufficient(query_ids: np.ndarray, ids: np.ndarray, slices: list[np.ndarray], cutoffs: np.ndarray,
               k: int) -> Iterator[tuple]:
    """Per query, the best totals among all vectors that can reach the cutoff."""
    total = sum(slices)
    for row, query in enumerate(query_ids):
        share = cutoffs[row] / SLICES
        listed = np.zeros(len(ids), bool)
        bound = np.zeros(len(ids), slices[0].dtype)
        for scores in slices:
            enough = (scores[row] >= share).astype(bool)
            listed |= enough
            bound = bound + np.where(enough, scores[row], share)
        places = np.flatnonzero(listed & (bound >= cutoffs[row]).astype(bool) & (ids != query))
        places = places[(total[row, places] >= cutoffs[row]).astype(bool)]
        yield row, places[best(total[row, places], ids[places], k)], total


def compared(pairs: DataFrame, k: int) -> DataFrame:
    """The k best entries of each query in each pair of blocks; all that count if a cutoff is given."""
    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                query_ids, queries = unpacked(pair["query_ids"], pair["queries"])
                ids, vectors = unpacked(pair["ids"], pair["vectors"])
                slices = products(queries, vectors)
                if pair["cutoffs"] is None:
                    found = local_lists(query_ids, ids, slices, k)
                else:
                    known = {c["query_id"]: c["cutoff"] for c in pair["cutoffs"]}
                    least = np.array([known.get(q, -np.inf) for q in query_ids.tolist()])
                    found = sufficient(query_ids, ids, slices, least, k)
                rows = [(query_ids[row], ids[places], total[row, places]) for row, places, total in found]
                sizes = [len(places) for _, places, _ in rows]
                scores = np.concatenate([s for _, _, s in rows])
                if scores.dtype == object:
                    scores = np.array([min(LONG.max, max(LONG.min, s)) for s in scores], np.int64)
                yield pa.record_batch({
                    "block": np.full(sum(sizes), pair["block"], np.int64),
                    "query_id": np.repeat(np.array([q for q, _, _ in rows], np.int64), sizes),
                    "vec_id": np.concatenate([i for _, i, _ in rows]), "score": scores.astype(np.int64)})

    return pairs.mapInArrow(entries, FOUND_SCHEMA)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Both inputs have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. A query never finds rows of its own
    id; repeated queries count once, repeated vectors each time. Scores beyond a long stop at its ends.
    """
    once = queries.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    groups = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    asked = cut_lineage(packed(once.repartition(groups, "vec_id"), scale, QUERIES_PER_BLOCK)).select(
        "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    held = cut_lineage(packed(vectors, scale, VECTORS_PER_BLOCK)).select("ids", "vectors", F.col("block").alias("held"))
    rows, columns = max(1, asked.count()), max(1, held.count())

    def pairs(asked: DataFrame) -> DataFrame:
        """Each query block beside each vector block, dealt over a grid of rows and columns."""
        left = asked.withColumns({"row": F.pmod(F.xxhash64("block"), F.lit(rows)),
                                  "column": F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))})
        right = held.withColumns({"column": F.pmod(F.xxhash64("held"), F.lit(columns)).cast("int"),
                                  "row": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long")))})
        return left.join(right, ["row", "column"]).select("block", "query_ids", "queries", "ids", "vectors", "cutoffs")

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    no_cutoff = F.lit(None).cast("array<struct<query_id:bigint,cutoff:double>>")
    first = compared(pairs(asked.withColumn("cutoffs", no_cutoff)), k).withColumn("rank", ranked).filter(F.col("rank") == k)
    # A rounded double must not exceed the whole number it stands for.
    safe = F.col("score").cast("double") - F.abs(F.col("score").cast("double")) * 2.0 ** -50
    cutoffs = first.groupBy("block").agg(F.collect_list(F.struct("query_id", safe.alias("cutoff"))).alias("cutoffs"))
    informed = asked.join(cutoffs, "block", "left").withColumn(
        "cutoffs", F.coalesce("cutoffs", F.array().cast("array<struct<query_id:bigint,cutoff:double>>")))
    return (compared(pairs(informed), k).withColumn("rank", ranked).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)
