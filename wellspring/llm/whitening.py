"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Covariances are never built. Each product of the covariance with a few
directions is one pass over the vectors, centred before they are multiplied, and the
components come from these products alone (see ``eigen``). What a task sends back is
one small array, whatever it has read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.eigen import leading_pairs
from wellspring.llm.vectors import from_bytes, to_bytes, usable_rows
from wellspring.session import cut_lineage, ship_package

COMPONENTS = 8

# Each entry c becomes floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000

# Rows of a packed block, and bytes of blocks that a task reads in each pass.
BLOCK_ROWS = 4096
TASK_BYTES = 64 << 20

PACKED_SCHEMA = "ids binary, rows binary, n_rows long"
WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def packed(vectors: DataFrame, width: int) -> DataFrame:
    """The usable vectors as blocks of whole numbers."""
    ship_package(vectors.sparkSession)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                places, matrix = usable_rows(part.column(0), part.column(1), width)
                if len(places):
                    ids = part.column(0).take(pa.array(places)).to_numpy().astype(np.int64)
                    yield pa.record_batch({"ids": [ids.tobytes()], "rows": [to_bytes(np.floor(SCALE * matrix) + OFFSET)],
                                           "n_rows": np.array([len(places)])})

    return vectors.select("vec_id", "embedding").mapInArrow(blocks, PACKED_SCHEMA)


def unpacked(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and rows of each block."""
    for batch in batches:
        for ids, rows in zip(batch.column(0), batch.column(1)):
            numbers = np.frombuffer(ids.as_buffer(), np.int64)
            yield numbers, from_bytes(rows.as_buffer(), width, len(numbers))


def total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``part`` gives for the rows of each block, flattened."""
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for _, rows in unpacked(batches, width):
            values = part(rows).ravel()
            so_far = values if so_far is None else so_far + values
        if so_far is not None:
            yield pa.record_batch({"place": np.arange(len(so_far), dtype=np.int32), "value": so_far})

    sums = blocks.mapInArrow(parts, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def deviations(rows: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """Sum over the dimensions of (n * row - rest)^2 for each row, exact; null if a long can't hold it."""
    most = (n * np.abs(rows).max(initial=0) + np.abs(rest).max(initial=0)) ** 2 * rows.shape[1]
    if most < 2.0 ** 62:
        return pa.array((((n * rows.astype(np.int64) - rest.astype(np.int64))) ** 2).sum(1))
    as_integers = np.frompyfunc(int, 1, 1)
    sums = ((n * as_integers(rows) - as_integers(rest)) ** 2).sum(1)
    return pa.array([value if value < 2 ** 63 else None for value in sums], pa.int64())


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each vector on the ``count`` leading components.

    ``vectors`` has vec_id and embedding; other columns don't matter. Rows without
    an id take no part, nor do vectors that are null or hold null or non-finite
    entries; shorter vectors count as filled up with zeros, repeated rows count each time.
    Returns a row for each vector and component, with the number of vectors ``n``,
    the share of the whole variance that the component explains, and how far the covariance of
    the result is from the identity. Without any vector there are no rows. A component
    without variance has null for ``whitened``. ``deviation`` is null beyond a long. Sums are exact
    as long as doubles hold the whole numbers in them.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    nothing = spark.createDataFrame([], WHITENED_SCHEMA)
    if width <= 0:
        return nothing
    blocks = cut_lineage(packed(vectors, width))
    n = blocks.agg(F.sum("n_rows")).first()[0]
    if not n:
        return nothing
    blocks = blocks.coalesce(max(1, -(-n * width * 4 // TASK_BYTES)))

    sums = total(blocks, width, lambda rows: rows.sum(0))
    # The mean in two parts: a whole number, which leaves rows exact, and what is left of it.
    middle = np.round(sums / n)
    rest = sums - n * middle
    offset = rest / n
    variances = total(blocks, width, lambda rows: ((rows - middle - offset) ** 2).sum(0)) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - middle - offset
            return centred.T @ (centred @ directions)
        return total(blocks, width, part).reshape(width, -1) / n

    values, components = leading_pairs(product, width, count)
    varied = values > width * np.finfo(float).eps * max(variances.sum(), 1e-300)
    scaled = components[:, varied] / np.sqrt(values[varied])
    whole = variances.sum()
    shares = [float(v / whole) if whole else None for v in values]

    def squares(rows: np.ndarray) -> np.ndarray:
        found = (rows - middle - offset) @ scaled
        return np.vstack([found.T @ found, found.sum(0)])

    kept = int(varied.sum())
    error = None
    if kept:
        moments = total(blocks, width, squares).reshape(kept + 1, kept) / n
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(kept)).max())

    def coordinates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in unpacked(batches, width):
            found = np.full((len(ids), len(values)), np.nan)
            found[:, varied] = (rows - middle - offset) @ scaled
            each = np.repeat(np.arange(len(ids)), len(values))
            yield pa.record_batch({
                "vec_id": ids[each], "component": np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(ids)),
                "n": np.full(len(each), n, np.int64), "deviation": deviations(rows - middle, n, rest).take(pa.array(each)),
                "whitened": pa.array(found.ravel(), from_pandas=True),
                "explained": pa.array(shares * len(ids), pa.float64()),
                "identity_error": pa.array([error] * len(each), pa.float64())})

    return blocks.mapInArrow(coordinates, WHITENED_SCHEMA)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
