"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Each row has a stored angle to the nearest of a few reference directions. The angles of
an anchor and of a row to the same direction bound the angle between the two, and with
their norms the score. Rows are kept sorted by that angle, so the rows whose
bounds reach into the wanted range of scores are one window for each direction,
and only these are scored.

Anchors are taken in rounds of bounded size, each held against all rows where they
lie. A first look at every sixteenth row gives each search a cutoff that its
true results reach; the second look, at all rows, lists little beyond them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.vectors import from_bytes, to_bytes, usable_rows
from wellspring.session import cut_lineage, ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 5

# Share of a positive's score that a hard negative has at least, in percent.
LEAST_PERCENT = 80

REFERENCES = 16
REFERENCE_SAMPLE = 512
BLOCK_ROWS = 32_768
ANCHORS_PER_ROUND = 65_536
ANCHORS_AT_ONCE = 64
FIRST_LOOK = 16

# What angles and scores may be off by rounding.
ANGLE_SLACK = 1e-6
SCORE_SLACK = 1e-9

LONG = np.iinfo(np.int64)

BLOCK_SCHEMA = "ids binary, labels binary, rows binary, cells binary, angles binary, norms binary"
ANCHOR_SCHEMA = "anchor_id long, label long, row binary"
FOUND_SCHEMA = "search long, vec_id long, score long"


class Searches(NamedTuple):
    """Searches of one round: each wants scores of its anchor from ``low`` to ``high``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each unit direction; a right angle for rows of zeros."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.arccos(np.clip(rows @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


def reference_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Directions far apart from each other, chosen among a fixed number of rows. They decide speed, not results."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).select("vec_id", "embedding").toArrow()
    sample = sample.combine_chunks()
    columns = [sample.column(n).combine_chunks() for n in (0, 1)]
    _, rows = usable_rows(*columns, width)
    rows = rows[np.linalg.norm(rows, axis=1) > 0]
    if not len(rows):
        return np.eye(1, width)
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < REFERENCES and nearest.min() < 0.999:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def packed(vectors: DataFrame, width: int, directions: np.ndarray) -> DataFrame:
    """Usable rows as blocks of whole numbers, sorted by their nearest direction and the angle to it."""
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                places, matrix = usable_rows(part.column(0), part.column(1), width)
                if not len(places):
                    continue
                ids, labels = (part.column(n).take(pa.array(places)).to_numpy().astype(np.int64) for n in (0, 2))
                rows = np.floor(SCALE * matrix)
                angles = angles_to(rows, directions)
                cells = angles.argmin(1)
                angles = angles.min(1)
                order = np.lexsort((angles, cells))
                norms = np.linalg.norm(rows, axis=1)
                yield pa.record_batch({
                    "ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()], "rows": [to_bytes(rows[order])],
                    "cells": [cells[order].tobytes()], "angles": [angles[order].tobytes()], "norms": [norms[order].tobytes()]})

    labelled = vectors.filter("label IS NOT NULL").select("vec_id", "embedding", F.col("label").cast("long"))
    return labelled.mapInArrow(blocks, BLOCK_SCHEMA)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whole-number inner products of all rows; those beyond a long stop at its ends."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 2.0 ** 53:
        return (left @ right.T).astype(np.int64)
    as_integers = np.frompyfunc(int, 1, 1)
    return np.clip(as_integers(left) @ as_integers(right).T, LONG.min, LONG.max).astype(np.int64)


def angle_window(angle: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray,
                 norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles to a direction that rows of such norms need to score from ``low`` to ``high`` with each anchor."""
    low, high = low - SCORE_SLACK * np.abs(low), high + SCORE_SLACK * np.abs(high)
    tiny = np.finfo(float).tiny
    longest, shortest = np.maximum(norm * norms.max(), tiny), np.maximum(norm * norms.min(), tiny)
    with np.errstate(over="ignore"):
        widest = np.arccos(np.clip(low / np.where(low > 0, longest, shortest), -1, 1))
        narrowest = np.arccos(np.clip(high / np.where(high > 0, shortest, longest), -1, 1))
    return (np.maximum(angle - widest, narrowest - angle) - ANGLE_SLACK,
            np.minimum(angle + widest, 2 * np.pi - narrowest - angle) + ANGLE_SLACK)


def best_per_search(search: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each search, ties to the smaller id."""
    order = np.lexsort((ids, -scores, search))
    ordered = search[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def found_in_block(block: dict[str, np.ndarray], anchors: Anchors, searches: Searches, own_label: bool, k: int,
                   directions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best rows of a block for each search, some anchors at a time."""
    angles, norms = angles_to(anchors.rows, directions), np.linalg.norm(anchors.rows, axis=1)
    starts = np.searchsorted(block["cells"], np.arange(len(directions) + 1))
    firsts = np.searchsorted(searches.anchor, np.arange(len(anchors.ids) + 1))
    asked = np.flatnonzero(np.diff(firsts))
    if not len(asked):
        return
    low, high = np.minimum.reduceat(searches.low, firsts[asked]), np.maximum.reduceat(searches.high, firsts[asked])
    # Neighbours in angle share most of their windows.
    order = np.lexsort((angles.min(1)[asked], angles.argmin(1)[asked]))
    asked, low, high = asked[order], low[order], high[order]
    for at in range(0, len(asked), ANCHORS_AT_ONCE):
        some, least, most = (values[at:at + ANCHORS_AT_ONCE] for values in (asked, low, high))
        pairs = []
        for cell, (start, end) in enumerate(zip(starts, starts[1:])):
            if start == end:
                continue
            begins, ends = angle_window(angles[some, cell], norms[some], least, most, block["norms"][start:end])
            wanted = begins <= ends
            if not wanted.any():
                continue
            sorted_angles = block["angles"][start:end]
            first = start + np.searchsorted(sorted_angles, begins[wanted].min())
            last = start + np.searchsorted(sorted_angles, ends[wanted].max(), "right")
            if first >= last:
                continue
            inside = some[wanted]
            scores = exact_scores(anchors.rows[inside], block["rows"][first:last])
            same = anchors.labels[inside][:, None] == block["labels"][first:last]
            fits = ((scores >= least[wanted][:, None]) & (scores <= most[wanted][:, None]) & (same == own_label)
                    & (anchors.ids[inside][:, None] != block["ids"][first:last]))
            rows, columns = np.nonzero(fits)
            pairs.append((inside[rows], block["ids"][first:last][columns], scores[rows, columns]))
        if not pairs:
            continue
        anchor, ids, scores = (np.concatenate(values) for values in zip(*pairs))
        counts = (firsts[anchor + 1] - firsts[anchor])
        each = np.repeat(np.arange(len(anchor)), counts)
        search = firsts[anchor][each] + np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        inside = (scores[each] >= searches.low[search]) & (scores[each] <= searches.high[search])
        search, each = search[inside], each[inside]
        best = best_per_search(search, ids[each], scores[each], k)
        yield search[best], ids[each][best], scores[each][best]


def looked_up(blocks: DataFrame, anchors: Anchors, searches: Searches, own_label: bool, k: int, step: int,
              directions: np.ndarray) -> DataFrame:
    """The k best rows of each search among every ``step``-th row, with their rank."""
    width = directions.shape[1]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_buffer() for name in batch.schema.names}
                block = {name: np.frombuffer(row[name], np.int64)[::step] for name in ("ids", "labels", "cells")}
                block |= {name: np.frombuffer(row[name])[::step] for name in ("angles", "norms")}
                block["rows"] = from_bytes(row["rows"], width, row["ids"].size // 8)[::step]
                for search, ids, scores in found_in_block(block, anchors, searches, own_label, k, directions):
                    yield pa.record_batch({"search": search, "vec_id": ids, "score": scores})

    ranked = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    return blocks.mapInArrow(find, FOUND_SCHEMA).withColumn("rank", ranked).filter(F.col("rank") <= k)


def best_matches(blocks: DataFrame, anchors: Anchors, searches: Searches, own_label: bool, k: int,
                 directions: np.ndarray) -> DataFrame:
    """The k best rows of each search among all rows, with cutoffs from a first look at some of them."""
    first = looked_up(blocks, anchors, searches, own_label, k, FIRST_LOOK, directions).filter(F.col("rank") == k)
    low = searches.low.copy()
    for search, cutoff in first.select("search", "score").collect():
        low[search] = max(low[search], cutoff)
    return looked_up(blocks, anchors, searches._replace(low=low), own_label, k, 1, directions)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    ``vectors`` has vec_id, embedding and label; other columns don't matter. Each component x counts
    as floor(256 * x), and a score is the inner product of such vectors. Rows without id or
    label take no part, nor do vectors that are null or hold null or non-finite components;
    shorter ones count as filled up with zeros. Positives are the rows of the anchor's label with the highest
    scores. Negatives score from 80 to 100 percent of the positive, the highest first.
    All ties go to the smaller id. A repeated row can be found each time, and an anchor never finds rows of its own id;
    of rows that repeat an anchor's id, one is the anchor. An anchor without positives, or a
    positive without negatives, has no rows. Scores beyond a long stop at its ends.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    if width <= 0:
        return spark.createDataFrame([], schema)
    directions = reference_directions(vectors, width)
    blocks = cut_lineage(packed(vectors, width, directions))

    chosen = vectors.filter(is_anchor & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    usable = chosen.filter(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    once = usable.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
    once = cut_lineage(once.select("vec_id", "row.label", "row.embedding"))
    rounds = -(-once.count() // ANCHORS_PER_ROUND)
    found = [found_for(blocks, once.filter(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number), width, directions,
                       positives, negatives) for number in range(rounds)]
    result = spark.createDataFrame([], schema)
    for part in found:
        result = result.unionByName(part)
    return result


def found_for(blocks: DataFrame, chosen: DataFrame, width: int, directions: np.ndarray, positives: int,
              negatives: int) -> DataFrame:
    """The hard negatives of one round of anchors."""
    spark = blocks.sparkSession
    table = chosen.select("vec_id", "embedding", F.col("label").cast("long")).toArrow().combine_chunks()
    ids, embeddings, labels = (table.column(n).combine_chunks() for n in range(3))
    _, rows = usable_rows(ids, embeddings, width)
    anchors = Anchors(ids.to_numpy(), labels.to_numpy(), np.floor(SCALE * rows))
    every = np.arange(len(anchors.ids))
    anything = Searches(every, np.full(len(every), LONG.min), np.full(len(every), LONG.max))
    best = best_matches(blocks, anchors, anything, True, positives, directions)
    # At most ``positives`` rows for each anchor of the round.
    pairs = np.array(sorted(best.filter("score >= 0").select("search", "rank", "vec_id", "score").collect()),
                     np.int64).reshape(-1, 4)
    anchor, positive, score = pairs[:, 0], pairs[:, 2], pairs[:, 3]
    least = score - (score // 100) * (100 - LEAST_PERCENT) - (score % 100) * (100 - LEAST_PERCENT) // 100
    near = best_matches(blocks, anchors, Searches(anchor, least, score), False, negatives, directions)
    asked = spark.createDataFrame(pa.table({"search": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor],
                                            "positive_id": positive, "positive_score": score}))
    return near.join(asked, "search").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                             "positive_score", F.col("score").alias("negative_score"))
