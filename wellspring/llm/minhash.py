"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two permutations make a whole signature: the first shuffles the shingles once,
the second, shifted by one more step for each coordinate, gives the minima. Equal
bands of coordinates bring documents into loose groups. Within these the
sets themselves decide which documents are linked.

Copies share one set and are compared once. A group is cut into blocks by the
size of its sets, and each pair of blocks is a piece of work of its own,
so a group of any size is compared in full in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.batches import bounded
from wellspring.llm.graphs import components
from wellspring.session import cut_lineage, ship_package

# Words of a shingle, and the least similarity of a link in percent.
SHINGLE_WORDS = 3
LEAST_PERCENT = 85

# Bands of a signature, and the share of pairs at the least similarity that may have none in common.
BANDS = 32
MOST_MISSED = 4e-6

# Shingles and documents in a block of a group.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2000

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"


def band_rows(percent: int) -> int:
    """Coordinates of a band: as many as keep the share of missed pairs below its limit."""
    return max((rows for rows in range(1, 20) if (1 - (percent / 100) ** rows) ** BANDS < MOST_MISSED), default=1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shifted_minimum(values: np.ndarray, shift: int, starts: np.ndarray) -> np.ndarray:
    """Minimum of each set under the second permutation, shifted circularly by ``shift``."""
    out = values + np.uint32(shift)
    out ^= out >> np.uint32(16)
    out *= np.uint32(0x7FEB352D)
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x846CA68B)
    out ^= out >> np.uint32(16)
    return np.minimum.reduceat(out, starts)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text.

    Words are parted by ASCII white space, A-Z are lower-cased. A text of fewer
    words is one shingle, a null text or one without words has none.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    flat = np.empty(ends[-1], object)
    flat[:] = [word for text in split for word in text]
    hashed = hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    sets = []
    for start, end in zip(ends, ends[1:]):
        own, span = hashed[start:end], min(words, end - start)
        rolled = np.full(max(0, end - start - span + 1) if span else 0, span, np.uint64)
        for at in range(span):
            rolled = mixed(rolled * np.uint64(0x9E3779B97F4A7C15) + own[at:at + len(rolled)])
        sets.append(np.unique(rolled))
    return sets


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Signatures of non-empty sets, a row each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shuffled = (mixed(np.concatenate(sets) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
    return np.stack([shifted_minimum(shuffled, shift, starts) for shift in range(size)], axis=1)


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of each signature; the band's number is part of it."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    hashed = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for row in range(parts.shape[2]):
        hashed = mixed(hashed * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return hashed.view(np.int64)


def sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a digest of its set, and its band hashes (null without shingles)."""
    ship_package(documents.sparkSession)

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            full = [s for s in sets if len(s)]
            bands = iter(band_hashes(signatures(full, BANDS * band_rows(percent)), BANDS)) if full else iter(())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(sketched, SKETCH_SCHEMA)


def loose_groups(unique: DataFrame) -> DataFrame:
    """Groups of documents that bands connect: ``node`` and ``component``, with a row for each member."""
    banded = unique.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    links = banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    rest = components(links)
    return rest.unionByName(rest.select(F.col("component").alias("node"), "component").distinct())


def linked(sets: list[np.ndarray], left: np.ndarray, percent: int) -> np.ndarray:
    """The first member of each set's component in a cell.

    ``left`` marks the sets of the cell's first block. Sets of different blocks are compared,
    or all of them if the cell has a single block.
    """
    sizes = np.array(list(map(len, sets)))
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    by_token = owners[np.argsort(tokens, kind="stable")]
    counts = np.bincount(tokens)
    starts, ends = np.cumsum(counts) - counts, np.cumsum(sizes)
    label, single = np.arange(len(sets)), left.all()
    for at in range(len(sets)):
        own = tokens[ends[at] - sizes[at]:ends[at]]
        own = own[counts[own] > 1]
        if not len(own) or not single and left[at]:
            continue
        many = counts[own]
        places = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[own], many)
        shared = np.bincount(by_token[places], minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[at] - shared)
        near &= np.arange(len(sets)) < at if single else left
        if near.any():
            joined = np.unique(np.append(label[near], label[at]))
            label[np.isin(label, joined)] = joined[0]
    return label


def confirmed_links(documents: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links a, b that connect the same documents as all pairs of similar enough sets do.

    ``groups`` has doc_id, n_shingles and component of the documents to compare.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").select("doc_id", "component", "blocks")

    def with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").to_pylist(), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "component", "blocks")] + [pa.array(sets, pa.list_(pa.int64()))],
                ["doc_id", "component", "blocks", "shingles"])

    sets = documents.select("doc_id", "text").join(members, "doc_id").mapInArrow(
        with_sets, "doc_id long, component long, blocks int, shingles array<long>")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def compared() -> pa.RecordBatch:
            ids = np.array([r[0] for r in held])
            first = linked([r[2] for r in held], np.array([r[1] == cell[1] for r in held]), percent)
            moved = first != np.arange(len(ids))
            return pa.record_batch({"a": ids[moved], "b": ids[first[moved]]})

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("component", "low", "high", "doc_id", "own")]
            for *key, doc, block, shingles in zip(*columns, batch.column("shingles")):
                if key != cell:
                    if len(held) > 1:
                        yield compared()
                    cell, held = key, []
                held.append((doc, block, shingles.values.to_numpy()))
        if len(held) > 1:
            yield compared()

    return (cells.select("component", "low", "high", "doc_id", "own", "shingles")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInArrow(links, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (true for that document). Texts without words
    and rows without an id are linked with nothing. Rows of one id are one
    document of several texts.
    """
    sketch = cut_lineage(sketches(documents, words, percent))
    known = sketch.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    unique = cut_lineage(known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                                     F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    groups = cut_lineage(unique.select("doc_id", "n_shingles").join(
        loose_groups(unique).withColumnRenamed("node", "doc_id"), "doc_id"))
    found = components(confirmed_links(documents, groups, words, percent))
    moved = (unique.join(found, unique["doc_id"] == found["node"], "left").filter("copies > 1 OR component IS NOT NULL")
             .select("digest", F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketch.join(moved, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """One document of each group of near copies, that of the smallest id, with its own columns."""
    dropped = near_duplicates(documents, words, percent).filter("NOT kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
