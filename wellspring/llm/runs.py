"""Runs of words that an earlier place already has, wherever they start and end.

A piece of words is an anchor if no piece near it has a smaller hash. Every run of the
least length holds an anchor, and equal runs hold equal ones. So places that
share a run meet at an anchor, each with the words around it, and all runs through
the anchor are compared there. Anchors that occur once are left out before that.

Where the same few words go on and on, an anchor comes back at even steps with the same words
around it. Such a stretch is one place, whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.batches import bounded
from wellspring.session import ship_package

# Hashes of words that a task remembers at a time.
MOST_WORDS = 1 << 20

# Bits of the filter for anchors that occur again. Where they run short, more anchors are
# compared than need be; the runs found are the same.
FILTER_BITS = 1 << 28

# Places of an anchor that one task compares. Commoner anchors are compared window by window instead, over many tasks.
MOST_PLACES = 50_000

PLACE_SCHEMA = "anchor long, doc_id long, text_hash long, at int, step int, last int, n_words int, around binary"
WINDOW_SCHEMA = "key long, doc_id long, text_hash long, at int, begin int, step int, last int"
RUN_SCHEMA = "doc_id long, text_hash long, first int, last int, kept_in long"


class WordHashes(dict):
    """The 64-bit hash of each word asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return found


def joined(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes; the order counts."""
    mixed = (one * np.uint64(0x9E3779B97F4A7C15)) ^ (other + np.uint64(0x632BE59BD9B4E019))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def folded(values: np.ndarray, length: int, pair: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``pair`` over every stretch of ``length`` values of the last axis, by doubling; stretches may overlap in it."""
    done = 1
    while 2 * done <= length:
        values = pair(values[..., :-done], values[..., done:])
        done *= 2
    rest = length - done
    return pair(values[..., :values.shape[-1] - rest], values[..., rest:]) if rest else values


def anchors(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors among at least ``least`` hashed words."""
    pieces = folded(words, least // 2, joined)
    near = least - least // 2 + 1
    smallest = np.pad(folded(pieces, near, np.minimum), near - 1)
    at = np.flatnonzero(folded(smallest, near, np.maximum) == pieces)
    return at, pieces[at]


def hashed_words(text: str, hashes: WordHashes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def anchor_filter(documents: DataFrame, least: int) -> tuple[bytes, np.ndarray]:
    """Bits of the anchors that occur more than once, and the anchors too common for one task.

    Of the latter there is at most one for every ``MOST_PLACES`` anchors of the documents.
    """
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in bounded(batches, "text"):
            parts = []
            for text in batch.column("text").to_pylist():
                words = hashed_words(text, hashes)
                if len(words) >= least:
                    anchor, times = np.unique(anchors(words, least)[1], return_counts=True)
                    parts += [anchor, anchor[times > 1]]
            if parts:
                yield pa.record_batch([pa.array(np.concatenate(parts).view(np.int64))], ["anchor"])

    again = documents.select("text").mapInArrow(found, "anchor long").groupBy("anchor").count().filter("count > 1")
    slot = F.col("anchor").bitwiseAND(FILTER_BITS - 1) + 1
    parts = again.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"),
        F.collect_list(F.when(F.col("count") > MOST_PLACES, F.col("anchor"))).alias("common")).collect()
    bits = bytearray(FILTER_BITS // 8)
    for part in parts:
        start = (part.part - 1) * len(part.bits)
        bits[start:start + len(part.bits)] = part.bits
    return bytes(bits), np.array(sorted(anchor for part in parts for anchor in part.common), np.int64)


def stretches(at: np.ndarray, anchor: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First places of stretches in which an anchor comes back at even steps amid the same words; their steps and last places."""
    steps = np.diff(at)
    same = (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1]).all(1)
    goes_on = same.copy()
    goes_on[1:] &= ~same[:-1] | (steps[1:] == steps[:-1])
    firsts = np.flatnonzero(np.append(True, ~goes_on))
    lasts = np.append(firsts[1:], len(at)) - 1
    return firsts, np.where(lasts > firsts, np.append(steps, 1)[firsts], 1), at[lasts]


def anchor_places(documents: DataFrame, least: int, bits: bytes) -> DataFrame:
    """Every anchor that may occur again, with its place and the hashed words around it."""
    side = least - least // 2
    beside = np.concatenate([np.arange(side), np.arange(side) + side + least // 2])
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hashes = np.frombuffer(shared.value, np.uint8), WordHashes()
        for batch in bounded(batches, "text"):
            parts = []
            for doc, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))):
                words = hashed_words(text, hashes)
                if len(words) < least:
                    continue
                at, anchor = anchors(words, least)
                slot = (anchor & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                again = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                at, anchor = at[again], anchor[again]
                if not len(at):
                    continue
                around = np.pad(words.astype(np.uint32), side)[at[:, None] + beside]
                firsts, step, last = stretches(at, anchor, around)
                numbers = (at[firsts], step, last, np.full(len(firsts), len(words)))
                parts.append((anchor[firsts].view(np.int64), np.full(len(firsts), doc, np.int64),
                              np.full(len(firsts), text_hash, np.int64), *(n.astype(np.int32) for n in numbers), around[firsts]))
            if parts:
                *columns, around = map(np.concatenate, zip(*parts))
                ends = np.arange(len(around) + 1, dtype=np.int32) * (8 * side)
                packed = pa.Array.from_buffers(pa.binary(), len(around), [None, pa.py_buffer(ends), pa.py_buffer(around.tobytes())])
                yield pa.record_batch([*map(pa.array, columns), packed],
                                      ["anchor", "doc_id", "text_hash", "at", "step", "last", "n_words", "around"])

    return documents.select("doc_id", "text_hash", "text").mapInArrow(found, PLACE_SCHEMA)


def windows(batch: pa.RecordBatch, least: int) -> tuple[np.ndarray, ...]:
    """All windows of ``least`` words through the anchors of a batch: row, hash, beginning, and last beginning in a stretch."""
    side = least - least // 2
    anchor, at, last, n_words = (batch.column(name).to_numpy() for name in ("anchor", "at", "last", "n_words"))
    around = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint32).reshape(-1, 2 * side).astype(np.uint64)
    through = folded(np.hstack([around[:, :side], anchor.view(np.uint64)[:, None], around[:, side:]]), side + 1, joined)
    before = np.arange(side + 1) - side
    begin, end = at[:, None].astype(np.int64) + before, last[:, None].astype(np.int64) + before
    row, column = np.nonzero((begin >= 0) & (end + least <= n_words[:, None]))
    return row, through[row, column], begin[row, column], end[row, column]


def compared_by_window(places: DataFrame, least: int) -> DataFrame:
    """Repeated runs through anchors of any number of places: each window finds its first place by itself."""
    def exploded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, key, begin, last = windows(batch, least)
                own = [batch.column(name).to_numpy()[row] for name in ("doc_id", "text_hash", "at")]
                yield pa.record_batch([pa.array(values) for values in (
                    key.view(np.int64), *own, begin.astype(np.int32), batch.column("step").to_numpy()[row], last.astype(np.int32))],
                    ["key", "doc_id", "text_hash", "at", "begin", "step", "last"])

    each = places.mapInArrow(exploded, WINDOW_SCHEMA)
    firsts = each.groupBy("key").agg(F.min(F.struct("doc_id", "text_hash", "begin")).alias("kept"), F.count("*").alias("n"),
                                     F.max(F.col("last") - F.col("begin")).alias("stretch")).filter("n > 1 OR stretch > 0")
    behind = F.col("kept.begin") + least - F.col("begin")
    own = (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash"))
    skipped = F.when(own & (behind > 0), F.ceil(behind / F.col("step")) * F.col("step")).otherwise(0)
    later = each.join(firsts, "key").withColumn("first", (F.col("begin") + skipped).cast("int")).filter("first <= last")
    return later.groupBy("doc_id", "text_hash", "at").agg(
        F.min("first").alias("first"), (F.max("last") + least).alias("last"),
        F.min_by("kept.doc_id", "begin").alias("kept_in")).drop("at")


def repeated_runs(documents: DataFrame, least: int) -> DataFrame:
    """Runs of at least ``least`` words that an earlier place has, as word numbers from 0; runs of a text may overlap.

    ``documents`` has doc_id, text_hash and text, none of them null. A run does not repeat
    one that it overlaps. ``kept_in`` is the document that first has the run's beginning.
    """
    ship_package(documents.sparkSession)

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # First places of the runs through the last anchor, whose places may go on in the next batch.
        known = None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc, text_hash, step = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "text_hash", "step"))
            row, key, begin, last = windows(batch, least)
            runs = [key, anchor[row], doc[row], text_hash[row], begin, last, step[row], row]
            if known:
                runs = [np.concatenate(both) for both in zip(known, runs)]
            key, anchor, doc, text_hash, begin, last, step, row = runs
            if not len(key):
                continue
            _, first, same = np.unique(key, return_index=True, return_inverse=True)
            kept = first[same]
            own = (doc == doc[kept]) & (text_hash == text_hash[kept])
            behind = np.where(own, np.maximum(begin[kept] + least - begin, 0), 0)
            start = begin - (-behind // step) * step
            later = np.flatnonzero((row >= 0) & (start <= last))
            opened = first[anchor[first] == anchor[-1]]
            known = [values[opened] for values in runs[:-1]] + [np.full(len(opened), -1)]
            if len(later):
                places = np.flatnonzero(np.diff(row[later], prepend=-1))
                low = later[places]
                yield pa.record_batch([pa.array(values) for values in (
                    doc[low], text_hash[low], np.minimum.reduceat(start[later], places).astype(np.int32),
                    (np.maximum.reduceat(last[later], places) + least).astype(np.int32), doc[kept[low]])],
                    ["doc_id", "text_hash", "first", "last", "kept_in"])

    bits, common = anchor_filter(documents, least)
    places = anchor_places(documents, least, bits)
    if not len(common):
        return places.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_hash", "at").mapInArrow(
            compared, RUN_SCHEMA)
    listed = F.broadcast(documents.sparkSession.createDataFrame(pa.table({"anchor": common})))
    rest = places.join(listed, "anchor", "left_anti")
    return (rest.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_hash", "at").mapInArrow(compared, RUN_SCHEMA)
            .unionByName(compared_by_window(places.join(listed, "anchor", "left_semi"), least)))
