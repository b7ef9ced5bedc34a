"""Remove passages that repeat across documents, whole lines or not.

Lines are normalised and hashed, digests are grouped over all documents, and
the occurrence of the first document stays. The others are surplus; a run of
surplus lines is removed once it holds enough words, so that short common
lines such as a licence notice stay where they are. As many words in a row that an
earlier place has are removed too, wherever in a line they start and end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from wellspring.llm.batches import bounded, with_column, with_field
from wellspring.llm.runs import repeated_runs
from wellspring.session import cut_lineage, ship_package

# Words from which a run of repeated lines is removed.
LEAST_WORDS = 50

# Lines that each make up more than one in so many of all lines, so there are fewer than
# this, reach every task by broadcast instead of gathering in one.
MOST_COMMON = 1000

# Fewer words than this of a line that differs, next to a passage of whole lines, agree by chance and stay.
LEAST_BESIDE = 5

LINE_TYPES = {"doc_id": pa.int64(), "text_hash": pa.int64(), "line": pa.int32(), "first": pa.int32(),
              "last": pa.int32(), "digest": pa.binary()}
LINE_SCHEMA = "doc_id long, text_hash long, line int, first int, last int, digest binary"
SPAN_TYPES = {"doc_id": pa.int64(), "text_hash": pa.int64(), "start": pa.int64(), "end": pa.int64(),
              "words": pa.int64(), "lines": pa.int64(), "kept_in": pa.int64()}
SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long, words long, lines long, kept_in long"


def identified(documents: DataFrame) -> DataFrame:
    """Documents with an id and a hash of their text, which tell rows of one id apart."""
    return documents.withColumn("text_hash", F.xxhash64("text"))


def hashed_lines(documents: DataFrame) -> DataFrame:
    """Every line with words: its place among them, the numbers of its words and its digest."""
    ship_package(documents.sparkSession)

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = []
            for doc, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))):
                first = number = 0
                for line in text.split("\n"):
                    if words := line.lower().split():
                        digest = hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()
                        rows.append((doc, text_hash, number, first, first + len(words), digest))
                        number += 1
                        first += len(words)
            columns = zip(*rows) if rows else [()] * len(LINE_TYPES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, LINE_TYPES.values())], list(LINE_TYPES))

    return documents.mapInArrow(lines, LINE_SCHEMA)


def repeated_lines(documents: DataFrame, least_words: int) -> DataFrame:
    """Runs of whole lines that earlier places have, as numbers of words."""
    lines = cut_lineage(hashed_lines(documents))
    place = F.struct("doc_id", "text_hash", "line")
    repeated = cut_lineage(lines.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.count("*").alias("n"))
                           .filter("kept < last").drop("last"))
    common = F.col("n") * MOST_COMMON > lines.count()
    few, rest = F.broadcast(repeated.filter(common).drop("n")), repeated.filter(~common).drop("n")
    met = lines.join(few, "digest").unionByName(lines.join(few, "digest", "left_anti").join(rest, "digest"))
    surplus = met.filter(place > F.col("kept")).dropDuplicates(["doc_id", "text_hash", "line"])
    order = Window.partitionBy("doc_id", "text_hash").orderBy("line")
    runs = surplus.withColumn("run", F.col("line") - F.row_number().over(order))
    return (runs.groupBy("doc_id", "text_hash", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min_by(F.col("kept.doc_id"), "line").alias("kept_in"))
            .filter(F.col("last") - F.col("first") >= least_words).drop("run"))


def merged(runs: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs (first word, last word, kept_in) in order, those that overlap or touch as one."""
    out = []
    for first, last, kept_in in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]), out[-1][2])
        else:
            out.append((first, last, kept_in))
    return out


def passages(runs: list[dict[str, int]]) -> list[tuple[int, int, int]]:
    """The passages that runs of words and of whole lines make up."""
    whole = merged((r["first"], r["last"], r["kept_in"]) for r in runs if r["whole"])
    starts, ends = {first for first, _, _ in whole}, {last for _, last, _ in whole}
    found = list(whole)
    for first, last, kept_in in ((r["first"], r["last"], r["kept_in"]) for r in runs if not r["whole"]):
        first = next((n for n in range(first, min(first + LEAST_BESIDE, last)) if n in starts), first)
        last = next((n for n in range(last, max(last - LEAST_BESIDE, first), -1) if n in ends), last)
        found.append((first, last, kept_in))
    return merged(found)


def offsets(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, end, words, lines and kept_in of passages; the space around whole lines is theirs."""
    places = [match.span() for match in re.finditer(r"\S+", text)]
    for first, last, kept_in in found:
        start, end = places[first][0], places[last - 1][1]
        line, following = text.rfind("\n", 0, start) + 1, text.find("\n", end)
        following = len(text) if following < 0 else following
        start = start if text[line:start].strip() else line
        end = end if text[end:following].strip() else following
        yield start, end, last - first, sum(bool(part.strip()) for part in text[start:end].split("\n")), kept_in


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Spans of text that an earlier place already has.

    Places rank by doc_id, then by position. Returns doc_id, text_hash, start and
    end (characters from 0, the end not included), words, lines, and ``kept_in``, the
    document that keeps the span's beginning. Case and spacing don't matter. Null
    and empty texts and rows without an id have no spans; repeated rows are one document.
    """
    known = identified(documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")).select("doc_id", "text_hash", "text")
    runs = (repeated_lines(known, least_words).withColumn("whole", F.lit(True))
            .unionByName(repeated_runs(known, least_words).withColumn("whole", F.lit(False)))
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last", "kept_in", "whole")).alias("runs")))

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = [(doc, text_hash, *span)
                    for doc, text_hash, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "runs")))
                    for span in offsets(text, passages(runs))]
            columns = zip(*rows) if rows else [()] * len(SPAN_TYPES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, SPAN_TYPES.values())], list(SPAN_TYPES))

    return (known.join(runs, ["doc_id", "text_hash"]).mapInArrow(spans, SPAN_SCHEMA)
            .dropDuplicates(["doc_id", "text_hash", "start"]))


def without(text: str, spans: list[dict[str, int]]) -> str:
    """The text without some spans and the space or line break after each; a line that goes on before a span keeps its break."""
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        start, end = span["start"], span["end"]
        kept.append(text[at:start])
        inside = start > 0 and text[start - 1] != "\n"
        at = end if inside and text[end:end + 1] == "\n" else end + 1
    return "".join([*kept, text[at:]])


def remove_repeats(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents without their repeated passages; those of which no words are left go.

    Columns stay as they are. Documents without repeats, null and empty texts
    and rows without an id are unchanged.
    """
    spans = (repeated_passages(documents, least_words).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    rows = identified(documents.select("doc_id", "text", F.struct("*").alias("document")))
    joined = rows.join(spans, ["doc_id", "text_hash"], "left").select("text", "spans", "document")

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = [without(text, spans) if spans else text
                     for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield with_column(batch, "text", pa.array(texts, pa.string()))

    out = joined.mapInArrow(cleaned, with_field(joined, StructField("text", StringType())))
    return out.filter(F.col("spans").isNull() | F.col("text").rlike(r"\S")).select(
        *(F.col("text") if name == "text" else F.col(f"document.{name}") for name in documents.columns))


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated passage of the documents, with the document that keeps it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return repeated_passages(documents).select("doc_id", "start", "end", "words", "lines", "kept_in")
