"""Tables whose changes appear at once, as new versions that share what didn't change.

Rows are dealt into buckets by their key. A new version writes the buckets that
changed and lists, in one small file, the folder of every bucket with its number of rows and a
digest of them. That file is the version: until it is there, readers see the
one before, and a stopped write leaves nothing but unlisted files. Earlier
versions stay readable, so a table needs no copy before it is changed.

One writer at a time. Choose ``buckets`` so that a bucket is a few hundred megabytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 16

# Columns of the stored files that readers don't see: the bucket of a row, and the change that brought it into its version.
BUCKET = "table_bucket"
CHANGE = "table_change"

LISTING_SCHEMA = "run string, table_schema string, bucket int, folder string, n_rows long, digest long"


class Part(NamedTuple):
    """The rows of a bucket: their folder, number and digest."""

    folder: str
    n_rows: int
    digest: int


class Version(NamedTuple):
    number: int
    run: str
    schema: StructType
    parts: dict[int, Part]

    @property
    def n_rows(self) -> int:
        return sum(part.n_rows for part in self.parts.values())


def row_hash(columns: Collection[str]) -> Column:
    """A hash that also tells apart which of the columns are null."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


class VersionedTable:
    """The table at ``path``, whose rows are dealt into buckets by ``keys`` (all columns if none are given)."""

    def __init__(self, spark: SparkSession, path: str, keys: Collection[str] = (), buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets

    def current(self, number: int | None = None) -> Version | None:
        """The newest version, or that of a number; None if there is none."""
        try:
            listed = self.spark.read.schema(f"{LISTING_SCHEMA}, version int").parquet(f"{self.path}/versions")
        except AnalysisException:
            return None
        chosen = listed if number is None else listed.filter(F.col("version") == number)
        newest = (chosen.groupBy("version").agg(F.collect_list(F.struct("*")).alias("listing"))
                  .orderBy(F.desc("version")).limit(1).collect())
        if not newest:
            return None
        rows = newest[0]["listing"]
        return Version(newest[0]["version"], rows[0]["run"], StructType.fromJson(json.loads(rows[0]["table_schema"])),
                       {r["bucket"]: Part(r["folder"], r["n_rows"], r["digest"]) for r in rows if r["bucket"] is not None})

    def read(self, version: Version | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """Rows of a version (the newest if none is given), or of some of its buckets."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no version of {self.path}")
        paths = [f"{part.folder}/{BUCKET}={bucket}" for bucket, part in sorted(version.parts.items())
                 if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket."""
        return rows.withColumn(BUCKET, F.pmod(row_hash(self.keys or [c for c in rows.columns if c != CHANGE]), F.lit(self.buckets)).cast("int"))

    def digests(self, rows: DataFrame) -> DataFrame:
        """Number and digest of the rows of each bucket; equal ones hold the same distinct rows."""
        columns = [c for c in rows.columns if c not in (BUCKET, CHANGE)]
        marks = [F.count_if(F.col(CHANGE) == change).alias(change) for change in ("insert", "update") if CHANGE in rows.columns]
        return rows.groupBy(BUCKET).agg(F.count("*").alias("n_rows"), F.bit_xor(row_hash(columns)).alias("digest"), *marks)

    def commit(self, before: Version | None, changed: DataFrame, replaced: Collection[int],
               run: str) -> tuple[Version, dict[str, int]]:
        """The version after ``before``, with all rows of the replaced buckets, each marked 'insert', 'update' or otherwise in ``CHANGE``.

        Returns it with the number of rows inserted, updated and deleted, as the written files have them.
        """
        held = before.parts if before else {}
        parts = {b: p for b, p in held.items() if b not in replaced}
        schema = StructType([field for field in changed.schema if field.name != CHANGE])
        counts = {"insert": 0, "update": 0}
        if replaced:
            folder = f"{self.path}/data/{uuid.uuid4().hex}"
            dealt = self.dealt(changed)
            dealt.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
            written = self.digests(self.spark.read.schema(dealt.schema).parquet(folder)).collect()
            parts |= {part[BUCKET]: Part(folder, part["n_rows"], part["digest"]) for part in written}
            counts = {change: sum(part[change] for part in written) for change in counts}
        version = Version(before.number + 1 if before else 1, run, schema, parts)
        counts["delete"] = (before.n_rows if before else 0) + counts["insert"] - version.n_rows
        listing = [(run, schema.json(), b, *part) for b, part in parts.items()] or [(run, schema.json(), None, None, 0, None)]
        (self.spark.createDataFrame(listing, LISTING_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/versions/version={version.number}"))
        return version, counts
