"""Staging loads, snapshots and table rewrites on path-based Parquet tables.

Tables live under the session's output root, so every executor sees them and
a job can be rerun from another session.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.functions.cleaning import conform
from wellspring.session import cut_lineage

log = logging.getLogger(__name__)


class StagingRefused(RuntimeError):
    """The staging table holds rows and replacing them was not requested."""


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def has_rows(spark: SparkSession, path: str) -> bool:
    df = read_if_exists(spark, path)
    return df is not None and len(df.limit(1).collect()) > 0


def with_record_ids(df: DataFrame, column: str = "record_id") -> DataFrame:
    """Prefix a unique, non-null 64-bit id (partition id in the high bits, so no shuffle)."""
    return df.select(F.monotonically_increasing_id().alias(column), *df.columns)


def load_staging(spark: SparkSession, rows: DataFrame, path: str, replace: bool = False,
                 schema: StructType | None = None, id_column: str | None = "record_id") -> DataFrame:
    """Load ``rows`` into the staging table at ``path`` only with consent.

    If the table is absent or empty, or ``replace`` is true, it afterwards holds
    exactly ``rows`` (conformed to ``schema`` when given: columns in table order,
    absent columns null) plus a unique record id. Otherwise it raises
    :class:`StagingRefused` and the table is left unchanged.
    """
    if not replace and has_rows(spark, path):
        raise StagingRefused(f"staging table {path} holds rows; pass replace=True to replace them")
    if schema is not None:
        rows = conform(rows, {c: c for c in rows.columns}, schema)
    if id_column and id_column not in rows.columns:
        rows = with_record_ids(rows, id_column)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def snapshot(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Point-in-time copy of ``table`` (all rows, repeats kept, types unchanged)."""
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rewrite_table(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``new_rows``, which may be derived from that table.

    The new rows are first materialised in the checkpoint folder so the
    overwrite never reads the files it is replacing.
    """
    cut_lineage(new_rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
