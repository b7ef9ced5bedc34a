"""Spark session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own. Written tables go under
the output root: the ``spark.wellspring.output.dir`` setting when present, else the
session's SQL warehouse folder. Lineage cuts use the session's checkpoint
folder (``spark.checkpoint.dir``); only when a session has none is one made
under the output root.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.wellspring.output.dir"

# Settings a job session should carry: adaptive execution re-plans joins and
# splits skewed partitions at run time, timestamps stay in UTC, and the web UI
# stays off. Streaming state (one row per well day or report key, kept for
# late rows) lives in RocksDB on local disk with changelog checkpoints, not in
# the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wellspring",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and exports."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def task_count(spark: SparkSession) -> int:
    """Partitions for a shuffle whose tasks hold much more in memory than they read.

    Adaptive execution merges partitions by their compressed size; a shuffle
    into a given number of partitions is left as it is.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application."""
    sc = spark.sparkContext
    if getattr(sc, "_wellspring_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    scratch = tempfile.mkdtemp(prefix="wellspring-pkg-")
    sc.addPyFile(shutil.make_archive(os.path.join(scratch, "wellspring"), "zip", os.path.dirname(package),
                                     os.path.basename(package)))
    sc._wellspring_shipped = True


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, made under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        sc.setCheckpointDir(shared)
        return sc.getCheckpointDir()
    path = output_path(spark, "_checkpoints", uuid.uuid4().hex)
    sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used before a job overwrites a table it also reads, so the new version no
    longer depends on the files being replaced; the checkpoint is reliable, so
    a lost executor does not lose it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
