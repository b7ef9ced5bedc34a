"""The nightly refresh: every staging extract, loaded and merged into its final table.

Per table: build the extract, load it into the staging table (the refresh
gives consent to replace its own staging tables), validate its key, then
merge it into the final table, whose next version holds the distinct staging rows.
Each version names the run that made it, so a stopped run restarts at the
first table that another run changed last. The version before is the snapshot.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import extracts as X
from wellspring.operators.changes import DuplicateKeyError, merge_into_table
from wellspring.session import cut_lineage, output_path
from wellspring.sources.staging import load_staging
from wellspring.sources.tables import Tables
from wellspring.sources.versions import VersionedTable

log = logging.getLogger(__name__)

_APPS = ("permit_apps", "permit_counties", "permit_land_uses")

# Final table, extract builder, its input tables, and its key (None: no key).
REFRESH_TABLES = [
    ("water_use", X.water_use_rows, _APPS + ("facility_links", "use_reports"), None),
    ("monitoring", X.monitoring_rows, _APPS + ("facility_links", "use_reports"), ["record_id"]),
    ("permit_info", X.permit_info_rows, _APPS, ["app_no", "landuse_code"]),
    ("app_counties", X.app_counties_rows, _APPS, ["app_no", "county_code"]),
    ("app_landuse", X.app_landuse_rows, _APPS, ["app_no", "landuse_code"]),
    ("app_type", X.app_type_rows, _APPS, ["app_no"]),
    ("allocation", X.allocation_rows, _APPS, ["app_no"]),
    ("facilities", X.facilities_rows, _APPS + ("facility_links", "facilities", "use_reports"), ["facinv_id"]),
    ("irrigated_acres", X.irrigated_acres_rows, _APPS + ("irrigated_fields",), ["field_id", "landuse_code"]),
]


class RefreshStopped(RuntimeError):
    """Raised when a run is asked to stop after a given table (used to exercise restarts)."""


def validate_key(rows: DataFrame, keys: list[str] | None, table: str) -> None:
    if not keys:
        return
    dup = rows.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{table}: key {keys} repeats, e.g. {dup[0].asDict()}")


def final_table(spark: SparkSession, out_dir: str, name: str) -> VersionedTable:
    """A final table of the refresh, with its versions."""
    return VersionedTable(spark, f"{out_dir}/final/{name}")


def extract_rows(tables: Tables, build, inputs: tuple[str, ...], scope: DataFrame) -> DataFrame:
    """Rows of one extract; those that start from the applications in scope take them from ``scope``."""
    sources = [getattr(tables, name) for name in inputs]
    if build is not X.irrigated_acres_rows:
        sources[0] = scope
    return build(*sources)


def run_refresh(spark: SparkSession, data_dir: str, out_dir: str, run_id: str,
                stop_after: str | None = None) -> DataFrame:
    """Run (or resume) refresh ``run_id``; return one row per final table with its row count."""
    t = Tables(spark, data_dir)
    # Most extracts start from the applications in scope; these are found once.
    scope = None
    counts = []
    for name, build, inputs, keys in REFRESH_TABLES:
        table = final_table(spark, out_dir, name)
        version = table.current()
        if version is not None and version.run == run_id:
            log.info("refresh %s: %s already finished, skipped", run_id, name)
        else:
            if scope is None:
                scope = cut_lineage(X.in_scope_apps(t.permit_apps, t.permit_counties, t.permit_land_uses))
            rows = extract_rows(t, build, inputs, scope)
            staged = load_staging(spark, rows, f"{out_dir}/staging/{name}", replace=True).select(*rows.columns)
            validate_key(staged, keys, name)
            version, changed = merge_into_table(table, staged, run_id)
            log.info("refresh %s: %s has %d rows (%d inserted, %d deleted)",
                     run_id, name, version.n_rows, changed["insert"], changed["delete"])
        counts.append((name, version.n_rows))
        if stop_after == name:
            raise RefreshStopped(f"stopped after {name}")
    return spark.createDataFrame(counts, "table string, rows bigint")


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Run id from the name, length and time of every input file, so new or replaced data starts a new run."""
    tables = sorted({table for _, _, inputs, _ in REFRESH_TABLES for table in inputs})
    files = spark.read.format("binaryFile").load([f"{data_dir}/{table}.parquet" for table in tables])
    state = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("state"))
    total = state.agg(F.count("*"), F.sum("state")).first()
    return hashlib.sha1(f"{total[0]} {total[1]}".encode()).hexdigest()[:16]


def refresh_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh of every staging table over ``data_dir``, resumable; one row per final table."""
    return run_refresh(spark, data_dir, output_path(spark, "refresh"), input_fingerprint(spark, data_dir))
