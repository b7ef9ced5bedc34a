"""Change capture between a final table and its staging copy, and applying the changes.

Keys match null-safely (a null key equals a null key). A diff is one full
outer join on the key; applying changes is an anti join plus a union, so
neither side is ever collected.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.extracts import water_use_rows
from wellspring.session import cut_lineage, output_path
from wellspring.sources.staging import read_if_exists, rewrite_table, snapshot
from wellspring.sources.tables import Tables
from wellspring.sources.versions import BUCKET, CHANGE, Version, VersionedTable

log = logging.getLogger(__name__)

COUNTY_KEYS = ["app_no", "county_code"]
WATER_USE_KEYS = ["app_no", "applies_to_date", "site_id", "req_name", "data_value_units", "report_type"]


class DuplicateKeyError(ValueError):
    """A key carries several distinct rows, so a change cannot be decided."""


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def diff_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Inserts, updates and deletes turning ``old`` into ``new``.

    Both sides are first reduced to distinct rows. A key with several distinct
    rows on either side can't be decided: it gives one row with change 'reject'
    and null values. Output: ``change``, the keys, then ``old_<col>`` and
    ``new_<col>`` for each other column. Unchanged keys give no row; values
    compare null-safely.
    """
    values = [c for c in old.columns if c not in keys]
    o = (old.select(*keys, *values).distinct().groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("_in_old"), *[F.first(c).alias(f"old_{c}") for c in values]))
    n = (new.select(*keys, *values).distinct().groupBy(*[F.col(k).alias(f"_n_{k}") for k in keys])
         .agg(F.count(F.lit(1)).alias("_in_new"), *[F.first(c).alias(f"new_{c}") for c in values]))
    on = reduce(lambda a, b: a & b, [o[k].eqNullSafe(n[f"_n_{k}"]) for k in keys])
    joined = o.join(n, on, "full_outer")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in values], F.lit(True))
    ambiguous = F.greatest("_in_old", "_in_new") > 1
    change = (F.when(ambiguous, "reject")
              .when(F.col("_in_old").isNull(), "insert")
              .when(F.col("_in_new").isNull(), "delete")
              .when(~same, "update"))
    key_cols = [F.when(F.col("_in_old").isNull(), F.col(f"_n_{k}")).otherwise(F.col(k)).alias(k)
                for k in keys]
    return (joined.withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select("change", *key_cols, *[F.when(F.col("change") != "reject", F.col(f"{side}_{c}")).alias(f"{side}_{c}")
                                           for side in ("old", "new") for c in values]))


def apply_rows(final: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Final rows after applying ``changes``: untouched keys stay, inserts and updates
    bring the new values, deletes remove the key. Rejected changes touch nothing."""
    values = [c for c in final.columns if c not in keys]
    touched = changes.filter(F.col("change") != "reject").select(*keys)
    kept = final.join(touched, _null_safe_on(final, touched, keys), "left_anti")
    incoming = (changes.filter(F.col("change").isin("insert", "update"))
                .select(*keys, *[F.col(f"new_{c}").alias(c) for c in values]))
    return kept.unionByName(incoming)


def change_counts(changes: DataFrame) -> dict[str, int]:
    """Number of inserts, updates and deletes (one small aggregation)."""
    counts = {"insert": 0, "update": 0, "delete": 0}
    for row in changes.groupBy("change").count().collect():
        counts[row["change"]] = row["count"]
    return counts


def merge_rows(final: DataFrame, staging: DataFrame) -> DataFrame:
    """Merged table = distinct staging rows, each marked 'insert' (new to final) or 'keep'.

    Rows compare on all columns null-safely in one full outer join, which also
    yields the rows to delete (final only) for the log.
    """
    cols = staging.columns
    s = staging.distinct().withColumn("_in_staging", F.lit(True))
    f = final.select(*cols).distinct().select(*[F.col(c).alias(f"_f_{c}") for c in cols],
                                              F.lit(True).alias("_in_final"))
    on = reduce(lambda a, b: a & b, [s[c].eqNullSafe(f[f"_f_{c}"]) for c in cols])
    joined = s.join(f, on, "full_outer")
    change = (F.when(F.col("_in_staging").isNull(), "delete")
              .when(F.col("_in_final").isNull(), "insert")
              .otherwise("keep"))
    return joined.select(change.alias("change"),
                         *[F.when(F.col("_in_staging").isNull(), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c)
                           for c in cols])


def merge_into_final(spark: SparkSession, staging: DataFrame, final_path: str,
                     snapshot_path: str | None = None,
                     keep_snapshot: bool = False) -> tuple[DataFrame, dict[str, int]]:
    """Snapshot the final table, replace it by the distinct staging rows, log the counts.

    Returns the merged rows, each with a ``change`` ('insert' or 'keep') that the
    stored table doesn't have, and the insert/delete counts. With ``keep_snapshot``
    an existing snapshot stays, so that a repeated merge can't replace it
    by the table that the first attempt wrote.
    """
    final = read_if_exists(spark, final_path)
    if final is None:
        final = spark.createDataFrame([], staging.schema)
    if snapshot_path and not (keep_snapshot and read_if_exists(spark, snapshot_path) is not None):
        snapshot(spark, final.select(*staging.columns), snapshot_path)
    # The comparison join runs once: counts and the rewrite both read the
    # checkpoint, which no longer depends on the files being replaced.
    marked = cut_lineage(merge_rows(final, staging))
    counts = change_counts(marked)
    merged = marked.filter(F.col("change") != "delete")
    merged.drop("change").write.mode("overwrite").parquet(final_path)
    log.info("merged %s: %d inserted, %d deleted", final_path, counts["insert"], counts["delete"])
    return merged, {"insert": counts["insert"], "delete": counts["delete"]}


def apply_to_table(table: VersionedTable, changes: DataFrame, run: str = "") -> tuple[Version, dict[str, int]]:
    """Apply the changes of ``diff_rows`` by the key of a table, as its next version.

    Only buckets with a changed key are read and written. Rejected changes touch
    nothing. Returns the version and the number of rows inserted, updated and deleted.
    """
    before = table.current()
    values = [c for c in before.schema.names if c not in table.keys]
    effective = changes.filter("change != 'reject'").select(
        "change", *[F.col(k).alias(f"_k_{k}") for k in table.keys], *[F.col(f"new_{c}") for c in values])
    keys = changes.filter("change != 'reject'").select(*table.keys)
    touched = {row[0] for row in table.dealt(keys).select(BUCKET).distinct().collect()}
    old = table.read(before, touched).withColumn("_held", F.lit(True))
    on = reduce(lambda a, b: a & b, [old[k].eqNullSafe(F.col(f"_k_{k}")) for k in table.keys])
    met = old.join(effective, on, "full_outer").filter("change IS NULL OR change != 'delete'")
    incoming = F.col("change").isNotNull()
    rows = met.select(
        F.col("change").alias(CHANGE), *[F.when(F.col("_held"), F.col(c)).otherwise(F.col(f"_k_{c}")).alias(c) if c in table.keys
                    else F.when(incoming, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in before.schema.names])
    return table.commit(before, rows, touched, run)


def merge_into_table(table: VersionedTable, staging: DataFrame, run: str = "") -> tuple[Version, dict[str, int]]:
    """Make the distinct rows of ``staging`` the next version of a table.

    Buckets whose digests agree with the table's hold the same rows already: they are neither compared nor written.
    """
    before = table.current()
    if before is None:
        rows = staging.distinct().withColumn(CHANGE, F.lit("insert"))
        return table.commit(None, rows, range(table.buckets), run)
    incoming = table.dealt(staging.distinct())
    held = {b: (part.n_rows, part.digest) for b, part in before.parts.items()}
    wanted = {row[BUCKET]: (row["n_rows"], row["digest"]) for row in table.digests(incoming).collect()}
    touched = {b for b in held.keys() | wanted.keys() if held.get(b) != wanted.get(b)}
    changed = incoming.filter(F.col(BUCKET).isin(*touched)).drop(BUCKET) if touched else staging.limit(0)
    merged = merge_rows(table.read(before, touched), changed)
    return table.commit(before, merged.filter("change != 'delete'").withColumnRenamed("change", CHANGE), touched, run)


# --- queries over a data folder -------------------------------------------------

def _county_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    counties = Tables(spark, data_dir).permit_counties
    old = counties.filter(F.col("county_code") % 2 == 0)
    new = counties.filter(F.col("county_code") < 40)
    return old, new


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes between two versions of the county table."""
    old, new = _county_sides(spark, data_dir)
    return diff_rows(old, new, COUNTY_KEYS)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county change set applied to its final table, as a new version; counts go to the log."""
    old, new = _county_sides(spark, data_dir)
    table = VersionedTable(spark, output_path(spark, "final", "county_changes_applied"), COUNTY_KEYS)
    merge_into_table(table, old)
    version, counts = apply_to_table(table, diff_rows(old, new, COUNTY_KEYS))
    log.info("applied %(insert)d inserts, %(update)d updates, %(delete)d deletes", counts)
    return table.read(version)


def merge_staging_to_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging-to-final merge of the water-use table, snapshot first; rows marked insert or keep."""
    t = Tables(spark, data_dir)
    extract = water_use_rows(t.permit_apps, t.permit_counties, t.permit_land_uses,
                             t.facility_links, t.use_reports)
    final_path = output_path(spark, "final", "water_use_merge")
    final = extract.filter(F.col("applies_to_date") < F.expr("TIMESTAMP_NTZ '2015-01-01 00:00:00'"))
    rewrite_table(spark, final, final_path)
    merged, _ = merge_into_final(spark, extract, final_path,
                                 snapshot_path=output_path(spark, "snapshots", "water_use_merge"))
    return merged.select("change", *extract.columns)


# --- reference SQL (DuckDB, tables as views under their names) -------------------

DIFF_TABLES_SQL = """
WITH o AS (SELECT DISTINCT * FROM permit_counties WHERE county_code % 2 = 0),
n AS (SELECT DISTINCT * FROM permit_counties WHERE county_code < 40),
unclear AS (SELECT app_no, county_code FROM o GROUP BY ALL HAVING count(*) > 1
            UNION SELECT app_no, county_code FROM n GROUP BY ALL HAVING count(*) > 1)
SELECT 'reject' AS change, app_no, county_code, NULL::INT AS old_priority, NULL::INT AS new_priority FROM unclear
UNION ALL
SELECT CASE WHEN o.app_no IS NULL AND o.county_code IS NULL THEN 'insert'
            WHEN n.app_no IS NULL AND n.county_code IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(o.app_no, n.app_no) AS app_no, coalesce(o.county_code, n.county_code) AS county_code,
       o.priority AS old_priority, n.priority AS new_priority
FROM o FULL OUTER JOIN n ON o.app_no = n.app_no AND o.county_code = n.county_code
WHERE (o.app_no IS NULL OR n.app_no IS NULL OR o.priority IS DISTINCT FROM n.priority)
  AND (coalesce(o.app_no, n.app_no), coalesce(o.county_code, n.county_code)) NOT IN (SELECT (app_no, county_code) FROM unclear)
"""

APPLY_CHANGES_SQL = """
SELECT DISTINCT app_no, county_code, priority FROM permit_counties WHERE county_code < 40
"""

MERGE_STAGING_TO_FINAL_SQL_TEMPLATE = """
WITH w AS ({water_use}),
f AS (SELECT * FROM w WHERE applies_to_date < TIMESTAMP '2015-01-01')
SELECT CASE WHEN applies_to_date < TIMESTAMP '2015-01-01' THEN 'keep' ELSE 'insert' END AS change, *
FROM w
"""
