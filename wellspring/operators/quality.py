"""Data-quality operators: repeats, key checks, validation, description and cleaning queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from wellspring.functions.cleaning import conform, leading_int, standardize_nulls, to_decimal_or_null
from wellspring.functions.common import EXTRACT_END, EXTRACT_START, ntz
from wellspring.session import output_path
from wellspring.sources.staging import load_staging
from wellspring.sources.tables import Tables

log = logging.getLogger(__name__)

# Report content: every use_reports column except the record id and arrival time.
REPORT_CONTENT = ["app_no", "applies_to_date", "entity_key", "subm_value", "tmu_code",
                  "tre_id", "req_name", "walr_type"]


def duplicate_groups_rows(reports: DataFrame, content=REPORT_CONTENT) -> DataFrame:
    """Content groups (nulls equal) holding more than one row, with their size."""
    return (reports.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def surplus_copies(groups: DataFrame) -> int:
    """Rows that removing repeats would drop: sum of (copies - 1)."""
    row = groups.agg(F.sum(F.col("copies") - 1).alias("surplus")).first()
    return int(row.surplus or 0)


def dedupe_rows(reports: DataFrame, content=REPORT_CONTENT, order: str = "record_id") -> DataFrame:
    """One row per content group: the one with the smallest ``order`` value.

    A hash aggregate taking the minimum of a struct led by ``order``: no sort,
    and each group is combined map-side before the shuffle.
    """
    rest = [c for c in reports.columns if c not in content and c != order]
    best = F.min(F.struct(order, *rest)).alias("best")
    return (reports.groupBy(*content).agg(best)
            .select(*[F.col(f"best.{c}") if c not in content else F.col(c)
                      for c in reports.columns]))


def key_violations(apps: DataFrame, counties: DataFrame, land_uses: DataFrame,
                   links: DataFrame, facilities: DataFrame) -> DataFrame:
    """Primary and foreign key violations of the permit tables, one row per key value and check."""
    def repeated(df: DataFrame, keys: list[str], check: str) -> DataFrame:
        return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col("n_rows") > 1)
                .select(F.lit(check).alias("check"),
                        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                        "n_rows"))

    def missing(df: DataFrame, key: str, parent: DataFrame, parent_key: str, check: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                .join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
                .select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key_value"),
                        "n_rows"))

    return (repeated(counties, ["app_no", "county_code"], "pk_counties")
            .unionByName(repeated(land_uses, ["app_no", "lu_code"], "pk_land_uses"))
            .unionByName(missing(counties, "app_no", apps, "app_no", "fk_counties_app"))
            .unionByName(missing(land_uses, "app_no", apps, "app_no", "fk_land_uses_app"))
            .unionByName(missing(links, "app_no", apps, "app_no", "fk_links_app"))
            .unionByName(missing(links, "facinv_id", facilities, "facinv_id", "fk_links_facility")))


class KeyViolationError(ValueError):
    """Raised when a load finds key violations."""


def require_valid_keys(violations: DataFrame, sample: int = 20) -> None:
    """Fail the load when any violation exists (shows a bounded sample)."""
    found = violations.limit(sample).collect()
    if found:
        lines = ", ".join(f"{r.check}:{r.key_value}x{r.n_rows}" for r in found)
        raise KeyViolationError(f"key violations found, e.g. {lines}")


# The permit tables in the argument order of key_violations.
PERMIT_KEY_TABLES = ("permit_apps", "permit_counties", "permit_land_uses", "facility_links",
                     "facilities")


def load_permit_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Load the permit tables into staging under ``out_dir`` only when their keys hold.

    The key checks run first, over the tables as given; any violation fails
    the load (:class:`KeyViolationError`) before a single table is written.
    Returns the loaded tables.
    """
    require_valid_keys(key_violations(*[tables[name] for name in PERMIT_KEY_TABLES]))
    return {name: load_staging(spark, tables[name], f"{out_dir}/{name}", replace=True, id_column=None)
            for name in PERMIT_KEY_TABLES}


def describe_rows(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and null count.

    All null counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}")
                      for i, f in enumerate(fields)])
    parts = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n{i}"
                      for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {parts}) AS (position, column_name, data_type, nulls)"
    ).select(F.col("position").cast("int"), "column_name", "data_type",
             F.col("nulls").cast("bigint"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table, shown on the console as a side output."""
    head = df.limit(n)
    head.show(n, truncate=40)
    return head


VALIDATION_REASONS = ("unknown_app", "null_value", "negative_value", "date_out_of_range",
                      "bad_entity")


def check_reports(reports: DataFrame, apps: DataFrame, facilities: DataFrame) -> DataFrame:
    """The reports with ``reason``: the first failing check, null when every check passes.

    Checks in order: application unknown, null value, negative value, date
    outside 1985-2024, entity key naming no facility.
    """
    known_apps = apps.select("app_no", F.lit(True).alias("_app_known"))
    known_facs = facilities.select(F.col("facinv_id").cast("string").alias("_fac_key"),
                                   F.lit(True).alias("_fac_known"))
    # Reports without an entity key (every TOTAL report) would share the null
    # join key and land in one task of the facility join; they get a key that
    # names no facility (ids are digits) and spreads them over the partitions.
    spread = F.concat(F.lit("~"), F.pmod(F.xxhash64("record_id"), F.lit(1 << 16)).cast("string"))
    flagged = (reports.join(known_apps, "app_no", "left")
               .withColumn("_fac_key", F.coalesce(F.trim("entity_key"), spread))
               .join(known_facs, "_fac_key", "left"))
    reason = (F.when(F.col("_app_known").isNull(), "unknown_app")
              .when(F.col("subm_value").isNull(), "null_value")
              .when(F.col("subm_value") < 0, "negative_value")
              .when((F.col("applies_to_date") < ntz(EXTRACT_START))
                    | (F.col("applies_to_date") > ntz(EXTRACT_END)), "date_out_of_range")
              .when(F.col("entity_key").isNotNull() & F.col("_fac_known").isNull(), "bad_entity"))
    return flagged.select(*reports.columns, reason.alias("reason"))


def run_report_validation(spark: SparkSession, reports: DataFrame, apps: DataFrame,
                          facilities: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check the reports once and write them split by outcome under ``out_dir``.

    ``outcome=passed`` holds the passing rows unchanged, for the next load;
    ``outcome=quarantined`` the failing rows with their reason. One pass over
    the reports writes both; each side is read back from its own partition.
    Returns (passed, quarantined as record_id and reason).
    """
    outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    (check_reports(reports, apps, facilities).withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(out_dir))
    written = spark.read.parquet(out_dir)
    passed = written.filter(F.col("outcome") == "passed").select(*reports.columns)
    quarantined = written.filter(F.col("outcome") == "quarantined").select("record_id", "reason")
    return passed, quarantined


def reporting_gap_rows(reports: DataFrame) -> DataFrame:
    """Runs of months with no monthly water-use report from a facility that reports.

    Monthly reports are SIMPLE 'Water Use Report - Monthly' rows naming a
    facility (trimmed entity key), under whatever application. Between a
    facility's first and last reported month, each run of months without a
    report gives one row: its first and last month (month ends) and its length.
    Reports are reduced to distinct (facility, month) map-side, so a facility holds at
    most one row per calendar month when the window looks at the previous
    reported month; no dense calendar is generated.
    """
    months = (reports.filter((F.col("walr_type") == "SIMPLE")
                             & F.col("req_name").startswith("Water Use Report - Monthly")
                             & (F.trim("entity_key") != ""))
              .select(F.trim("entity_key").alias("facility"),
                      F.last_day(F.to_date("applies_to_date")).alias("month"))
              .distinct())
    by_month = Window.partitionBy("facility").orderBy("month")
    with_prev = months.withColumn("prev", F.lag("month").over(by_month))
    step = F.months_between("month", "prev").cast("int")
    return (with_prev.filter(F.col("prev").isNotNull() & (step > 1))
            .select("facility",
                    F.last_day(F.add_months("prev", 1)).cast("timestamp_ntz").alias("gap_start"),
                    F.last_day(F.add_months("month", -1)).cast("timestamp_ntz").alias("gap_end"),
                    (step - 1).alias("missing_months")))


def coerce_permit_fields(apps: DataFrame) -> DataFrame:
    """Typed permit fields: acreage as a number, duration in years, trimmed status."""
    return apps.select("app_no",
                       to_decimal_or_null("acres_served").cast("double").alias("acres_served_num"),
                       leading_int("permit_duration").alias("duration_years"),
                       F.trim("app_status").alias("status"))


GROUP_MEMBER_SCHEMA = StructType([
    StructField("facinv_id", LongType()),
    StructField("facgrp_id", LongType()),
    StructField("seq_no", IntegerType()),
])


# --- queries over a data folder -------------------------------------------------

def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical report content holding more than one row, with their size."""
    return duplicate_groups_rows(Tables(spark, data_dir).use_reports)


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with repeated content removed, the earliest record of each group kept."""
    return dedupe_rows(Tables(spark, data_dir).use_reports)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and foreign key violations across the permit tables."""
    t = Tables(spark, data_dir)
    return key_violations(t.permit_apps, t.permit_counties, t.permit_land_uses,
                          t.facility_links, t.facilities)


def describe_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and null counts of the report table; a preview of rows goes to the log."""
    reports = Tables(spark, data_dir).use_reports
    preview(reports)
    return describe_rows(reports)


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports failing validation with their first reason; passed and quarantined rows are written."""
    t = Tables(spark, data_dir)
    _, quarantined = run_report_validation(spark, t.use_reports, t.permit_apps, t.facilities,
                                           output_path(spark, "validation", "use_reports"))
    return quarantined


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months without a monthly water-use report from each reporting facility."""
    return reporting_gap_rows(Tables(spark, data_dir).use_reports)


def standardize_nulls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit text fields with null markers replaced by true nulls."""
    apps = Tables(spark, data_dir).permit_apps.select(
        "app_no", "permit_duration", "acres_served", "fee_category")
    return standardize_nulls(apps, ["permit_duration", "acres_served", "fee_category"])


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit text fields coerced to numbers (acreage, duration), unparsable values as null."""
    return coerce_permit_fields(Tables(spark, data_dir).permit_apps)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility links conformed to the group-member staging schema."""
    links = Tables(spark, data_dir).facility_links
    mapping = {"app_no": "app_no", "facinv_id": "facinv_id", "seq_no": "seq_no"}
    return conform(links, mapping, GROUP_MEMBER_SCHEMA)


# --- reference SQL (DuckDB, tables as views under their names) -------------------

DUPLICATE_GROUPS_SQL = """
SELECT app_no, applies_to_date, entity_key, subm_value, tmu_code, tre_id, req_name, walr_type,
       count(*) AS copies
FROM use_reports GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_REPORTS_SQL = """
SELECT record_id, app_no, entity_key, applies_to_date, subm_value, tmu_code, tre_id, req_name,
       walr_type, received_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY app_no, applies_to_date, entity_key, subm_value, tmu_code, tre_id,
                     req_name, walr_type ORDER BY record_id) AS rn FROM use_reports)
WHERE rn = 1
"""

CHECK_KEYS_SQL = """
SELECT 'pk_counties' AS "check", app_no || '|' || CAST(county_code AS VARCHAR) AS key_value,
       count(*) AS n_rows FROM permit_counties GROUP BY app_no, county_code HAVING count(*) > 1
UNION ALL
SELECT 'pk_land_uses', app_no || '|' || lu_code, count(*) FROM permit_land_uses
GROUP BY app_no, lu_code HAVING count(*) > 1
UNION ALL
SELECT 'fk_counties_app', app_no, count(*) FROM permit_counties
WHERE app_no NOT IN (SELECT app_no FROM permit_apps) GROUP BY app_no
UNION ALL
SELECT 'fk_land_uses_app', app_no, count(*) FROM permit_land_uses
WHERE app_no NOT IN (SELECT app_no FROM permit_apps) GROUP BY app_no
UNION ALL
SELECT 'fk_links_app', app_no, count(*) FROM facility_links
WHERE app_no NOT IN (SELECT app_no FROM permit_apps) GROUP BY app_no
UNION ALL
SELECT 'fk_links_facility', CAST(facinv_id AS VARCHAR), count(*) FROM facility_links
WHERE facinv_id NOT IN (SELECT facinv_id FROM facilities) GROUP BY facinv_id
"""

DESCRIBE_PREVIEW_SQL = """
SELECT CAST(p.position AS INTEGER) AS position, p.column_name, p.data_type, p.nulls FROM (
  SELECT 1 AS position, 'record_id' AS column_name, 'bigint' AS data_type, count(*) - count(record_id) AS nulls FROM use_reports
  UNION ALL SELECT 2, 'app_no', 'string', count(*) - count(app_no) FROM use_reports
  UNION ALL SELECT 3, 'entity_key', 'string', count(*) - count(entity_key) FROM use_reports
  UNION ALL SELECT 4, 'applies_to_date', 'timestamp_ntz', count(*) - count(applies_to_date) FROM use_reports
  UNION ALL SELECT 5, 'subm_value', 'decimal(25,10)', count(*) - count(subm_value) FROM use_reports
  UNION ALL SELECT 6, 'tmu_code', 'string', count(*) - count(tmu_code) FROM use_reports
  UNION ALL SELECT 7, 'tre_id', 'int', count(*) - count(tre_id) FROM use_reports
  UNION ALL SELECT 8, 'req_name', 'string', count(*) - count(req_name) FROM use_reports
  UNION ALL SELECT 9, 'walr_type', 'string', count(*) - count(walr_type) FROM use_reports
  UNION ALL SELECT 10, 'received_at', 'timestamp_ntz', count(*) - count(received_at) FROM use_reports
) p
"""

REPORT_VALIDATION_SQL = """
SELECT record_id, reason FROM (
  SELECT r.record_id,
    CASE WHEN r.app_no NOT IN (SELECT app_no FROM permit_apps) THEN 'unknown_app'
         WHEN r.subm_value IS NULL THEN 'null_value'
         WHEN r.subm_value < 0 THEN 'negative_value'
         WHEN r.applies_to_date < TIMESTAMP '1985-01-01' OR r.applies_to_date > TIMESTAMP '2024-12-31'
           THEN 'date_out_of_range'
         WHEN r.entity_key IS NOT NULL AND trim(r.entity_key) NOT IN
              (SELECT CAST(facinv_id AS VARCHAR) FROM facilities) THEN 'bad_entity'
    END AS reason
  FROM use_reports r)
WHERE reason IS NOT NULL
"""

STANDARDIZE_NULLS_SQL = """
SELECT app_no,
  CASE WHEN trim(permit_duration) IN ('', 'None', 'NULL', 'null', 'NaN', 'nan', 'NaT') THEN NULL ELSE permit_duration END AS permit_duration,
  CASE WHEN trim(acres_served) IN ('', 'None', 'NULL', 'null', 'NaN', 'nan', 'NaT') THEN NULL ELSE acres_served END AS acres_served,
  CASE WHEN trim(fee_category) IN ('', 'None', 'NULL', 'null', 'NaN', 'nan', 'NaT') THEN NULL ELSE fee_category END AS fee_category
FROM permit_apps
"""

COERCE_TYPES_SQL = r"""
SELECT app_no,
  CASE WHEN regexp_full_match(trim(acres_served), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(acres_served) AS DOUBLE) END AS acres_served_num,
  TRY_CAST(NULLIF(regexp_extract(trim(permit_duration), '^([0-9]+)', 1), '') AS INTEGER) AS duration_years,
  trim(app_status) AS status
FROM permit_apps
"""

CONFORM_COLUMNS_SQL = """
SELECT facinv_id, CAST(NULL AS BIGINT) AS facgrp_id, seq_no FROM facility_links
"""

REPORTING_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT trim(entity_key) AS facility, last_day(applies_to_date) AS month
  FROM use_reports
  WHERE walr_type = 'SIMPLE' AND starts_with(req_name, 'Water Use Report - Monthly') AND trim(entity_key) <> ''),
g AS (SELECT *, lag(month) OVER (PARTITION BY facility ORDER BY month) AS prev FROM m)
SELECT facility,
       CAST(last_day(prev + INTERVAL 1 MONTH) AS TIMESTAMP) AS gap_start,
       CAST(last_day(month - INTERVAL 1 MONTH) AS TIMESTAMP) AS gap_end,
       CAST(datediff('month', prev, month) - 1 AS INTEGER) AS missing_months
FROM g WHERE prev IS NOT NULL AND datediff('month', prev, month) > 1
"""
