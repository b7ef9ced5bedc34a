"""Loading CSV exports into the staging tables.

Each staging table has a schema and a mapping from the columns that exports
use to its own. Other columns of an export are dropped and columns that an
export lacks are null. Text is kept as exported, except that empty text and
``nan`` become null.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wellspring.functions.cleaning import conform
from wellspring.operators.extracts import IN_SCOPE_APPS_SQL, PERMIT_INFO_EXTRACT_SQL, facility_group_rows, permit_info_rows
from wellspring.session import cut_lineage, output_path
from wellspring.sources.files import write_csv
from wellspring.sources.staging import StagingRefused, load_staging
from wellspring.sources.tables import Tables

log = logging.getLogger(__name__)

STAGING_TABLES = {
    "water_use": "app_no string, applies_to_date timestamp_ntz, data_value decimal(25,10), data_value_units string, "
                 "subm_type int, req_name string, report_type string, site_id string, qualifier string",
    "permit_info": "permit_no string, project_name string, app_no string, final_action_date timestamp_ntz, "
                   "expiration_date timestamp_ntz, permit_duration string, acres_served string, landuse_code string, "
                   "fee_category string",
    "monitoring": "app_no string, applies_to_date timestamp_ntz, site_id string, data_type string, "
                  "data_value decimal(20,4), data_value_units string, subm_type int, report_type string",
    "facilities": "fac_name string, facinv_id bigint, app_no string, source_id int, facility_status string, "
                  "facinv_type string, top_of_casing double, well_depth double, cased_depth double, "
                  "meas_pt_elev double, pump_intake_depth double, pump_coordx double, pump_coordy double",
    "app_landuse": "app_no string, landuse_code string, priority int",
    "app_counties": "app_no string, county_code int, priority int",
    "allocation": "app_no string, max_day_alloc decimal(38,9), max_mon_alloc decimal(38,5), annual_alloc decimal(38,4)",
    "irrigated_acres": "app_no string, field_id bigint, irr_eff double, landuse_code string, field_acres double, "
                       "crop_name string, use_priority int, irr_type string",
    "app_type": "app_no string, fee_category string, fee_category_desc string",
    "facility_group": "facgrp_id bigint, app_no string, permit_no string, name string, process_text string, "
                      "comments string, active_flag string",
    "facility_group_members": "facinv_id bigint, facgrp_id bigint, seq_no int",
}

# Columns that raw permit exports name differently from the staging tables.
RENAMED_COLUMNS = {
    "water_use": {"subm_value": "data_value", "tmu_code": "data_value_units", "tre_id": "subm_type",
                  "walr_type": "report_type", "permit_no": "site_id"},
    "permit_info": {"lu_code": "landuse_code"},
}


def staging_schema(table: str) -> StructType:
    return StructType.fromDDL(STAGING_TABLES[table])


def column_mapping(table: str) -> dict[str, str]:
    """Export column -> staging column; staging names stand for themselves."""
    return {name: name for name in staging_schema(table).names} | RENAMED_COLUMNS.get(table, {})


def export_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a CSV export (header, quoted fields) as text.

    Quoted values may hold line breaks, so one task reads a file: keep large
    exports in many files.
    """
    # A stated line separator keeps carriage returns inside values.
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("lineSep", "\n").option("escape", '"').csv(path))


def staging_rows(exported: DataFrame, table: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of an export as the staging table holds them; numbers and dates that do not parse become null."""
    mapping = column_mapping(table) if mapping is None else mapping
    schema = staging_schema(table)
    known = {name.lower() for name in mapping}
    text = conform(exported.select(*[F.col(f"`{c}`") for c in exported.columns if c.lower() in known]), mapping,
                   StructType([StructField(name, StringType()) for name in schema.names]))
    columns = []
    for field in schema.fields:
        value = F.when(~F.col(field.name).isin("", "nan"), F.col(field.name))
        if not isinstance(field.dataType, StringType):
            value = F.trim(value).try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return text.select(*columns)


def read_export(spark: SparkSession, path: str, table: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of a CSV export as the staging table holds them."""
    return staging_rows(export_text(spark, path), table, mapping)


def load_export(spark: SparkSession, export_path: str, table: str, table_path: str, replace: bool = False,
                mapping: dict[str, str] | None = None) -> DataFrame:
    """Load a CSV export into a staging table; rows already there are only replaced with consent."""
    return load_staging(spark, read_export(spark, export_path, table, mapping), table_path, replace=replace,
                        id_column=None)


def csv_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility groups of in-scope applications, exported to CSV and loaded into a new staging table."""
    t = Tables(spark, data_dir)
    groups = facility_group_rows(t.facility_groups, t.permit_apps, t.permit_counties, t.permit_land_uses)
    run = output_path(spark, "csv_loads", uuid.uuid4().hex)
    write_csv(groups, f"{run}/export", quote_all=True)
    return load_export(spark, f"{run}/export", "facility_group", f"{run}/facility_group")


def load_shared_export(spark: SparkSession, export_path: str, table_paths: Mapping[str, str],
                       replace: Collection[str] = ()) -> dict[str, DataFrame]:
    """Load one CSV export into several staging tables, each taking the columns it knows.

    ``table_paths`` names the tables and where they lie. A table that already
    holds rows is replaced if ``replace`` names it and otherwise left as it is;
    the others load all the same. Returns every table as it is afterwards. The
    CSV is parsed once, however many tables it feeds.
    """
    if unknown := set(replace) - set(table_paths):
        raise ValueError(f"not among the tables to load: {sorted(unknown)}")
    exported = cut_lineage(export_text(spark, export_path))
    loaded = {}
    for table, path in table_paths.items():
        try:
            loaded[table] = load_staging(spark, staging_rows(exported, table), path, replace=table in replace, id_column=None)
        except StagingRefused as refusal:
            log.warning("%s", refusal)
            loaded[table] = spark.read.parquet(path)
    return loaded


# Staging tables that the permit export feeds.
PERMIT_EXPORT_TABLES = ("permit_info", "app_landuse", "app_type", "allocation")
AMOUNTS = ["max_day_alloc", "max_mon_alloc", "annual_alloc"]


def shared_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits with their allocations, exported to one CSV that feeds four new staging tables; the rows of all four."""
    t = Tables(spark, data_dir)
    permits = permit_info_rows(t.permit_apps, t.permit_counties, t.permit_land_uses)
    run = output_path(spark, "csv_loads", uuid.uuid4().hex)
    write_csv(permits.join(t.permit_apps.select("app_no", *AMOUNTS), "app_no"), f"{run}/export", quote_all=True,
              date_format="yyyy-MM-dd HH:mm:ss.SSSSSS")
    loaded = load_shared_export(spark, f"{run}/export", {table: f"{run}/{table}" for table in PERMIT_EXPORT_TABLES})
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [rows.select(F.lit(table).alias("table"), "*") for table, rows in loaded.items()])
    return rows.select("table", "app_no", "permit_no", "project_name", "final_action_date", "expiration_date",
                       "permit_duration", "acres_served", "landuse_code", "priority", "fee_category", "fee_category_desc",
                       *AMOUNTS)


CSV_STAGING_LOAD_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL})
SELECT facgrp_id, app_no, {", ".join(
    f"CASE WHEN {c} NOT IN ('', 'nan') THEN {c} END AS {c}"
    for c in ("permit_no", "name", "process_text", "comments", "active_flag"))}
FROM facility_groups WHERE app_no IN (SELECT app_no FROM scope)
"""

SHARED_EXPORT_LOAD_SQL = f"""
WITH export AS (
  SELECT p.*, a.max_day_alloc, a.max_mon_alloc, a.annual_alloc
  FROM (SELECT * REPLACE ({", ".join(
      f"CASE WHEN {c} NOT IN ('', 'nan') THEN {c} END AS {c}"
      for c in ("permit_no", "project_name", "permit_duration", "acres_served", "landuse_code", "fee_category"))})
        FROM ({PERMIT_INFO_EXTRACT_SQL})) p
  JOIN permit_apps a ON a.app_no = p.app_no)
SELECT 'permit_info' AS "table", * EXCLUDE (max_day_alloc, max_mon_alloc, annual_alloc), NULL AS priority,
       NULL AS fee_category_desc, NULL AS max_day_alloc, NULL AS max_mon_alloc, NULL AS annual_alloc FROM export
UNION ALL BY NAME SELECT 'app_landuse' AS "table", app_no, landuse_code FROM export
UNION ALL BY NAME SELECT 'app_type' AS "table", app_no, fee_category FROM export
UNION ALL BY NAME SELECT 'allocation' AS "table", app_no, max_day_alloc, max_mon_alloc, annual_alloc FROM export
"""
