"""Staging extracts of the water-use permit tables.

An application is *in scope* when its status is COMPLETE (ignoring case and
surrounding spaces), it has a primary (priority 1) county in the service area
and a primary land use from the scope list. Every staging extract starts from
that set.

Plan shape: the permit-side tables are small next to ``use_reports``. Report
rows are joined to the permit side exactly once, on ``(app_no, join_key)``,
where the permit side carries one row per linked facility and one row per
application; so each report crosses the shuffle once. A single application
holding a large share of the reports is split by adaptive skew-join handling
rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.common import (
    AG_LANDUSES, SCOPE_LANDUSES, SERVICE_COUNTIES, in_period, is_complete, ntz,
    trim_upper,
)
from wellspring.session import output_path
from wellspring.sources.tables import Tables

# Join key that report rows of TOTAL reports use to meet their application row.
APP_ROW_KEY = "*"


def primary_counties(counties: DataFrame, county_codes=SERVICE_COUNTIES) -> DataFrame:
    """``app_no`` of applications with a priority-1 county among ``county_codes``."""
    return (counties.filter((F.col("priority") == 1) & F.col("county_code").isin(*county_codes))
            .select("app_no"))


def primary_land_uses(land_uses: DataFrame, codes=SCOPE_LANDUSES) -> DataFrame:
    """``(app_no, landuse_code)`` of priority-1 land uses among ``codes`` (cleaned code)."""
    return (land_uses
            .filter((F.col("use_priority") == 1) & trim_upper("lu_code").isin(*codes))
            .select("app_no", trim_upper("lu_code").alias("landuse_code")))


def in_scope_apps(apps: DataFrame, counties: DataFrame, land_uses: DataFrame,
                  county_codes=SERVICE_COUNTIES) -> DataFrame:
    """permit_apps rows of in-scope applications (semi joins: nothing multiplies)."""
    return (apps.filter(is_complete("app_status"))
            .join(primary_counties(counties, county_codes), "app_no", "left_semi")
            .join(primary_land_uses(land_uses), "app_no", "left_semi"))


def facility_key(col: str = "entity_key"):
    """Facility id text of a report: the trimmed entity key."""
    return F.trim(F.col(col))


def reports_with_permit_side(reports: DataFrame, scope: DataFrame, links: DataFrame) -> DataFrame:
    """Reports of in-scope applications, each matched to its permit-side row.

    Adds ``kind``: 'link' when the report names (trimmed entity_key) a facility
    linked to its application, 'app' for TOTAL reports of an application that
    has at least one linked facility; plus ``site_id`` (permit_no) and
    ``annual_alloc``. Reports matching neither are dropped.
    """
    app_info = scope.select("app_no", F.col("permit_no").alias("site_id"), "annual_alloc")
    link_keys = (links.select("app_no", F.col("facinv_id").cast("string").alias("join_key"))
                 .distinct())
    link_rows = (link_keys.join(app_info, "app_no")
                 .withColumn("kind", F.lit("link")))
    app_rows = (app_info.join(links.select("app_no"), "app_no", "left_semi")
                .withColumn("join_key", F.lit(APP_ROW_KEY))
                .withColumn("kind", F.lit("app")))
    permit_side = link_rows.unionByName(app_rows)
    keyed = reports.withColumn(
        "join_key",
        F.when(F.col("walr_type") == "TOTAL", F.lit(APP_ROW_KEY)).otherwise(facility_key()))
    return keyed.join(permit_side, ["app_no", "join_key"])


def _water_use_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("subm_value").isNotNull()
                          & F.col("req_name").startswith("Water Use Report")
                          & in_period("applies_to_date"))


WATER_USE_COLUMNS = ["app_no", "applies_to_date", "data_value", "data_value_units",
                     "subm_type", "req_name", "report_type", "site_id"]


def water_use_rows(apps: DataFrame, counties: DataFrame, land_uses: DataFrame,
                   links: DataFrame, reports: DataFrame,
                   county_codes=SERVICE_COUNTIES) -> DataFrame:
    """Reported pumpage of in-scope applications, 1985-2024.

    SIMPLE reports (class 3 or 4) of a linked facility united with TOTAL
    monthly-volume reports (class 1, 'MG/MONTH') of allocated applications
    that have facilities; identical output rows once.
    """
    scope = in_scope_apps(apps, counties, land_uses, county_codes)
    candidates = _water_use_reports(reports).filter(
        ((F.col("walr_type") == "SIMPLE") & F.col("tre_id").isin(3, 4))
        | ((F.col("walr_type") == "TOTAL") & (F.col("tre_id") == 1)
           & (F.col("tmu_code") == "MG/MONTH")))
    matched = reports_with_permit_side(candidates, scope, links)
    keep = (((F.col("walr_type") == "SIMPLE") & (F.col("kind") == "link"))
            | ((F.col("walr_type") == "TOTAL") & (F.col("kind") == "app")
               & F.col("annual_alloc").isNotNull()))
    return (matched.filter(keep)
            .select("app_no", "applies_to_date",
                    F.col("subm_value").alias("data_value"),
                    F.col("tmu_code").alias("data_value_units"),
                    F.col("tre_id").alias("subm_type"), "req_name",
                    F.col("walr_type").alias("report_type"), "site_id")
            .distinct())


def monitoring_rows(apps, counties, land_uses, links, reports) -> DataFrame:
    """Chloride, conductance and groundwater-level reports of linked facilities, one per record."""
    scope = in_scope_apps(apps, counties, land_uses)
    req = F.col("req_name")
    candidates = reports.filter(
        (F.col("walr_type") == "SIMPLE") & F.col("tre_id").isin(3, 4)
        & F.col("subm_value").isNotNull() & in_period("applies_to_date")
        & (req.contains("Specific") | req.contains("Chloride") | req.contains("Ground Water Level")))
    return (reports_with_permit_side(candidates, scope, links)
            .filter(F.col("kind") == "link")
            .select("record_id", "app_no", "applies_to_date", "site_id",
                    F.col("req_name").alias("data_type"),
                    F.col("subm_value").alias("data_value"),
                    F.col("tmu_code").alias("data_value_units"),
                    F.col("tre_id").alias("subm_type"),
                    F.col("walr_type").alias("report_type")))


def permit_info_rows(apps, counties, land_uses) -> DataFrame:
    """In-scope applications with each distinct qualifying primary land-use code."""
    scope = in_scope_apps(apps, counties, land_uses)
    codes = primary_land_uses(land_uses).distinct()
    return (scope.join(codes, "app_no")
            .select("permit_no", "project_name", "app_no", "final_action_date",
                    "expiration_date", "permit_duration", "acres_served",
                    "landuse_code", "fee_category"))


def app_counties_rows(apps, counties, land_uses) -> DataFrame:
    """Every (app_no, county_code) of in-scope applications with its smallest priority."""
    scope = in_scope_apps(apps, counties, land_uses).select("app_no")
    return (counties.join(scope, "app_no", "left_semi")
            .groupBy("app_no", "county_code")
            .agg(F.min("priority").alias("priority")))


def app_landuse_rows(apps, counties, land_uses) -> DataFrame:
    """Every cleaned land-use code of in-scope applications with its smallest priority."""
    scope = in_scope_apps(apps, counties, land_uses).select("app_no")
    return (land_uses.join(scope, "app_no", "left_semi")
            .groupBy("app_no", trim_upper("lu_code").alias("landuse_code"))
            .agg(F.min("use_priority").alias("priority")))


def app_type_rows(apps, counties, land_uses) -> DataFrame:
    """Fee category of each in-scope application; no description table exists, so it is null."""
    return (in_scope_apps(apps, counties, land_uses)
            .select("app_no", "fee_category",
                    F.lit(None).cast("string").alias("fee_category_desc")))


def allocation_rows(apps, counties, land_uses) -> DataFrame:
    """Recommended allocations of in-scope applications that have an annual allocation."""
    return (in_scope_apps(apps, counties, land_uses)
            .filter(F.col("annual_alloc").isNotNull())
            .select("app_no", "max_day_alloc", "max_mon_alloc", "annual_alloc"))


FACILITY_ATTRIBUTES = ["facinv_type", "fac_name", "facility_status", "cased_depth",
                       "well_depth", "pump_coordx", "pump_coordy", "pump_intake_depth",
                       "top_of_casing", "meas_pt_elev"]


def facilities_rows(apps, counties, land_uses, links, facilities, reports) -> DataFrame:
    """Reporting facilities of in-scope applications, each with its latest application.

    A facility qualifies through an in-scope application it is linked to that
    filed a 'Water Use Report' naming it. Among qualifying applications the
    latest final action wins (null dates last), then the smallest app_no. Reports are reduced to distinct
    ``(app_no, facility)`` pairs map-side before any shuffle, and the choice is
    an aggregate (min of an ordered struct), not a window.
    """
    scope = in_scope_apps(apps, counties, land_uses).select("app_no", "final_action_date")
    reported = (reports.filter(F.col("req_name").startswith("Water Use Report"))
                .select("app_no", facility_key().alias("join_key"))
                .filter(F.col("join_key").isNotNull())
                .distinct())
    pairs = (links.groupBy("app_no", "facinv_id").agg(F.min("source_id").alias("source_id"))
             .join(scope, "app_no")
             .withColumn("join_key", F.col("facinv_id").cast("string"))
             .join(reported, ["app_no", "join_key"], "left_semi"))
    chosen = (pairs.groupBy("facinv_id")
              .agg(F.min(F.struct(F.col("final_action_date").isNull().alias("undated"),
                                  (ntz("9999-12-31") - F.col("final_action_date")).alias("age"),
                                  "app_no", "source_id", "final_action_date")).alias("best"))
              .select("facinv_id", "best.app_no", "best.final_action_date", "best.source_id"))
    return (chosen.join(facilities, "facinv_id")
            .select("app_no", "facinv_id", *FACILITY_ATTRIBUTES, "source_id", "final_action_date"))


def irrigated_acres_rows(apps, counties, land_uses, fields) -> DataFrame:
    """Irrigated fields of each permit's last complete application active in 2018-2019.

    Per permit the greatest app_no among complete applications expiring after
    2017 and acted on by the end of 2019; kept when allocated, with a primary
    service-area county and a primary agricultural land use.
    """
    eligible = apps.filter(F.col("permit_no").isNotNull() & is_complete("app_status")
                           & (F.col("expiration_date") > ntz("2017-12-31"))
                           & (F.col("final_action_date") <= ntz("2019-12-31")))
    last_apps = eligible.groupBy("permit_no").agg(F.max("app_no").alias("app_no")).select("app_no")
    kept = (last_apps
            .join(apps.filter(F.col("annual_alloc").isNotNull()).select("app_no"), "app_no", "left_semi")
            .join(primary_counties(counties), "app_no", "left_semi")
            .join(primary_land_uses(land_uses, AG_LANDUSES).distinct(), "app_no"))
    return (fields.join(kept, "app_no")
            .select("app_no", "field_id", "irr_eff", "landuse_code", "field_acres",
                    "crop_name", F.lit(1).alias("use_priority"), "irr_type")
            .distinct())


# --- queries over a data folder -------------------------------------------------
# Each extract query also writes its staging table under the session's output
# root (replacing the previous load: the extract job owns its staging table).

def _staged(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    from wellspring.sources.staging import load_staging
    table = load_staging(spark, rows, output_path(spark, "staging", name), replace=True, id_column=None)
    return table.select(*rows.columns)


def water_use_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water-use staging extract of in-scope applications, 1985-2024, written to its staging table."""
    t = Tables(spark, data_dir)
    return _staged(spark, "water_use", water_use_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses, t.facility_links, t.use_reports))


def monitoring_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring staging extract (chloride, conductance and level reports), written to its staging table."""
    t = Tables(spark, data_dir)
    return _staged(spark, "monitoring", monitoring_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses, t.facility_links, t.use_reports))


def permit_info_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit staging extract: in-scope applications with each primary scope land use and the fee category."""
    t = Tables(spark, data_dir)
    return _staged(spark, "permit_info", permit_info_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses))


def app_counties_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """County staging extract: every county of the in-scope applications with its smallest priority."""
    t = Tables(spark, data_dir)
    return _staged(spark, "app_counties", app_counties_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses))


def app_landuse_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-use staging extract: every cleaned land-use code of the in-scope applications."""
    t = Tables(spark, data_dir)
    return _staged(spark, "app_landuse", app_landuse_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses))


def app_type_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application-type staging extract: the fee category of each in-scope application."""
    t = Tables(spark, data_dir)
    return _staged(spark, "app_type", app_type_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses))


def allocation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation staging extract: daily, monthly and annual allocations of in-scope applications."""
    t = Tables(spark, data_dir)
    return _staged(spark, "allocation", allocation_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses))


def facilities_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility staging extract: each reporting facility with its latest in-scope application."""
    t = Tables(spark, data_dir)
    return _staged(spark, "facilities", facilities_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses, t.facility_links, t.facilities,
        t.use_reports))


def irrigated_acres_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irrigated-acres staging extract: fields of each permit's last complete 2018-2019 application."""
    t = Tables(spark, data_dir)
    return _staged(spark, "irrigated_acres", irrigated_acres_rows(
        t.permit_apps, t.permit_counties, t.permit_land_uses, t.irrigated_fields))


def staging_load(spark: SparkSession, data_dir: str, replace: bool = True) -> DataFrame:
    """Load the water-use extract into its staging table (consent given by ``replace``)."""
    from wellspring.sources.staging import load_staging
    t = Tables(spark, data_dir)
    rows = water_use_rows(t.permit_apps, t.permit_counties, t.permit_land_uses,
                          t.facility_links, t.use_reports)
    return load_staging(spark, rows, output_path(spark, "staging", "water_use_load"), replace=replace)


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy permit_apps to a named snapshot table before a merge."""
    from wellspring.sources.staging import snapshot
    return snapshot(spark, Tables(spark, data_dir).permit_apps,
                    output_path(spark, "snapshots", "permit_apps"))


# --- reference SQL (DuckDB, tables as views under their names) -------------------

IN_SCOPE_APPS_SQL = """
SELECT a.* FROM permit_apps a
WHERE upper(trim(a.app_status)) = 'COMPLETE'
  AND a.app_no IN (SELECT app_no FROM permit_counties WHERE priority = 1
                   AND county_code IN (6,8,11,13,22,26,28,36,43,44,47,48,49,50,53,56))
  AND a.app_no IN (SELECT app_no FROM permit_land_uses WHERE use_priority = 1
                   AND upper(trim(lu_code)) IN ('PWS','NUR','LIV','AQU','AGR','LAN','GOL','REC',
                                                'IND','COM','PPG','PPO','PPR','PPM','DIV','DI2'))
"""

WATER_USE_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL}),
r AS (SELECT * FROM use_reports WHERE subm_value IS NOT NULL
      AND req_name LIKE 'Water Use Report%'
      AND applies_to_date BETWEEN TIMESTAMP '1985-01-01' AND TIMESTAMP '2024-12-31')
SELECT DISTINCT r.app_no, r.applies_to_date, r.subm_value AS data_value,
       r.tmu_code AS data_value_units, r.tre_id AS subm_type, r.req_name,
       r.walr_type AS report_type, s.permit_no AS site_id
FROM r JOIN scope s ON s.app_no = r.app_no
WHERE (r.walr_type = 'SIMPLE' AND r.tre_id IN (3, 4)
       AND EXISTS (SELECT 1 FROM facility_links l WHERE l.app_no = r.app_no
                   AND CAST(l.facinv_id AS VARCHAR) = trim(r.entity_key)))
   OR (r.walr_type = 'TOTAL' AND r.tre_id = 1 AND r.tmu_code = 'MG/MONTH'
       AND s.annual_alloc IS NOT NULL
       AND EXISTS (SELECT 1 FROM facility_links l WHERE l.app_no = r.app_no))
"""

MONITORING_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL})
SELECT r.record_id, r.app_no, r.applies_to_date, s.permit_no AS site_id,
       r.req_name AS data_type, r.subm_value AS data_value, r.tmu_code AS data_value_units,
       r.tre_id AS subm_type, r.walr_type AS report_type
FROM use_reports r JOIN scope s ON s.app_no = r.app_no
WHERE r.walr_type = 'SIMPLE' AND r.tre_id IN (3, 4) AND r.subm_value IS NOT NULL
  AND r.applies_to_date BETWEEN TIMESTAMP '1985-01-01' AND TIMESTAMP '2024-12-31'
  AND (r.req_name LIKE '%Specific%' OR r.req_name LIKE '%Chloride%'
       OR r.req_name LIKE '%Ground Water Level%')
  AND EXISTS (SELECT 1 FROM facility_links l WHERE l.app_no = r.app_no
              AND CAST(l.facinv_id AS VARCHAR) = trim(r.entity_key))
"""

PERMIT_INFO_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL}),
codes AS (SELECT DISTINCT app_no, upper(trim(lu_code)) AS landuse_code FROM permit_land_uses
          WHERE use_priority = 1 AND upper(trim(lu_code)) IN
          ('PWS','NUR','LIV','AQU','AGR','LAN','GOL','REC','IND','COM','PPG','PPO','PPR','PPM','DIV','DI2'))
SELECT s.permit_no, s.project_name, s.app_no, s.final_action_date, s.expiration_date,
       s.permit_duration, s.acres_served, c.landuse_code, s.fee_category
FROM scope s JOIN codes c ON c.app_no = s.app_no
"""

APP_COUNTIES_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL})
SELECT app_no, county_code, min(priority) AS priority FROM permit_counties
WHERE app_no IN (SELECT app_no FROM scope) GROUP BY app_no, county_code
"""

APP_LANDUSE_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL})
SELECT app_no, upper(trim(lu_code)) AS landuse_code, min(use_priority) AS priority
FROM permit_land_uses WHERE app_no IN (SELECT app_no FROM scope) GROUP BY 1, 2
"""

APP_TYPE_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL})
SELECT app_no, fee_category, CAST(NULL AS VARCHAR) AS fee_category_desc FROM scope
"""

ALLOCATION_EXTRACT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL})
SELECT app_no, max_day_alloc, max_mon_alloc, annual_alloc FROM scope
WHERE annual_alloc IS NOT NULL
"""

IRRIGATED_ACRES_EXTRACT_SQL = """
WITH last_app AS (
  SELECT permit_no, max(app_no) AS app_no FROM permit_apps
  WHERE permit_no IS NOT NULL AND upper(trim(app_status)) = 'COMPLETE'
    AND expiration_date > TIMESTAMP '2017-12-31' AND final_action_date <= TIMESTAMP '2019-12-31'
  GROUP BY permit_no),
kept AS (
  SELECT l.app_no FROM last_app l JOIN permit_apps a ON a.app_no = l.app_no
  WHERE a.annual_alloc IS NOT NULL
    AND l.app_no IN (SELECT app_no FROM permit_counties WHERE priority = 1
                     AND county_code IN (6,8,11,13,22,26,28,36,43,44,47,48,49,50,53,56))),
lu AS (SELECT DISTINCT app_no, upper(trim(lu_code)) AS landuse_code FROM permit_land_uses
       WHERE use_priority = 1 AND upper(trim(lu_code)) IN ('AGR','AQU','LIV','NUR'))
SELECT DISTINCT f.app_no, f.field_id, f.irr_eff, lu.landuse_code, f.field_acres, f.crop_name,
       1 AS use_priority, f.irr_type
FROM irrigated_fields f JOIN kept k ON k.app_no = f.app_no JOIN lu ON lu.app_no = f.app_no
"""


# --- facility groups ----------------------------------------------------------------

FACILITY_GROUP_COLUMNS = ["facgrp_id", "app_no", "permit_no", "name", "process_text", "comments",
                          "active_flag"]


def facility_group_rows(groups: DataFrame, apps: DataFrame, counties: DataFrame,
                        land_uses: DataFrame) -> DataFrame:
    """Facility groups of in-scope applications (group table columns as listed above)."""
    scope = in_scope_apps(apps, counties, land_uses).select("app_no")
    return groups.join(scope, "app_no", "left_semi").select(*FACILITY_GROUP_COLUMNS)


def group_member_rows(members: DataFrame, groups: DataFrame, apps: DataFrame, counties: DataFrame,
                      land_uses: DataFrame) -> DataFrame:
    """Members (facinv_id, facgrp_id, seq_no) of the facility groups of in-scope applications."""
    in_scope_groups = facility_group_rows(groups, apps, counties, land_uses).select("facgrp_id")
    return (members.join(in_scope_groups, "facgrp_id", "left_semi")
            .select("facinv_id", "facgrp_id", "seq_no"))


def facility_group_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility groups of in-scope applications; their members go to a staging table of their own."""
    t = Tables(spark, data_dir)
    scope = (t.permit_apps, t.permit_counties, t.permit_land_uses)
    members = group_member_rows(t.group_members, t.facility_groups, *scope)
    members.write.mode("overwrite").parquet(output_path(spark, "staging", "facility_group_members"))
    return facility_group_rows(t.facility_groups, *scope)
