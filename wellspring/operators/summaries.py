"""Regular summaries for readers outside the team: yearly water use, monthly conditions, pumpage around wells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.common import SERVICE_COUNTIES, in_period, trim_upper
from wellspring.operators.extracts import IN_SCOPE_APPS_SQL, in_scope_apps, primary_land_uses, reports_with_permit_side
from wellspring.operators.series import MONTHLY_SERIES_SQL, facility_pumpage_rows, monthly_series_rows
from wellspring.operators.spatial import (
    PUMP_LIMIT_FT, WELL_CATALOG_SQL, extent_of, pairs_within, pump_points, well_catalog_rows, within_reach,
)
from wellspring.operators.submissions import latest_reports
from wellspring.session import task_count
from wellspring.sources.tables import Tables

# Values closer than this count as equal when months are ranked.
SAME_VALUE = 0.000001


def million_gallons(reports: DataFrame) -> DataFrame:
    """Reports of a volume or a daily rate with the million gallons of their month, ``use_mg``; other units are left out."""
    unit, value = trim_upper("tmu_code"), F.col("subm_value").cast("double")
    days = F.dayofmonth(F.last_day("applies_to_date"))
    use = (F.when(unit == "MG/MONTH", value).when(unit == "GAL/MONTH", value / 1_000_000)
           .when(unit == "MGD", value * days).when(unit == "GPD", value * days / 1_000_000))
    return reports.withColumn("use_mg", use).filter(F.col("use_mg").isNotNull())


def annual_use_rows(apps: DataFrame, counties: DataFrame, land_uses: DataFrame, links: DataFrame, reports: DataFrame,
                    county_codes=SERVICE_COUNTIES) -> DataFrame:
    """Million gallons and reports by year, county and land use, with subtotals (null for what is totalled).

    Only the last submission of a report counts, and it counts once in each
    row: an application of two counties adds to both, but once to their total. Reports are summed by
    application and year before they meet the counties and land uses.
    """
    scope = in_scope_apps(apps, counties, land_uses, county_codes)
    usable = latest_reports(reports).filter(
        (F.col("walr_type") == "SIMPLE") & F.col("tre_id").isin(3, 4) & in_period("applies_to_date")
        & F.col("req_name").startswith("Water Use Report"))
    used = (million_gallons(reports_with_permit_side(usable, scope, links).filter(F.col("kind") == "link"))
            .groupBy("app_no", F.year("applies_to_date").alias("year"))
            .agg(F.sum("use_mg").alias("use_mg"), F.count("*").alias("n_reports")))
    places = (counties.filter((F.col("priority") == 1) & F.col("county_code").isin(*county_codes)).select("app_no", "county_code")
              .join(primary_land_uses(land_uses), "app_no"))
    # Each application with its counties, its land uses, their combinations, and the whole.
    levels = places.cube("app_no", "county_code", "landuse_code").agg(F.count("*")).filter(F.col("app_no").isNotNull())
    return (used.join(levels.select("app_no", "county_code", "landuse_code"), "app_no")
            .groupBy("year", "county_code", "landuse_code")
            .agg(F.sum("use_mg").alias("use_mg"), F.sum("n_reports").alias("n_reports")))


def monthly_condition_rows(series: DataFrame) -> DataFrame:
    """Each month of a series against the same calendar month of all its years: normal value, rank and percentile.

    A low percentile is a low level or little rain. Rain sums below zero hold
    missing-value markers and are left out.
    """
    months = series.filter(F.col("value").isNotNull() & ~((F.col("kind") == "rain") & (F.col("value") < 0)))
    years = Window.partitionBy("kind", "series_key", F.month("month_end"))
    lower = F.expr(f"""count(*) OVER (PARTITION BY kind, series_key, month(month_end) ORDER BY value
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND {SAME_VALUE:f}D PRECEDING)""")
    return (months.select("kind", "series_key", "month_end", "value", F.count("*").over(years).alias("n_years"),
                          F.avg("value").over(years).alias("normal"), (lower + 1).alias("rank"))
            .withColumn("percentile", 100 * F.col("rank") / (F.col("n_years") + 1)))


def pumpage_near_rows(wells: DataFrame, facilities: DataFrame, reports: DataFrame, distance: float = PUMP_LIMIT_FT) -> DataFrame:
    """Monthly pumpage of all facilities at most ``distance`` from each well, and how many of them reported.

    The months of a facility go to the wells around it, so that those of a
    well are summed up where they meet it: pairs of wells and facilities, which
    grow with both, are neither stored nor shuffled.
    """
    extent = extent_of(wells, F.col("xcoord"), F.col("ycoord"))
    pumps = within_reach(pump_points(facilities), extent, distance)
    months = facility_pumpage_rows(reports, minimum=0).join(pumps, "facinv_id")
    return (pairs_within(months, wells, distance, ["month_end", "pumpage"], ["dbkey"], right_xy=("xcoord", "ycoord"),
                         left_extent=extent, partitions=task_count(wells.sparkSession))
            .groupBy("dbkey", "month_end")
            .agg(F.count("*").alias("n_facilities"), F.sum("pumpage").alias("pumpage")))


# --- queries over a data folder -------------------------------------------------

def annual_use_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly water use in million gallons by county and land use, with subtotals."""
    t = Tables(spark, data_dir)
    return annual_use_rows(t.permit_apps, t.permit_counties, t.permit_land_uses, t.facility_links, t.use_reports)


def monthly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's level, rain and tide compare with the same month of other years."""
    t = Tables(spark, data_dir)
    series = monthly_series_rows(t.level_readings, t.rain_series, t.tide_stages, t.use_reports)
    return monthly_condition_rows(series.filter(F.col("kind") != "pump"))


def pumpage_near_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pumpage of the facilities around each catalog well."""
    t = Tables(spark, data_dir)
    return pumpage_near_rows(well_catalog_rows(t.monitor_wells), t.facilities, t.use_reports)


# --- reference SQL (DuckDB, tables as views under their names) -------------------

ANNUAL_USE_REPORT_SQL = f"""
WITH scope AS ({IN_SCOPE_APPS_SQL}),
latest AS (
  SELECT * FROM use_reports
  QUALIFY row_number() OVER (PARTITION BY app_no, applies_to_date, trim(entity_key), req_name, tmu_code, walr_type
                             ORDER BY received_at DESC, record_id DESC) = 1),
used AS (
  SELECT record_id, app_no, year(applies_to_date) AS year,
         CASE upper(trim(tmu_code)) WHEN 'MG/MONTH' THEN 1 WHEN 'GAL/MONTH' THEN 1e-6
              WHEN 'MGD' THEN day(last_day(applies_to_date)) WHEN 'GPD' THEN day(last_day(applies_to_date)) * 1e-6
         END * CAST(subm_value AS DOUBLE) AS use_mg
  FROM latest r
  WHERE walr_type = 'SIMPLE' AND tre_id IN (3, 4) AND starts_with(req_name, 'Water Use Report')
    AND applies_to_date BETWEEN TIMESTAMP '1985-01-01' AND TIMESTAMP '2024-12-31'
    AND app_no IN (SELECT app_no FROM scope)
    AND EXISTS (SELECT 1 FROM facility_links l WHERE l.app_no = r.app_no AND CAST(l.facinv_id AS VARCHAR) = trim(r.entity_key))),
places AS (
  SELECT DISTINCT app_no, county_code, upper(trim(lu_code)) AS landuse_code
  FROM permit_counties c JOIN permit_land_uses l USING (app_no)
  WHERE c.priority = 1 AND county_code IN (6,8,11,13,22,26,28,36,43,44,47,48,49,50,53,56) AND l.use_priority = 1
    AND upper(trim(lu_code)) IN ('PWS','NUR','LIV','AQU','AGR','LAN','GOL','REC','IND','COM','PPG','PPO','PPR','PPM','DIV','DI2')),
spread AS (
  SELECT DISTINCT record_id, year, use_mg, level,
         CASE WHEN level IN (0, 1) THEN county_code END AS county_code, CASE WHEN level IN (0, 2) THEN landuse_code END AS landuse_code
  FROM used JOIN places USING (app_no), range(4) levels(level) WHERE use_mg IS NOT NULL)
SELECT year, county_code, landuse_code, sum(use_mg) AS use_mg, count(*) AS n_reports
FROM spread GROUP BY level, year, county_code, landuse_code
"""

MONTHLY_CONDITIONS_SQL = f"""
WITH months AS (
  SELECT * FROM ({MONTHLY_SERIES_SQL})
  WHERE kind IN ('gw', 'tide') AND value IS NOT NULL OR kind = 'rain' AND value >= 0)
SELECT a.kind, a.series_key, a.month_end, a.value, count(*) AS n_years, avg(b.value) AS normal,
       1 + count(*) FILTER (WHERE b.value <= a.value - 0.000001) AS rank,
       100.0 * (1 + count(*) FILTER (WHERE b.value <= a.value - 0.000001)) / (count(*) + 1) AS percentile
FROM months a JOIN months b
  ON a.kind = b.kind AND a.series_key = b.series_key AND month(a.month_end) = month(b.month_end)
GROUP BY a.kind, a.series_key, a.month_end, a.value
"""

PUMPAGE_NEAR_WELLS_SQL = f"""
SELECT w.dbkey, CAST(last_day(r.applies_to_date) AS TIMESTAMP) AS month_end,
       count(DISTINCT f.facinv_id) AS n_facilities, CAST(sum(r.subm_value) AS DOUBLE) AS pumpage
FROM ({WELL_CATALOG_SQL}) w
JOIN facilities f ON sqrt((w.xcoord - f.pump_coordx) ** 2 + (w.ycoord - f.pump_coordy) ** 2) <= 4828
JOIN use_reports r ON trim(r.entity_key) = CAST(f.facinv_id AS VARCHAR)
WHERE r.walr_type = 'SIMPLE' AND r.tre_id IN (3, 4) AND contains(r.tmu_code, 'MG/MONTH') AND r.subm_value IS NOT NULL
  AND r.applies_to_date BETWEEN TIMESTAMP '1980-01-01' AND TIMESTAMP '2024-12-31'
GROUP BY 1, 2
"""
