"""CSV exports: per-county water use, boundary-station stages and station points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.common import SERVICE_COUNTIES
from wellspring.operators.extracts import water_use_rows
from wellspring.operators.series import (
    keep_cell_stations, melt_stage_table, parse_cell_lines, station_point_rows,
)
from wellspring.session import output_path
from wellspring.sources.files import write_csv
from wellspring.sources.tables import Tables

log = logging.getLogger(__name__)


def by_primary_county(rows: DataFrame, counties: DataFrame,
                      county_codes=SERVICE_COUNTIES) -> DataFrame:
    """Extract rows (with ``app_no``) once per primary county of their application.

    ``county_code`` plus the extract columns, distinct; an application with two
    primary counties appears under both. Any staging extract can be exported
    per county this way.
    """
    primaries = (counties.filter((F.col("priority") == 1) & F.col("county_code").isin(*county_codes))
                 .select("app_no", "county_code").distinct())
    return rows.join(primaries, "app_no").select("county_code", *rows.columns).distinct()


def county_water_use(apps, counties, land_uses, links, reports,
                     county_codes=SERVICE_COUNTIES) -> DataFrame:
    """The water-use extract once per primary county: county_code plus the extract columns.

    Computed in one pass: the extract over all service-area counties, joined to
    each application's primary counties.
    """
    rows = water_use_rows(apps, counties, land_uses, links, reports, county_codes)
    return by_primary_county(rows, counties, county_codes)


def export_county_csv(spark: SparkSession, rows: DataFrame, out_dir: str,
                      county_codes=SERVICE_COUNTIES) -> dict[int, str]:
    """Write each county's rows to its own fully quoted CSV folder with a header.

    The rows are stored once, partitioned by county; each county's CSV then
    reads only its own partition. A county that fails is logged and the
    others still run. Returns the status per county.
    """
    staged = f"{out_dir}/_by_county"
    rows.write.mode("overwrite").partitionBy("county_code").parquet(staged)
    by_county = spark.read.parquet(staged)
    status = {}
    for code in county_codes:
        try:
            part = by_county.filter(F.col("county_code") == code).drop("county_code")
            write_csv(part, f"{out_dir}/county_{code}", quote_all=True)
            status[code] = "ok"
        except Exception as exc:  # one county's failure must not stop the others
            log.error("county %s export failed: %s", code, exc)
            status[code] = f"failed: {exc}"
    return status


def stage_text_rows(long_stages: DataFrame, digits: int = 3) -> DataFrame:
    """Stage as text with exactly ``digits`` decimals (half-even); null stays null."""
    text = F.bround("stage", digits).cast(f"decimal(38,{digits})").cast("string")
    return long_stages.select("station", "date", text.alias("stage_text"))


# --- queries over a data folder -------------------------------------------------

def county_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water-use extract per primary county, one fully quoted CSV folder per county; returns the rows."""
    t = Tables(spark, data_dir)
    rows = county_water_use(t.permit_apps, t.permit_counties, t.permit_land_uses,
                            t.facility_links, t.use_reports)
    out = output_path(spark, "exports", "county_water_use")
    export_county_csv(spark, rows, out)
    return spark.read.parquet(f"{out}/_by_county").select("county_code", *[c for c in rows.columns if c != "county_code"])


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long stage series of the boundary stations as a CSV folder with three decimals; returns the rows."""
    t = Tables(spark, data_dir)
    rows = stage_text_rows(keep_cell_stations(melt_stage_table(t.tide_stages),
                                              parse_cell_lines(t.boundary_cells)))
    write_csv(rows, output_path(spark, "exports", "boundary_stage_series"), date_format="yyyy-MM-dd")
    return rows


def station_points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station points, written as a 3-decimal CSV along with the station stage series."""
    t = Tables(spark, data_dir)
    long = melt_stage_table(t.tide_stages)
    cells = parse_cell_lines(t.boundary_cells)
    points = station_point_rows(long, cells)
    write_csv(points, output_path(spark, "exports", "boundary_station_points"), decimals=3)
    write_csv(stage_text_rows(keep_cell_stations(long, cells)),
              output_path(spark, "exports", "boundary_station_series"), date_format="yyyy-MM-dd")
    return points


COUNTY_CSV_EXPORT_SQL_TEMPLATE = """
WITH w AS ({water_use})
SELECT DISTINCT c.county_code, w.* FROM w
JOIN permit_counties c ON c.app_no = w.app_no AND c.priority = 1
 AND c.county_code IN (6,8,11,13,22,26,28,36,43,44,47,48,49,50,53,56)
"""

STAGE_CSV_EXPORT_SQL_TEMPLATE = """
SELECT station, date, CASE WHEN stage IS NULL THEN NULL
       ELSE CAST(CAST(round_even(stage, 3) AS DECIMAL(38,3)) AS VARCHAR) END AS stage_text
FROM ({keep_stations})
"""
