"""The whole groundwater regression job.

catalog -> station groups (nearest tide station, rain pixel, pumping
facility) -> wells with enough readings and facilities with enough pumpage
reports -> monthly alignment -> fits with relative importance -> predictions.
The aligned months are written once and reused by the fits and predictions,
so the alignment joins run a single time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.models import (
    GROUP_KEYS, MIN_MONTHS, align_monthly_rows, fit_groups, predict_rows,
)
from wellspring.operators.series import facility_pumpage_rows, min_observation_rows
from wellspring.operators.spatial import station_group_rows
from wellspring.session import output_path
from wellspring.sources.tables import Tables

log = logging.getLogger(__name__)

MIN_READINGS = 20
MIN_PUMPAGE_REPORTS = 20

RESULT_COLUMNS = [*GROUP_KEYS, "b0", "b_rain", "b_tide", "b_pump", "b_wet", "r2", "rmse", "n",
                  "share_rain", "share_tide", "share_pump", "share_wet"]


def run_regression(spark: SparkSession, data_dir: str, out_dir: str,
                   min_readings: int = MIN_READINGS,
                   min_pumpage_reports: int = MIN_PUMPAGE_REPORTS) -> DataFrame:
    """Run the job on the tables of ``data_dir``; write aligned months, fits and
    predictions under ``out_dir``; return the fit rows.

    Groups take part when their well has at least ``min_readings`` level
    readings and their facility at least ``min_pumpage_reports`` monthly-volume
    reports.
    """
    t = Tables(spark, data_dir)
    groups = station_group_rows(t.monitor_wells, t.rain_series, t.tide_stages, t.boundary_cells,
                                t.facilities)
    wells_ok = min_observation_rows(t.level_readings, min_readings).select("dbkey")
    facilities_ok = (facility_pumpage_rows(t.use_reports, min_pumpage_reports)
                     .select("facinv_id").distinct())
    kept = groups.join(wells_ok, "dbkey", "left_semi").join(facilities_ok, "facinv_id", "left_semi")

    aligned_path = f"{out_dir}/aligned"
    align_monthly_rows(kept, t.level_readings, t.rain_series, t.tide_stages, t.use_reports) \
        .write.mode("overwrite").parquet(aligned_path)
    aligned = spark.read.parquet(aligned_path)

    sizes = aligned.groupBy(*GROUP_KEYS).count()
    skipped = sizes.filter(F.col("count") < MIN_MONTHS).count()
    log.info("regression: %d groups skipped with fewer than %d aligned months", skipped, MIN_MONTHS)

    fits_path = f"{out_dir}/fits"
    fit_groups(aligned).select(*RESULT_COLUMNS).write.mode("overwrite").parquet(fits_path)
    fits = spark.read.parquet(fits_path)
    predict_rows(aligned, fits).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return fits


def groundwater_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole regression job over the tables of ``data_dir``, written under the output root; returns the fits."""
    return run_regression(spark, data_dir, output_path(spark, "regression", "job"))
