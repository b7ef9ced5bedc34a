"""What the data hold: an index of all series, and levels against regulatory minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.common import MISSING_LEVEL, day_of
from wellspring.operators.series import DAILY_LEVELS_SQL, MELT_STAGES_SQL, melt_stage_table, monthly_levels
from wellspring.session import output_path
from wellspring.sources.tables import Tables

SERIES_KEYS = ["source", "station", "data_type", "subm_type"]

# Feet by which a level must lie below its minimum to count as below.
LEVEL_TOLERANCE = 0.000001


def series_days(levels: DataFrame, rain: DataFrame, stages: DataFrame, reports: DataFrame) -> DataFrame:
    """Each day on which a series has a value, once: the series' keys and the day."""
    no_type = F.lit(None).cast("int")

    def days(rows: DataFrame, source: str, station: str, data_type: str, day: str, subm_type=no_type) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.expr(station).cast("string").alias("station"),
                           F.expr(data_type).alias("data_type"), subm_type.alias("subm_type"), day_of(day).alias("day"))

    parts = [
        days(levels.filter(F.col("value").isNotNull() & (F.col("value") != MISSING_LEVEL)),
             "level_readings", "dbkey", "'LEVEL'", "reading_time"),
        days(rain.filter("tstypeid = 3 AND tsvalue IS NOT NULL"), "rain_series", "featureid", "'RAIN'", "tsdatetime"),
        days(melt_stage_table(stages).filter("stage IS NOT NULL"), "tide_stages", "station", "'TIDE'", "date"),
        days(reports.filter("subm_value IS NOT NULL"), "use_reports", "coalesce(trim(entity_key), app_no)", "req_name",
             "applies_to_date", F.col("tre_id"))]
    united = parts[0]
    for part in parts[1:]:
        united = united.unionByName(part)
    return united.distinct()


def data_index_rows(days: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per series with its period of record, and the facility's name for permit reports."""
    series = days.groupBy(*SERIES_KEYS).agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                                            F.count("*").alias("n_days"))
    names = facilities.select(F.lit("use_reports").alias("source"), F.col("facinv_id").cast("string").alias("station"), "fac_name")
    return series.join(names, ["source", "station"], "left").select(
        F.monotonically_increasing_id().alias("series_id"), "source", "station", "fac_name", "data_type", "subm_type",
        "start_date", "end_date", "n_days")


def months_below_minimum_rows(thresholds: DataFrame, levels: DataFrame) -> DataFrame:
    """Months whose mean level lies below a minimum in force at the month's end; thresholds count separately."""
    in_force = (F.col("effective_from") <= F.col("month_end")) & (
        F.col("effective_to").isNull() | (F.col("month_end") <= F.col("effective_to")))
    return (monthly_levels(levels).join(thresholds, "dbkey").withColumn("shortfall", F.col("min_level") - F.col("gw"))
            .filter(in_force & (F.col("shortfall") >= LEVEL_TOLERANCE))
            .select("threshold_id", "dbkey", "month_end", F.col("gw").alias("level"), "min_level", "shortfall"))


def data_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of all levels, rain, tides and permit reports held, and return it."""
    t = Tables(spark, data_dir)
    path = output_path(spark, "data_index")
    days = series_days(t.level_readings, t.rain_series, t.tide_stages, t.use_reports)
    data_index_rows(days, t.facilities).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def months_below_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a well's mean groundwater level lay below its regulatory minimum level."""
    t = Tables(spark, data_dir)
    return months_below_minimum_rows(t.well_thresholds, t.level_readings)


# --- reference SQL (DuckDB, tables as views under their names; series_id is free) ---

DATA_INDEX_SQL = f"""
WITH d AS (
  SELECT 'level_readings' AS source, dbkey AS station, 'LEVEL' AS data_type, NULL::INT AS subm_type, reading_time AS t
  FROM level_readings WHERE value IS NOT NULL AND value <> -99999
  UNION ALL
  SELECT 'rain_series', featureid::VARCHAR, 'RAIN', NULL, tsdatetime FROM rain_series
  WHERE tstypeid = 3 AND tsvalue IS NOT NULL
  UNION ALL
  SELECT 'tide_stages', station, 'TIDE', NULL, date FROM ({MELT_STAGES_SQL}) WHERE stage IS NOT NULL
  UNION ALL
  SELECT 'use_reports', coalesce(trim(entity_key), app_no), req_name, tre_id, applies_to_date
  FROM use_reports WHERE subm_value IS NOT NULL)
SELECT d.source, d.station, any_value(f.fac_name) AS fac_name, data_type, subm_type, min(t::DATE)::TIMESTAMP AS start_date,
       max(t::DATE)::TIMESTAMP AS end_date, count(DISTINCT t::DATE) AS n_days
FROM d LEFT JOIN facilities f ON d.source = 'use_reports' AND f.facinv_id::VARCHAR = d.station
GROUP BY ALL
"""

MONTHS_BELOW_MINIMUM_SQL = f"""
WITH monthly AS (
  SELECT dbkey, last_day(day)::TIMESTAMP AS month_end, avg(level) AS level FROM ({DAILY_LEVELS_SQL}) GROUP BY 1, 2)
SELECT threshold_id, m.dbkey, month_end, level, min_level, min_level - level AS shortfall
FROM monthly m JOIN well_thresholds h ON h.dbkey = m.dbkey
WHERE effective_from <= month_end AND (effective_to IS NULL OR month_end <= effective_to)
  AND min_level - level >= 0.000001
"""
