"""Time series: boundary cells and tide stages, radar rain, groundwater levels,
monthly series and facility pumpage.

Dense outputs (every pixel on every day, every pixel in every month) are made
without shuffling the dense rows: the sparse sums are gathered per pixel into
a map bounded by the calendar span, and each pixel row then generates its days
with ``sequence`` and looks its values up. Only sparse rows cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.common import MISSING_LEVEL, day_of, month_end, ntz, rows_with_keys
from wellspring.functions.geo import BOUNDARY_MODEL, RAIN_PIXELS, ModelGrid, PixelGrid
from wellspring.session import task_count
from wellspring.sources.tables import Tables

STAGE_ID_COLUMNS = ("id", "year", "month", "day")
HEADER_LINES = 3


# --- boundary cells and tide stages -------------------------------------------------

def parse_cell_lines(lines: DataFrame, grid: ModelGrid = BOUNDARY_MODEL,
                     header_lines: int = HEADER_LINES) -> DataFrame:
    """Cell rows of a boundary-cell file: fields 2, 3 and 5 (row, col, station) and the cell centre.

    The first ``header_lines`` lines, comment lines (trimmed text starting
    with '-') and blank lines are skipped.
    """
    text = F.trim("text")
    fields = F.split(text, r"\s+")
    data = lines.filter((F.col("line_no") > header_lines) & ~text.startswith("-") & (text != ""))
    cells = data.select(
        "line_no",
        F.get(fields, 1).try_cast("int").alias("row"),
        F.get(fields, 2).try_cast("int").alias("col"),
        F.get(fields, 4).alias("station"))
    return cells.withColumn("centx", grid.centre_x(F.col("col"))) \
                .withColumn("centy", grid.centre_y(F.col("row")))


def melt_stage_table(stages: DataFrame) -> DataFrame:
    """Wide daily stages to long rows: station, date (midnight), stage, id."""
    stations = [c for c in stages.columns if c not in STAGE_ID_COLUMNS]
    long = stages.unpivot(list(STAGE_ID_COLUMNS), stations, "station", "stage")
    date = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"),
                                    F.lit(0), F.lit(0), F.lit(0))
    return long.select("station", date.alias("date"), F.col("stage").cast("double"), "id")


def cell_stations(cells: DataFrame) -> DataFrame:
    """Distinct station names of the cell lines.

    The list is bounded by the number of model-grid cells.
    """
    return cells.select("station").filter(F.col("station").isNotNull()).distinct()


def keep_cell_stations(long_stages: DataFrame, cells: DataFrame) -> DataFrame:
    """Long stage rows of stations that have boundary cells (exact name match)."""
    return (long_stages.join(cell_stations(cells), "station", "left_semi")
            .select("station", "date", "stage"))


def station_point_rows(long_stages: DataFrame, cells: DataFrame, digits: int = 3) -> DataFrame:
    """Stage min/max/mean per station joined to its mean cell centre, rounded half-even."""
    stats = long_stages.groupBy("station").agg(F.min("stage").alias("min"),
                                               F.max("stage").alias("max"),
                                               F.avg("stage").alias("mean"))
    centres = cells.groupBy("station").agg(F.avg("centx").alias("centx"),
                                           F.avg("centy").alias("centy"))
    return (stats.join(centres, "station")
            .select(F.col("station").alias("STATION"),
                    *[F.bround(c, digits).alias(c) for c in ("min", "max", "mean", "centx", "centy")]))


# --- rain -------------------------------------------------------------------------

def pixel_centres(pixels: DataFrame, grid: PixelGrid = RAIN_PIXELS, id_col: str = "pixel_id") -> DataFrame:
    pid = F.col(id_col)
    return pixels.withColumn("x", grid.centre_x(pid)).withColumn("y", grid.centre_y(pid))


def daily_rain_sums(rain: DataFrame, series_type: int = 3) -> DataFrame:
    """Sum of one series type per pixel and calendar day (nulls skipped, repeats counted)."""
    return (rain.filter(F.col("tstypeid") == series_type)
            .groupBy(F.col("featureid").alias("pixel_id"), day_of("tsdatetime").alias("day"))
            .agg(F.sum("tsvalue").alias("value"), F.count(F.lit(1)).alias("n_rows")))


def _dense(pixels: DataFrame, sparse: DataFrame, period_col: str, start: str, end: str,
           step: str) -> DataFrame:
    """Every pixel on every period from start to end, sparse values looked up, 0 otherwise."""
    per_pixel = (sparse.groupBy("pixel_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct(period_col, "value"))).alias("values")))
    periods = F.sequence(ntz(start), ntz(end), F.expr(f"INTERVAL {step}"))
    return (pixels.join(per_pixel, "pixel_id", "left")
            .select("pixel_id", F.explode(periods).alias(period_col), "values")
            .select("pixel_id", period_col,
                    F.coalesce(F.col("values")[F.col(period_col)], F.lit(0.0)).alias("value")))


def daily_rain_rows(rain: DataFrame, first_year: int = 2000, last_year: int = 2024,
                    grid: PixelGrid = RAIN_PIXELS) -> DataFrame:
    """Calibrated (type 3) rain per pixel for every day of the years; 0 on days without rows."""
    pixels = rain.select(F.col("featureid").alias("pixel_id")).distinct()
    in_years = rain.filter((F.col("tsdatetime") >= ntz(f"{first_year}-01-01"))
                           & (F.col("tsdatetime") < ntz(f"{last_year + 1}-01-01")))
    sums = daily_rain_sums(in_years).filter(F.col("value").isNotNull())
    dense = _dense(pixels, sums, "day", f"{first_year}-01-01", f"{last_year}-12-31", "1 DAY")
    return pixel_centres(dense, grid).select("pixel_id", "x", "y", "day", "value")


def monthly_rain_rows(rain: DataFrame, first_year: int = 2000, last_year: int = 2024,
                      pixels: DataFrame | None = None) -> DataFrame:
    """Monthly sums of the daily rain series, every month of the years present (0 when dry).

    ``pixels`` names the pixels wanted (distinct ``pixel_id``), by default all that have rows.
    """
    if pixels is None:
        pixels = rain.select(F.col("featureid").alias("pixel_id")).distinct()
    in_years = rain.filter((F.col("tstypeid") == 3)
                           & (F.col("tsdatetime") >= ntz(f"{first_year}-01-01"))
                           & (F.col("tsdatetime") < ntz(f"{last_year + 1}-01-01")))
    sums = (in_years.groupBy(F.col("featureid").alias("pixel_id"),
                             F.trunc(F.to_date("tsdatetime"), "month").alias("month"))
            .agg(F.sum("tsvalue").alias("value"))
            .filter(F.col("value").isNotNull())
            .withColumn("month", F.col("month").cast("timestamp_ntz")))
    dense = _dense(pixels, sums, "month", f"{first_year}-01-01", f"{last_year}-12-01", "1 MONTH")
    return dense.select("pixel_id", month_end("month").alias("month_end"), "value")


# --- groundwater levels -------------------------------------------------------------

def valid_readings(levels: DataFrame) -> DataFrame:
    """Readings with a value that is not the missing-value marker."""
    return levels.filter(F.col("value").isNotNull() & (F.col("value") != F.lit(MISSING_LEVEL)))


def daily_level_stats(levels: DataFrame) -> DataFrame:
    """Per well and day over valid readings, exact repeats once: n, min, max, mean, first and last time.

    Rows are hash-partitioned once on (dbkey, day); removing repeats and
    aggregating then happen inside those partitions with no further shuffle.
    The key is a well *day*, so a recorder well with a large share of all
    readings is spread over as many keys as it has days. The hash tables of a
    task hold all its readings, so partitions are not merged into larger ones.
    """
    readings = valid_readings(levels).withColumn("day", day_of("reading_time"))
    cols = ["dbkey", "day", "reading_time", "value", "code", "loaded_at"]
    unique = (readings.select(*cols).repartition(task_count(levels.sparkSession), "dbkey", "day")
              .dropDuplicates(cols))
    return (unique.groupBy("dbkey", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_level"),
                 F.max("value").alias("max_level"), F.avg("value").alias("mean_level"),
                 F.min("reading_time").alias("first_time"), F.max("reading_time").alias("last_time")))


def daily_level_rows(levels: DataFrame) -> DataFrame:
    """Daily mean level per well: dbkey, day, level, n."""
    return daily_level_stats(levels).select("dbkey", "day", F.col("mean_level").alias("level"), "n")


def min_observation_rows(levels: DataFrame, minimum: int = 20, after: str = "1980-01-01") -> DataFrame:
    """Wells with at least ``minimum`` readings after midnight of ``after`` (all rows count)."""
    return (levels.filter(F.col("reading_time") > ntz(after))
            .groupBy("dbkey").agg(F.count(F.lit(1)).alias("n_readings"))
            .filter(F.col("n_readings") >= minimum))


def level_quantile_rows(levels: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per well over valid readings (repeats included).

    ``percentile_approx`` keeps a mergeable quantile sketch per well, combined
    map-side; rank error is at most n/accuracy.
    """
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (valid_readings(levels).groupBy("dbkey")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("dbkey", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# --- pumpage and monthly series -------------------------------------------------------

def facility_pumpage_rows(reports: DataFrame, minimum: int = 20) -> DataFrame:
    """Monthly pumpage per facility with at least ``minimum`` monthly-volume SIMPLE reports."""
    rows = (reports.filter((F.col("walr_type") == "SIMPLE") & F.col("tre_id").isin(3, 4)
                           & F.col("tmu_code").contains("MG/MONTH")
                           & F.col("subm_value").isNotNull() & F.col("entity_key").isNotNull()
                           & (F.col("applies_to_date") >= ntz("1980-01-01"))
                           & (F.col("applies_to_date") <= ntz("2024-12-31")))
            .select(F.trim("entity_key").try_cast("bigint").alias("facinv_id"),
                    month_end("applies_to_date").alias("month_end"), "subm_value")
            .filter(F.col("facinv_id").isNotNull()))
    monthly = (rows.groupBy("facinv_id", "month_end")
               .agg(F.sum("subm_value").cast("double").alias("pumpage"),
                    F.count(F.lit(1)).alias("n_reports")))
    if minimum <= 1:
        return monthly
    totals = (monthly.groupBy("facinv_id").agg(F.sum("n_reports").alias("total"))
              .filter(F.col("total") >= minimum).select("facinv_id"))
    return monthly.join(totals, "facinv_id", "left_semi")


def monthly_levels(levels: DataFrame, wells: DataFrame | None = None) -> DataFrame:
    """Mean of the daily mean levels per well and month: dbkey, month_end, gw.

    ``wells`` names the wells wanted (``dbkey``), by default all that have readings. Readings of most
    others are dropped before they are shuffled; months of a few may remain.
    """
    if wells is not None:
        levels = rows_with_keys(levels, ["dbkey"], wells)
    return (daily_level_rows(levels)
            .groupBy("dbkey", month_end("day").alias("month_end"))
            .agg(F.avg("level").alias("gw")))


def level_trend_rows(levels: DataFrame, min_months: int = 24) -> DataFrame:
    """Linear trend of each well's monthly mean level, in feet per year.

    Least squares of the monthly level on time (in years, months as twelfths)
    for wells with at least ``min_months`` months: slope and r2 (1 when the
    level never changes). The regression aggregates combine map-side, so a
    well with a large share of the readings is no harder than any other once
    its readings are reduced to months.
    """
    t = (F.year("month_end") * 12 + F.month("month_end") - 1) / F.lit(12.0)
    return (monthly_levels(levels).withColumn("t", t)
            .groupBy("dbkey")
            .agg(F.count(F.lit(1)).alias("n_months"),
                 F.min("month_end").alias("first_month"), F.max("month_end").alias("last_month"),
                 F.regr_slope("gw", "t").alias("slope_ft_per_year"),
                 F.regr_r2("gw", "t").alias("r2"))
            .filter(F.col("n_months") >= min_months))


def level_seasonality_rows(levels: DataFrame) -> DataFrame:
    """Seasonal swing of each well's level per calendar year.

    From the monthly mean levels: wet_mean over May to October, dry_mean over
    the other months of the same year, swing = wet_mean - dry_mean, with the
    month counts; only years with months of both seasons.
    """
    m = F.month("month_end")
    wet = (m >= 5) & (m <= 10)
    return (monthly_levels(levels)
            .groupBy("dbkey", F.year("month_end").alias("year"))
            .agg(F.avg(F.when(wet, F.col("gw"))).alias("wet_mean"),
                 F.avg(F.when(~wet, F.col("gw"))).alias("dry_mean"),
                 F.count_if(wet).alias("n_wet"), F.count_if(~wet).alias("n_dry"))
            .filter((F.col("n_wet") > 0) & (F.col("n_dry") > 0))
            .withColumn("swing", F.col("wet_mean") - F.col("dry_mean")))


def monthly_tides(stages: DataFrame) -> DataFrame:
    """Mean non-null stage per station and month: station, month_end, tide."""
    return (melt_stage_table(stages).filter(F.col("stage").isNotNull())
            .groupBy("station", month_end("date").alias("month_end"))
            .agg(F.avg("stage").alias("tide")))


def monthly_pumpage(reports: DataFrame) -> DataFrame:
    """Sum of monthly-volume report values per facility key (trimmed entity key) and month."""
    return (reports.filter(F.col("tmu_code").contains("MG/MONTH") & F.col("entity_key").isNotNull()
                           & F.col("subm_value").isNotNull())
            .groupBy(F.trim("entity_key").alias("facility_key"),
                     month_end("applies_to_date").alias("month_end"))
            .agg(F.sum("subm_value").cast("double").alias("pumpage")))


def monthly_series_rows(levels: DataFrame, rain: DataFrame, stages: DataFrame,
                        reports: DataFrame) -> DataFrame:
    """Monthly series of four kinds labelled by month end: gw, rain, tide, pump."""
    def kind(df: DataFrame, name: str, key: str, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), F.col(key).cast("string").alias("series_key"),
                         "month_end", F.col(value).alias("value"))

    return (kind(monthly_levels(levels), "gw", "dbkey", "gw")
            .unionByName(kind(monthly_rain_rows(rain), "rain", "pixel_id", "value"))
            .unionByName(kind(monthly_tides(stages), "tide", "station", "tide"))
            .unionByName(kind(monthly_pumpage(reports), "pump", "facility_key", "pumpage")))


# --- queries over a data folder -------------------------------------------------

def parse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell rows with centres parsed from the raw boundary-cell lines."""
    return parse_cell_lines(Tables(spark, data_dir).boundary_cells)


def melt_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily tide stages as long rows of station, date and stage."""
    return melt_stage_table(Tables(spark, data_dir).tide_stages)


def keep_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long stage rows of the stations that have boundary cells."""
    t = Tables(spark, data_dir)
    return keep_cell_stations(melt_stage_table(t.tide_stages), parse_cell_lines(t.boundary_cells))


def station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return station_point_rows(melt_stage_table(t.tide_stages), parse_cell_lines(t.boundary_cells))


def daily_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated rain per pixel for every day of 2000-2024, zero on days without rows."""
    return daily_rain_rows(Tables(spark, data_dir).rain_series)


def daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean level per well over valid readings, exact repeats once."""
    return daily_level_rows(Tables(spark, data_dir).level_readings)


def hot_well_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily level statistics of every well, the hot recorder well spread over its days."""
    return daily_level_stats(Tables(spark, data_dir).level_readings)


def min_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells with at least 20 level readings."""
    return min_observation_rows(Tables(spark, data_dir).level_readings)


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of level per well."""
    return level_quantile_rows(Tables(spark, data_dir).level_readings)


def well_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of each well's monthly level in feet per year."""
    return level_trend_rows(Tables(spark, data_dir).level_readings)


def well_level_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet-season minus dry-season monthly level per well and year."""
    return level_seasonality_rows(Tables(spark, data_dir).level_readings)


def facility_pumpage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pumpage of facilities with at least 20 monthly-volume reports."""
    return facility_pumpage_rows(Tables(spark, data_dir).use_reports)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly level, rain, tide and pumpage series labelled by month end."""
    t = Tables(spark, data_dir)
    return monthly_series_rows(t.level_readings, t.rain_series, t.tide_stages, t.use_reports)


# --- reference SQL (DuckDB, tables as views under their names) -------------------

CELLS_SQL = r"""
SELECT line_no, CAST(split_part(f, ' ', 2) AS INTEGER) AS row,
       CAST(split_part(f, ' ', 3) AS INTEGER) AS col, split_part(f, ' ', 5) AS station,
       671436.756 + (CAST(split_part(f, ' ', 3) AS INTEGER) - 0.5) * 1000 AS centx,
       142788.280 + (1060 - CAST(split_part(f, ' ', 2) AS INTEGER) + 0.5) * 1000 AS centy
FROM (SELECT line_no, regexp_replace(trim(text), '\s+', ' ', 'g') AS f FROM boundary_cells
      WHERE line_no > 3 AND NOT starts_with(trim(text), '-') AND trim(text) <> '')
"""

PARSE_CELLS_SQL = CELLS_SQL

MELT_STAGES_SQL = """
SELECT station, make_timestamp(year, month, day, 0, 0, 0) AS date, stage, id
FROM (UNPIVOT tide_stages ON COLUMNS(* EXCLUDE (id, year, month, day))
      INTO NAME station VALUE stage)
"""

MELT_STAGES_KEEP_NULLS_SQL = """
SELECT station, make_timestamp(year, month, day, 0, 0, 0) AS date, stage, id
FROM tide_stages UNPIVOT INCLUDE NULLS
     (stage FOR station IN (COLUMNS(* EXCLUDE (id, year, month, day))))
"""

KEEP_STATIONS_SQL = f"""
SELECT station, date, stage FROM ({MELT_STAGES_KEEP_NULLS_SQL}) m
WHERE station IN (SELECT station FROM ({CELLS_SQL}))
"""

STATION_POINTS_SQL = f"""
WITH s AS (SELECT station, min(stage) AS mn, max(stage) AS mx, avg(stage) AS av
           FROM ({MELT_STAGES_KEEP_NULLS_SQL}) GROUP BY station),
c AS (SELECT station, avg(centx) AS cx, avg(centy) AS cy FROM ({CELLS_SQL}) GROUP BY station)
SELECT s.station AS "STATION", round_even(mn, 3) AS "min", round_even(mx, 3) AS "max",
       round_even(av, 3) AS "mean", round_even(cx, 3) AS centx, round_even(cy, 3) AS centy
FROM s JOIN c ON c.station = s.station
"""

DAILY_RAIN_SQL = """
WITH pixels AS (SELECT DISTINCT featureid AS pixel_id FROM rain_series),
days AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day),
sums AS (SELECT featureid, CAST(CAST(tsdatetime AS DATE) AS TIMESTAMP) AS day, sum(tsvalue) AS v
         FROM rain_series WHERE tstypeid = 3 GROUP BY 1, 2)
SELECT p.pixel_id,
       780000 + ((p.pixel_id % 1000) + 0.5) * 3280.84 AS x,
       900000 + ((p.pixel_id - 10000000) // 1000 + 0.5) * 3280.84 AS y,
       d.day, coalesce(s.v, 0) AS value
FROM pixels p CROSS JOIN days d LEFT JOIN sums s ON s.featureid = p.pixel_id AND s.day = d.day
"""

DAILY_LEVELS_SQL = """
SELECT dbkey, CAST(CAST(reading_time AS DATE) AS TIMESTAMP) AS day, avg(value) AS level, count(*) AS n
FROM (SELECT DISTINCT * FROM level_readings WHERE value IS NOT NULL AND value <> -99999)
GROUP BY 1, 2
"""

HOT_WELL_DAILY_SQL = """
SELECT dbkey, CAST(CAST(reading_time AS DATE) AS TIMESTAMP) AS day, count(*) AS n,
       min(value) AS min_level, max(value) AS max_level, avg(value) AS mean_level,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM (SELECT DISTINCT * FROM level_readings WHERE value IS NOT NULL AND value <> -99999)
GROUP BY 1, 2
"""

MIN_OBSERVATIONS_SQL = """
SELECT dbkey, count(*) AS n_readings FROM level_readings
WHERE reading_time > TIMESTAMP '1980-01-01' GROUP BY dbkey HAVING count(*) >= 20
"""

FACILITY_PUMPAGE_SQL = """
WITH r AS (
  SELECT TRY_CAST(trim(entity_key) AS BIGINT) AS facinv_id,
         CAST(last_day(applies_to_date) AS TIMESTAMP) AS month_end, subm_value
  FROM use_reports
  WHERE walr_type = 'SIMPLE' AND tre_id IN (3, 4) AND tmu_code LIKE '%MG/MONTH%'
    AND subm_value IS NOT NULL AND entity_key IS NOT NULL
    AND applies_to_date BETWEEN TIMESTAMP '1980-01-01' AND TIMESTAMP '2024-12-31'),
ok AS (SELECT facinv_id FROM r WHERE facinv_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20)
SELECT facinv_id, month_end, CAST(sum(subm_value) AS DOUBLE) AS pumpage, count(*) AS n_reports
FROM r WHERE facinv_id IN (SELECT facinv_id FROM ok) GROUP BY 1, 2
"""

MONTHLY_SERIES_SQL = f"""
WITH daily AS ({DAILY_LEVELS_SQL}),
pixels AS (SELECT DISTINCT featureid FROM rain_series),
months AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m),
rain AS (SELECT featureid, CAST(date_trunc('month', tsdatetime) AS TIMESTAMP) AS m, sum(tsvalue) AS v
         FROM rain_series WHERE tstypeid = 3
           AND tsdatetime >= TIMESTAMP '2000-01-01' AND tsdatetime < TIMESTAMP '2025-01-01'
         GROUP BY 1, 2)
SELECT 'gw' AS kind, dbkey AS series_key, CAST(last_day(day) AS TIMESTAMP) AS month_end, avg(level) AS value
FROM daily GROUP BY 1, 2, 3
UNION ALL
SELECT 'rain', CAST(p.featureid AS VARCHAR), CAST(last_day(m.m) AS TIMESTAMP), coalesce(r.v, 0)
FROM pixels p CROSS JOIN months m LEFT JOIN rain r ON r.featureid = p.featureid AND r.m = m.m
UNION ALL
SELECT 'tide', station, CAST(last_day(date) AS TIMESTAMP), avg(stage)
FROM ({MELT_STAGES_SQL}) WHERE stage IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'pump', trim(entity_key), CAST(last_day(applies_to_date) AS TIMESTAMP), CAST(sum(subm_value) AS DOUBLE)
FROM use_reports WHERE tmu_code LIKE '%MG/MONTH%' AND entity_key IS NOT NULL AND subm_value IS NOT NULL
GROUP BY 1, 2, 3
"""

WELL_LEVEL_TREND_SQL = f"""
WITH daily AS ({DAILY_LEVELS_SQL}),
monthly AS (SELECT dbkey, CAST(last_day(day) AS TIMESTAMP) AS month_end, avg(level) AS gw
            FROM daily GROUP BY 1, 2),
timed AS (SELECT *, (year(month_end) * 12 + month(month_end) - 1) / 12.0 AS t FROM monthly)
SELECT dbkey, count(*) AS n_months, min(month_end) AS first_month, max(month_end) AS last_month,
       regr_slope(gw, t) AS slope_ft_per_year, regr_r2(gw, t) AS r2
FROM timed GROUP BY dbkey HAVING count(*) >= 24
"""

WELL_LEVEL_SEASONALITY_SQL = f"""
WITH daily AS ({DAILY_LEVELS_SQL}),
monthly AS (SELECT dbkey, CAST(last_day(day) AS TIMESTAMP) AS month_end, avg(level) AS gw
            FROM daily GROUP BY 1, 2),
seasons AS (SELECT dbkey, year(month_end) AS year,
                   avg(gw) FILTER (WHERE month(month_end) BETWEEN 5 AND 10) AS wet_mean,
                   avg(gw) FILTER (WHERE month(month_end) NOT BETWEEN 5 AND 10) AS dry_mean,
                   count(*) FILTER (WHERE month(month_end) BETWEEN 5 AND 10) AS n_wet,
                   count(*) FILTER (WHERE month(month_end) NOT BETWEEN 5 AND 10) AS n_dry
            FROM monthly GROUP BY 1, 2)
SELECT *, wet_mean - dry_mean AS swing FROM seasons WHERE n_wet > 0 AND n_dry > 0
"""
