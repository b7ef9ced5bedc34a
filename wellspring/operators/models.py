"""Per-well regression of monthly groundwater level on rain, tide, pumpage and wet season.

Alignment is relational (joins on month end). A fit needs only the means and the
centred cross products of a group's series. Spark sums these up where the months lie
and merges them, so each group crosses the shuffle as a few numbers, however long
its series. The small solve per group runs in NumPy, many groups at a time, and yields
coefficients, fit statistics and the relative-importance shares together.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.common import rows_with_keys
from wellspring.operators.series import (
    DAILY_LEVELS_SQL, MELT_STAGES_SQL, monthly_levels, monthly_pumpage, monthly_rain_rows, monthly_tides,
)
from wellspring.operators.spatial import (
    NEAREST_RAIN_PIXEL_SQL, STATION_GROUPS_SQL, nearest_pixel_rows, station_group_rows, well_catalog_rows,
)
from wellspring.session import cut_lineage, ship_package
from wellspring.sources.tables import Tables

log = logging.getLogger(__name__)

GROUP_KEYS = ["dbkey", "pixel_id", "station", "facinv_id"]
PREDICTORS = ["rain", "tide", "pumpage", "wet"]
SERIES = [*PREDICTORS, "gw"]
SHARE_NAMES = {"rain": "share_rain", "tide": "share_tide", "pumpage": "share_pump", "wet": "share_wet"}
COEF_NAMES = ["b0", "b_rain", "b_tide", "b_pump", "b_wet"]
MIN_MONTHS = 8

# Eigenvalues of a correlation matrix up to this are rounding: the predictors depend on each other.
LEAST_EIGENVALUE = 1e-12

WET_MONTHS = (5, 10)

FIT_SCHEMA = ("dbkey string, pixel_id bigint, station string, facinv_id bigint, "
              "b0 double, b_rain double, b_tide double, b_pump double, b_wet double, "
              "r2 double, rmse double, n bigint, "
              "share_rain double, share_tide double, share_pump double, share_wet double")


def align_monthly_rows(groups: DataFrame, levels: DataFrame, rain: DataFrame, stages: DataFrame,
                       reports: DataFrame) -> DataFrame:
    """Monthly gw, rain, tide and pumpage of each (well, pixel, station, facility) group.

    Each source is reduced to months before it meets the groups, so no raw
    row is shuffled by a key that may hold a large share of them; readings and reports of
    other wells and facilities are dropped before that. The groups
    are used several times and stored once. Months missing any series are
    dropped; ``wet`` marks May to October.
    """
    g = cut_lineage(groups.select(*GROUP_KEYS).distinct()).withColumn("fac_text", F.col("facinv_id").cast("string"))
    gw = monthly_levels(levels, g.select("dbkey"))
    rain_m = monthly_rain_rows(rain, pixels=g.select("pixel_id").distinct()).withColumnRenamed("value", "rain")
    tide = monthly_tides(stages)
    pump_keyed = (monthly_pumpage(rows_with_keys(reports, [F.trim("entity_key")], g.select("fac_text")))
                  .select(F.col("facility_key").alias("fac_text"), "month_end", "pumpage"))
    # Pumpage gives the groups their months, so that the levels are joined by the key they were summed up by.
    base = (g.join(pump_keyed, "fac_text")
            .join(gw, ["dbkey", "month_end"])
            .join(rain_m, ["pixel_id", "month_end"])
            .join(tide, ["station", "month_end"]))
    m = F.month("month_end")
    return (base.dropna(subset=["gw", "rain", "tide", "pumpage"])
            .select(*GROUP_KEYS, "month_end", "gw", "rain", "tide", "pumpage",
                    ((m >= WET_MONTHS[0]) & (m <= WET_MONTHS[1])).alias("wet")))


def group_moments(data: DataFrame) -> DataFrame:
    """Number of months, means and covariances of all series of each group."""
    pairs = itertools.combinations_with_replacement(SERIES, 2)
    return data.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(s) for s in SERIES]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"))


def explained(correlations: np.ndarray, with_level: np.ndarray, chosen: tuple[int, ...]) -> np.ndarray:
    """R² of each group's level on some of the predictors, dependent ones counting once."""
    some = list(chosen)
    inverse = np.linalg.pinv(correlations[:, some][:, :, some], rcond=LEAST_EIGENVALUE, hermitian=True)
    return np.einsum("gi,gij,gj->g", with_level[:, some], inverse, with_level[:, some])


def fit_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least squares with intercept, fit statistics and relative importance from the moments of each group."""
    p = len(PREDICTORS)
    upper = np.triu_indices(p + 1)
    for groups in batches:
        if groups.empty:
            continue
        means, found = np.stack(groups["means"]), np.stack(groups["covariances"])
        covariances = np.zeros((len(groups), p + 1, p + 1))
        covariances[:, upper[0], upper[1]] = covariances[:, upper[1], upper[0]] = found
        spread = np.sqrt(np.maximum(np.einsum("gii->gi", covariances), 0))
        # A series without variance has no correlation with anything.
        scale = np.where(spread > 0, spread, 1)
        correlations = covariances / (scale[:, :, None] * scale[:, None, :])
        within, with_level = correlations[:, :p, :p], correlations[:, :p, p]
        varies = spread[:, p] > 0

        r2 = {chosen: explained(within, with_level, chosen) for k in range(1, p + 1)
              for chosen in itertools.combinations(range(p), k)} | {(): np.zeros(len(groups))}
        whole = r2[tuple(range(p))]
        full_rank = np.linalg.eigvalsh(within)[:, 0] > LEAST_EIGENVALUE
        scaled = np.einsum("gij,gj->gi", np.linalg.pinv(within, rcond=LEAST_EIGENVALUE, hermitian=True), with_level)
        slopes = np.where(full_rank[:, None], scaled * scale[:, p:] / scale[:, :p], np.nan)
        out = groups[GROUP_KEYS].copy()
        out[COEF_NAMES] = np.column_stack([means[:, p] - (slopes * means[:, :p]).sum(1), slopes])
        out["r2"] = np.where(varies, whole, np.nan)
        out["rmse"] = spread[:, p] * np.sqrt(np.maximum(1 - whole, 0))
        out["n"] = groups["n"]
        for j, name in enumerate(PREDICTORS):
            share = np.zeros(len(groups))
            for chosen in (c for c in r2 if j not in c):
                weight = math.factorial(len(chosen)) * math.factorial(p - len(chosen) - 1) / math.factorial(p)
                share += weight * (r2[tuple(sorted((*chosen, j)))] - r2[chosen])
            out[SHARE_NAMES[name]] = np.where(varies, np.where(np.abs(share) < 1e-12, 0, share), np.nan)
        yield out[FIT_COLUMNS]


FIT_COLUMNS = [c.split()[0] for c in FIT_SCHEMA.split(", ")]


def fit_groups(aligned: DataFrame) -> DataFrame:
    """One row per group with at least eight aligned months: coefficients, r2, rmse, n, shares.

    Groups whose predictors depend on each other have no coefficients.
    """
    data = aligned.select(*GROUP_KEYS, "gw", "rain", "tide", "pumpage",
                          F.col("wet").cast("double").alias("wet"))
    ship_package(data.sparkSession)
    return group_moments(data).filter(F.col("n") >= MIN_MONTHS).mapInPandas(fit_moments, FIT_SCHEMA)


def ols_rows(fits: DataFrame) -> DataFrame:
    return fits.select(*GROUP_KEYS, *COEF_NAMES, "r2", "rmse", "n")


def lmg_rows(fits: DataFrame) -> DataFrame:
    """Shares as one row per group and predictor."""
    stack = ", ".join(f"'{p}', {s}" for p, s in SHARE_NAMES.items())
    return fits.selectExpr(*GROUP_KEYS, f"stack({len(SHARE_NAMES)}, {stack}) AS (predictor, share)")


def _fitted_level():
    return (F.col("b0") + F.col("b_rain") * F.col("rain") + F.col("b_tide") * F.col("tide")
            + F.col("b_pump") * F.col("pumpage") + F.col("b_wet") * F.col("wet").cast("double"))


def predict_rows(aligned: DataFrame, fits: DataFrame) -> DataFrame:
    """Fitted level and residual for each aligned month of groups with coefficients."""
    coefs = fits.filter(F.col("b0").isNotNull()).select(*GROUP_KEYS, *COEF_NAMES)
    return (aligned.join(coefs, GROUP_KEYS)
            .select(*GROUP_KEYS, "month_end", "gw", _fitted_level().alias("predicted"))
            .withColumn("residual", F.col("gw") - F.col("predicted")))


def level_anomaly_rows(aligned: DataFrame, fits: DataFrame, k: float = 2.0) -> DataFrame:
    """Aligned months whose residual exceeds ``k`` times the group's RMSE, with the scaled score.

    Only groups with coefficients count (as for predictions); a zero RMSE (a
    perfect fit) flags nothing. Each month meets its fit row in one join.
    """
    coefs = (fits.filter(F.col("b0").isNotNull() & (F.col("rmse") > 0))
             .select(*GROUP_KEYS, *COEF_NAMES, "rmse"))
    return (aligned.join(coefs, GROUP_KEYS)
            .select(*GROUP_KEYS, "month_end", "gw", _fitted_level().alias("predicted"), "rmse")
            .withColumn("residual", F.col("gw") - F.col("predicted"))
            .filter(F.abs(F.col("residual")) > F.lit(k) * F.col("rmse"))
            .select(*GROUP_KEYS, "month_end", "gw", "predicted", "residual", "rmse",
                    (F.col("residual") / F.col("rmse")).alias("score")))


MAX_RAIN_LAG = 6
MIN_LAG_MONTHS = 12


def rain_level_lag_rows(wells: DataFrame, levels: DataFrame, rain: DataFrame,
                        max_lag: int = MAX_RAIN_LAG, min_months: int = MIN_LAG_MONTHS) -> DataFrame:
    """Month lag at which a well's level follows the rain of its nearest pixel most closely.

    For each catalog well and its nearest rain pixel (ties give one row per
    pixel), the monthly mean level of month m is paired with the monthly rain
    of month m - lag for lags 0..``max_lag``; the lag with the greatest
    Pearson correlation over at least ``min_months`` pairs wins (ties to the
    shorter lag). Rain months are shifted by a small fixed fan-out (one row per
    lag), then met by the level months in one join; correlations are
    aggregates combined map-side and the best lag is a hash aggregate.
    """
    pairs = cut_lineage(nearest_pixel_rows(well_catalog_rows(wells), rain).select("dbkey", "pixel_id"))
    gw = monthly_levels(levels)
    shifted = (monthly_rain_rows(rain, pixels=pairs.select("pixel_id").distinct())
               .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
               .select("pixel_id", "lag", F.col("value").alias("rain"),
                       F.last_day(F.add_months(F.to_date("month_end"), F.col("lag")))
                       .cast("timestamp_ntz").alias("month_end")))
    per_lag = (pairs.join(gw, "dbkey").join(shifted, ["pixel_id", "month_end"])
               .groupBy("dbkey", "pixel_id", "lag")
               .agg(F.count(F.lit(1)).alias("n_months"), F.corr("gw", "rain").alias("correlation"))
               .filter((F.col("n_months") >= min_months) & F.col("correlation").isNotNull()
                       & ~F.isnan("correlation")))
    best = (per_lag.groupBy("dbkey", "pixel_id")
            .agg(F.max(F.struct("correlation", (-F.col("lag")).alias("shorter"), "n_months")).alias("b")))
    return best.select("dbkey", "pixel_id", (-F.col("b.shorter")).cast("int").alias("best_lag"),
                       F.col("b.correlation").alias("correlation"), F.col("b.n_months").alias("n_months"))


def _aligned(t: Tables) -> DataFrame:
    groups = station_group_rows(t.monitor_wells, t.rain_series, t.tide_stages, t.boundary_cells,
                                t.facilities)
    return align_monthly_rows(groups, t.level_readings, t.rain_series, t.tide_stages, t.use_reports)


# --- queries over a data folder -------------------------------------------------

def rain_level_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month lag at which each catalog well's level follows the rain of its nearest pixel most closely."""
    t = Tables(spark, data_dir)
    return rain_level_lag_rows(t.monitor_wells, t.level_readings, t.rain_series)


def align_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly level, rain, tide and pumpage of every station group, months with all four series."""
    return _aligned(Tables(spark, data_dir))


def ols_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of monthly level on rain, tide, pumpage and wet season per station group."""
    return ols_rows(fit_groups(_aligned(Tables(spark, data_dir))))


def lmg_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative importance of each predictor per station group (mean R2 gain over all orders)."""
    return lmg_rows(fit_groups(_aligned(Tables(spark, data_dir))))


def predict_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted monthly levels and residuals per station group, written to the predictions table."""
    from wellspring.session import output_path
    aligned = _aligned(Tables(spark, data_dir))
    predictions = predict_rows(aligned, fit_groups(aligned))
    path = output_path(spark, "regression", "predictions_all_groups")
    predictions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def well_level_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly levels more than two RMSE away from their well's fitted level."""
    # The aligned months feed both the fits and the predictions: materialise them once.
    aligned = cut_lineage(_aligned(Tables(spark, data_dir)))
    return level_anomaly_rows(aligned, fit_groups(aligned))


RAIN_LEVEL_LAG_SQL = f"""
WITH pairs AS (SELECT dbkey, pixel_id FROM ({NEAREST_RAIN_PIXEL_SQL})),
daily AS ({DAILY_LEVELS_SQL}),
gw AS (SELECT dbkey, CAST(last_day(day) AS TIMESTAMP) AS month_end, avg(level) AS gw
       FROM daily WHERE dbkey IN (SELECT dbkey FROM pairs) GROUP BY 1, 2),
pixels AS (SELECT DISTINCT pixel_id FROM pairs),
months AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m),
sums AS (SELECT featureid, CAST(date_trunc('month', tsdatetime) AS TIMESTAMP) AS m, sum(tsvalue) AS v
         FROM rain_series WHERE tstypeid = 3
           AND tsdatetime >= TIMESTAMP '2000-01-01' AND tsdatetime < TIMESTAMP '2025-01-01'
         GROUP BY 1, 2),
rain AS (SELECT p.pixel_id, m.m, coalesce(s.v, 0) AS rain
         FROM pixels p CROSS JOIN months m LEFT JOIN sums s ON s.featureid = p.pixel_id AND s.m = m.m),
shifted AS (SELECT r.pixel_id, l.lag, r.rain,
                   CAST(last_day(r.m + l.lag * INTERVAL 1 MONTH) AS TIMESTAMP) AS month_end
            FROM rain r CROSS JOIN (SELECT unnest(range(0, 7)) AS lag) l),
per_lag AS (SELECT p.dbkey, p.pixel_id, s.lag, count(*) AS n_months, corr(g.gw, s.rain) AS correlation
            FROM pairs p JOIN gw g ON g.dbkey = p.dbkey
            JOIN shifted s ON s.pixel_id = p.pixel_id AND s.month_end = g.month_end
            GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dbkey, pixel_id ORDER BY correlation DESC, lag) AS rn
           FROM per_lag WHERE n_months >= 12 AND correlation IS NOT NULL AND NOT isnan(correlation))
SELECT dbkey, pixel_id, CAST(lag AS INTEGER) AS best_lag, correlation, n_months FROM ranked WHERE rn = 1
"""

ALIGN_MONTHLY_SQL = f"""
WITH g AS (SELECT DISTINCT dbkey, pixel_id, station, facinv_id FROM ({STATION_GROUPS_SQL})),
daily AS ({DAILY_LEVELS_SQL}),
gw AS (SELECT dbkey, CAST(last_day(day) AS TIMESTAMP) AS month_end, avg(level) AS gw
       FROM daily GROUP BY 1, 2),
months AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m),
sums AS (SELECT featureid, CAST(date_trunc('month', tsdatetime) AS TIMESTAMP) AS m, sum(tsvalue) AS v
         FROM rain_series WHERE tstypeid = 3
           AND tsdatetime >= TIMESTAMP '2000-01-01' AND tsdatetime < TIMESTAMP '2025-01-01'
         GROUP BY 1, 2),
rain AS (SELECT p.pixel_id, CAST(last_day(m.m) AS TIMESTAMP) AS month_end, coalesce(s.v, 0) AS rain
         FROM (SELECT DISTINCT pixel_id FROM g) p CROSS JOIN months m
         LEFT JOIN sums s ON s.featureid = p.pixel_id AND s.m = m.m),
tide AS (SELECT station, CAST(last_day(date) AS TIMESTAMP) AS month_end, avg(stage) AS tide
         FROM ({MELT_STAGES_SQL}) WHERE stage IS NOT NULL GROUP BY 1, 2),
pump AS (SELECT trim(entity_key) AS fac, CAST(last_day(applies_to_date) AS TIMESTAMP) AS month_end,
                CAST(sum(subm_value) AS DOUBLE) AS pumpage
         FROM use_reports WHERE tmu_code LIKE '%MG/MONTH%' AND entity_key IS NOT NULL
           AND subm_value IS NOT NULL GROUP BY 1, 2)
SELECT g.dbkey, g.pixel_id, g.station, g.facinv_id, gw.month_end, gw.gw, rain.rain, tide.tide,
       pump.pumpage, month(gw.month_end) BETWEEN 5 AND 10 AS wet
FROM g JOIN gw ON gw.dbkey = g.dbkey
JOIN rain ON rain.pixel_id = g.pixel_id AND rain.month_end = gw.month_end
JOIN tide ON tide.station = g.station AND tide.month_end = gw.month_end
JOIN pump ON pump.fac = CAST(g.facinv_id AS VARCHAR) AND pump.month_end = gw.month_end
WHERE gw.gw IS NOT NULL AND rain.rain IS NOT NULL AND tide.tide IS NOT NULL AND pump.pumpage IS NOT NULL
"""
