"""How well the groundwater regression predicts months it has not seen, with and without pumpage.

Each month of a well is predicted by a fit to all its other months. That needs
no fit for each month: the error of a left-out month is its residual divided by one
minus its leverage. The rain months run over a fixed range of years, so a well has a few hundred months at
most and a group fits in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.models import LEAST_EIGENVALUE, MIN_MONTHS, WET_MONTHS
from wellspring.operators.series import monthly_levels, monthly_rain_rows, monthly_tides
from wellspring.operators.spatial import nearest_pixel_rows, nearest_tide_rows, well_catalog_rows
from wellspring.operators.summaries import pumpage_near_rows
from wellspring.session import cut_lineage, ship_package
from wellspring.sources.tables import Tables

WELL_GROUP = ["dbkey", "pixel_id", "station"]
VALIDATION_SCHEMA = ("dbkey string, pixel_id bigint, station string, n bigint, b_pump double, "
                     "unseen_rmse double, unseen_rmse_without double")

# Months that leave the fit less freedom than this are really left out: dividing by it would lose digits. Leverages
# sum to the number of coefficients, so a group has only a few such months.
LEAST_FREEDOM = 1e-4


def least_squares(predictors: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Slopes of a fit with intercept, its residuals and one minus the leverages; None if predictors depend on each other."""
    centred = predictors - predictors.mean(0)
    lengths = np.sqrt((centred ** 2).sum(0))
    if (lengths <= 1e-12 * np.abs(predictors).max(0)).any():
        return None
    u, s, vt = np.linalg.svd(centred / lengths, full_matrices=False)
    if len(s) < predictors.shape[1] or s[-1] ** 2 <= LEAST_EIGENVALUE:
        return None
    fitted = u.T @ (level - level.mean())
    return vt.T @ (fitted / s) / lengths, level - level.mean() - u @ fitted, 1 - 1 / len(level) - (u ** 2).sum(1)


def unseen_error(predictors: np.ndarray, level: np.ndarray) -> tuple[np.ndarray | None, float | None]:
    """Slopes of a least-squares fit with intercept, and the root mean squared error over left-out months.

    No slopes if the predictors depend on each other, and no error if they do with any month left out.
    """
    fit = least_squares(predictors, level)
    if fit is None:
        return None, None
    slopes, residuals, freedom = fit
    errors = residuals / np.maximum(freedom, LEAST_FREEDOM)
    for month in np.flatnonzero(freedom < LEAST_FREEDOM):
        others = np.arange(len(level)) != month
        refit = least_squares(predictors[others], level[others])
        if refit is None:
            return slopes, None
        errors[month] = level[month] - level[others].mean() - (predictors[month] - predictors[others].mean(0)) @ refit[0]
    return slopes, float(np.sqrt((errors ** 2).mean()))


def validate_group(months: pd.DataFrame) -> pd.DataFrame:
    """The validation of one well group from its months."""
    months = months.sort_values("month_end")
    predictors, level = months[["rain", "tide", "wet", "pumpage"]].to_numpy(float), months["gw"].to_numpy(float)
    slopes, error = unseen_error(predictors, level)
    _, without = unseen_error(predictors[:, :3], level)
    return pd.DataFrame([[*months[WELL_GROUP].iloc[0], len(months), None if slopes is None else slopes[3], error, without]],
                        columns=[*WELL_GROUP, "n", "b_pump", "unseen_rmse", "unseen_rmse_without"])


def validation_months(wells: DataFrame, levels: DataFrame, rain: DataFrame, stages: DataFrame, cells: DataFrame,
                      facilities: DataFrame, reports: DataFrame) -> DataFrame:
    """Months of each catalog well with its nearest rain pixel and tide station, and the pumpage around it."""
    catalog = well_catalog_rows(wells)
    groups = cut_lineage(nearest_pixel_rows(catalog, rain).select("dbkey", "pixel_id")
                         .join(nearest_tide_rows(catalog, stages, cells).select("dbkey", "station"), "dbkey").distinct())
    rained = (monthly_rain_rows(rain, pixels=groups.select("pixel_id").distinct())
              .select("pixel_id", "month_end", F.col("value").alias("rain")).filter(F.col("rain") >= 0))
    grouped = groups.select("dbkey").distinct()
    pumped = pumpage_near_rows(catalog.join(grouped, "dbkey", "left_semi"), facilities, reports)
    month = F.month("month_end")
    return (monthly_levels(levels, grouped).join(pumped, ["dbkey", "month_end"])
            .join(groups, "dbkey").join(rained, ["pixel_id", "month_end"]).join(monthly_tides(stages), ["station", "month_end"])
            .dropna(subset=["gw", "tide"])
            .select(*WELL_GROUP, "month_end", "gw", "rain", "tide", "pumpage",
                    month.between(*WET_MONTHS).cast("double").alias("wet")))


def validate_groups(months: DataFrame) -> DataFrame:
    """One row for each group of at least eight months; errors are in the unit of the level."""
    ship_package(months.sparkSession)
    return (months.groupBy(*WELL_GROUP).applyInPandas(validate_group, VALIDATION_SCHEMA)
            .filter(F.col("n") >= MIN_MONTHS))


def regression_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the groundwater regression on unseen months, with and without the pumpage around each well."""
    t = Tables(spark, data_dir)
    return validate_groups(validation_months(t.monitor_wells, t.level_readings, t.rain_series, t.tide_stages,
                                             t.boundary_cells, t.facilities, t.use_reports))
