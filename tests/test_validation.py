import numpy as np
import pandas as pd
import pytest

from wellspring.operators import validation as V
from wellspring.sources.tables import Tables


def refitted(predictors, level):
    """Error when the model is really fitted again without each month; None if any of these designs is deficient."""
    design = np.column_stack([np.ones(len(level)), predictors])
    errors = []
    for i in range(len(level)):
        rest = np.arange(len(level)) != i
        if np.linalg.matrix_rank(design[rest]) < design.shape[1]:
            return None
        errors.append(level[i] - design[i] @ np.linalg.lstsq(design[rest], level[rest], rcond=None)[0])
    return np.sqrt(np.mean(np.square(errors)))


def made_up_months(seed, n):
    rng = np.random.default_rng(seed)
    wet = np.arange(n) % 2.0
    months = pd.DataFrame({"dbkey": f"W{seed}", "pixel_id": seed, "station": "S", "month_end": pd.date_range("2001-01-31", periods=n, freq="ME"),
                           "rain": rng.gamma(2, 3, n), "tide": rng.normal(1, .2, n), "pumpage": rng.gamma(1, 40, n), "wet": wet})
    return months.assign(gw=3 + .2 * months.rain - .01 * months.pumpage + wet + rng.normal(0, .3, n))


def test_errors_equal_those_of_refitted_models(spark):
    groups = {1: made_up_months(1, 8), 2: made_up_months(2, 60), 3: made_up_months(3, 7)}
    groups[4] = made_up_months(4, 12).assign(wet=0.0)
    groups[5] = made_up_months(5, 12).assign(pumpage=[0.0] * 11 + [5.0])
    groups[6] = made_up_months(6, 12).assign(pumpage=lambda m: 3 * m.rain)
    # A value in a wrong unit, a million times too large.
    groups[7] = made_up_months(7, 30)
    groups[7].loc[4, "pumpage"] *= 1e6
    months = spark.createDataFrame(pd.concat(groups.values()))
    found = {r.pixel_id: r for r in V.validate_groups(months).collect()}
    assert sorted(found) == [1, 2, 4, 5, 6, 7]
    for number, row in found.items():
        months = groups[number]
        level = months.gw.to_numpy()
        for error, columns in ((row.unseen_rmse, ["rain", "tide", "wet", "pumpage"]), (row.unseen_rmse_without, ["rain", "tide", "wet"])):
            wanted = refitted(months[columns].to_numpy(), level)
            assert error is None if wanted is None else error == pytest.approx(wanted, rel=1e-6)
    # One month alone has pumpage: the slope is known, the error without that month isn't.
    assert found[5].b_pump is not None and found[5].unseen_rmse is None and found[5].unseen_rmse_without is not None
    assert found[4].b_pump is None and found[6].b_pump is None and found[6].unseen_rmse_without is not None


def test_groups_of_the_tables(spark, sf01_dir):
    rows = V.regression_validation(spark, sf01_dir).collect()
    assert len({(r.dbkey, r.pixel_id, r.station) for r in rows}) == len(rows)
    assert all(r.n >= 8 for r in rows)


def test_only_readings_of_grouped_wells_are_shuffled(spark, sf01_dir, capsys):
    t = Tables(spark, sf01_dir)
    V.validation_months(t.monitor_wells, t.level_readings, t.rain_series, t.tide_stages, t.boundary_cells,
                        t.facilities, t.use_reports).explain()
    lines = capsys.readouterr().out.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "reading_time" in line)
    shuffle = max(i for i, line in enumerate(lines[:scan]) if "REPARTITION_BY_NUM" in line)
    assert any("LeftSemi" in line for line in lines[shuffle:scan])
