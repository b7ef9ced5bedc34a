import datetime
import itertools
import math

import numpy as np
import pytest

from wellspring.operators import models as M


def _r2(X, y):
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    r = y - X @ coef
    return 1 - (r @ r) / ((y - y.mean()) @ (y - y.mean()))


def _aligned_rows():
    rng = np.random.default_rng(3)
    rows = []
    base = datetime.datetime(2001, 1, 31)
    # Group A: 30 months of a noisy linear model; group B: wet constant (rank deficient);
    # group C: only five months (too few to fit).
    for key, n, wet_const in (("A", 30, False), ("B", 12, True), ("C", 5, False)):
        for i in range(n):
            month = (i % 12) + 1
            rain, tide, pump = rng.uniform(0, 10), rng.uniform(0, 2), rng.uniform(0, 50)
            wet = True if wet_const else 5 <= month <= 10
            gw = 2 + 0.3 * rain - 1.1 * tide + 0.02 * pump + 0.8 * wet + rng.normal(0, 0.1)
            rows.append((key, 1, "S", 7, base + datetime.timedelta(days=31 * i), float(gw),
                         float(rain), float(tide), float(pump), bool(wet)))
    return rows


@pytest.fixture(scope="module")
def aligned(spark):
    return spark.createDataFrame(
        _aligned_rows(),
        "dbkey string, pixel_id bigint, station string, facinv_id bigint, month_end timestamp_ntz, "
        "gw double, rain double, tide double, pumpage double, wet boolean")


def test_fits_match_numpy_and_brute_force_lmg(aligned):
    fits = {r.dbkey: r for r in M.fit_groups(aligned).collect()}
    assert set(fits) == {"A", "B"}
    data = {}
    for row in _aligned_rows():
        data.setdefault(row[0], []).append(row)
    for key in ("A", "B"):
        rows = data[key]
        y = np.array([r[5] for r in rows])
        cols = {p: np.array([float(r[6 + i]) for r in rows]) for i, p in enumerate(M.PREDICTORS)}
        X = np.column_stack([np.ones(len(rows))] + [cols[p] for p in M.PREDICTORS])
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        fit = fits[key]
        assert fit.n == len(rows)
        full = _r2(X, y)
        assert math.isclose(fit.r2, full, rel_tol=1e-9)
        resid = y - X @ coef
        assert math.isclose(fit.rmse, math.sqrt(resid @ resid / len(rows)), rel_tol=1e-9)
        if key == "A":
            for name, value in zip(M.COEF_NAMES, coef):
                assert math.isclose(getattr(fit, name), value, rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert all(getattr(fit, name) is None for name in M.COEF_NAMES)
        # Relative importance by averaging over all 24 orderings.
        gains = {p: 0.0 for p in M.PREDICTORS}
        orders = list(itertools.permutations(M.PREDICTORS))
        for order in orders:
            prev, used = 0.0, []
            for p in order:
                used.append(p)
                Xs = np.column_stack([np.ones(len(rows))] + [cols[q] for q in used])
                now = _r2(Xs, y)
                gains[p] += now - prev
                prev = now
        shares = {p: g / len(orders) for p, g in gains.items()}
        for p, s in shares.items():
            want = 0.0 if abs(s) < 1e-12 else s
            assert math.isclose(getattr(fit, M.SHARE_NAMES[p]), want, rel_tol=1e-6, abs_tol=1e-10)
        assert math.isclose(sum(getattr(fit, M.SHARE_NAMES[p]) for p in M.PREDICTORS), full,
                            rel_tol=1e-9, abs_tol=1e-10)


def test_lmg_rows_are_long(aligned):
    rows = M.lmg_rows(M.fit_groups(aligned)).collect()
    assert sorted((r.dbkey, r.predictor) for r in rows) == sorted(
        (k, p) for k in ("A", "B") for p in M.PREDICTORS)


def test_predictions_use_fitted_coefficients(aligned):
    fits = M.fit_groups(aligned)
    preds = M.predict_rows(aligned, fits).collect()
    coef = fits.filter("dbkey = 'A'").first()
    assert {r.dbkey for r in preds} == {"A"}
    by_month = {r[4]: r for r in _aligned_rows() if r[0] == "A"}
    assert len(preds) == len(by_month)
    for p in preds:
        src = by_month[p.month_end]
        want = coef.b0 + coef.b_rain * src[6] + coef.b_tide * src[7] + coef.b_pump * src[8] + coef.b_wet * float(src[9])
        assert math.isclose(p.predicted, want, rel_tol=1e-12)
        assert math.isclose(p.residual, src[5] - want, rel_tol=1e-9, abs_tol=1e-12)


def test_level_anomalies_match_brute_force(aligned):
    fits = M.fit_groups(aligned)
    got = {r.dbkey + str(r.month_end): r for r in M.level_anomaly_rows(aligned, fits, k=1.5).collect()}
    want = {}
    for key, pdf in aligned.toPandas().groupby("dbkey"):
        if len(pdf) < M.MIN_MONTHS:
            continue
        X = np.column_stack([np.ones(len(pdf))] + [pdf[p].astype(float) for p in M.PREDICTORS])
        if np.linalg.matrix_rank(X) < X.shape[1]:
            continue  # no coefficients, so no predictions
        y = pdf["gw"].to_numpy()
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ coef
        rmse = math.sqrt(resid @ resid / len(y))
        for m, r in zip(pdf["month_end"], resid):
            if abs(r) > 1.5 * rmse:
                want[key + str(m)] = (r, r / rmse)
    assert want, "the made-up series should hold some outlying months"
    assert set(got) == set(want)
    for k, (r, score) in want.items():
        assert math.isclose(got[k].residual, r, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[k].score, score, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "sf01_dir", "odd_dir"])
def test_rain_level_lag_matches_reference_sql(spark, request, which):
    from tests.oracle import assert_same_rows, duck
    data_dir = request.getfixturevalue(which)
    assert_same_rows(M.rain_level_lag(spark, data_dir), duck(data_dir), M.RAIN_LEVEL_LAG_SQL, rel=1e-6)


@pytest.mark.parametrize("which", ["small_dir", "sf01_dir", "odd_dir"])
def test_align_monthly_matches_reference_sql(spark, request, which):
    from tests.oracle import assert_same_rows, duck
    data_dir = request.getfixturevalue(which)
    assert_same_rows(M.align_monthly(spark, data_dir), duck(data_dir), M.ALIGN_MONTHLY_SQL, rel=1e-9)


def test_alignment_shuffles_raw_readings_by_well_day_only(spark, sf01_dir, capsys):
    import re
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        M.align_monthly(spark, sf01_dir).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = capsys.readouterr().out.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "reading_time" in line]
    assert len(scans) == 1
    above = [line for line in lines[:scans[0]] if "Exchange" in line][-1]
    assert re.search(r"hashpartitioning\(dbkey#\d+, day#\d+, ", above)


def test_alignment_drops_other_wells_and_facilities_before_shuffles(spark, sf01_dir, capsys):
    M.align_monthly(spark, sf01_dir).explain()
    lines = capsys.readouterr().out.splitlines()
    for column in ("reading_time", "entity_key"):
        scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and column in line)
        shuffle = max(i for i, line in enumerate(lines[:scan]) if "Exchange hashpartitioning" in line)
        assert any("LeftSemi" in line for line in lines[shuffle:scan])


def test_regression_job_keeps_qualifying_groups_with_shares(spark, odd_dir, tmp_path):
    from wellspring.operators import series as S
    from wellspring.plans import regression as RG
    from wellspring.sources.tables import Tables
    # One monthly-volume report per facility is enough here, so the job has groups to fit.
    got = RG.run_regression(spark, odd_dir, str(tmp_path / "job"), min_pumpage_reports=1)
    fits = M.fit_groups(M.align_monthly(spark, odd_dir))
    wells = S.min_observations(spark, odd_dir).select("dbkey")
    facilities = S.facility_pumpage_rows(Tables(spark, odd_dir).use_reports, 1).select("facinv_id")
    want = (fits.join(wells, "dbkey", "left_semi").join(facilities, "facinv_id", "left_semi")
            .select(*RG.RESULT_COLUMNS))
    got_rows = sorted(tuple(r) for r in got.collect())
    want_rows = sorted(tuple(r) for r in want.collect())
    assert got_rows and len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert g[:4] == w[:4]
        assert all(a is None and b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                   for a, b in zip(g[4:], w[4:]))
    predictions = spark.read.parquet(str(tmp_path / "job" / "predictions"))
    assert {tuple(r) for r in predictions.select(*M.GROUP_KEYS).distinct().collect()} == {
        tuple(r[:4]) for r in got_rows if r[4] is not None}
