import bisect

import pytest

from tests.oracle import assert_same_rows, duck
from wellspring.operators import series as S

CASES = [
    (S.parse_cells, S.PARSE_CELLS_SQL),
    (S.melt_stages, S.MELT_STAGES_KEEP_NULLS_SQL),
    (S.keep_stations, S.KEEP_STATIONS_SQL),
    (S.station_points, S.STATION_POINTS_SQL),
    (S.daily_rain, S.DAILY_RAIN_SQL),
    (S.daily_levels, S.DAILY_LEVELS_SQL),
    (S.hot_well_daily, S.HOT_WELL_DAILY_SQL),
    (S.min_observations, S.MIN_OBSERVATIONS_SQL),
    (S.facility_pumpage, S.FACILITY_PUMPAGE_SQL),
    (S.monthly_series, S.MONTHLY_SERIES_SQL),
    (S.well_level_trend, S.WELL_LEVEL_TREND_SQL),
    (S.well_level_seasonality, S.WELL_LEVEL_SEASONALITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_level_quantiles_rank_within_one_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.dbkey: r for r in S.approx_level_quantiles(spark, data_dir).collect()}
    rows = duck(data_dir).execute(
        "SELECT dbkey, list(value ORDER BY value) FROM level_readings "
        "WHERE value IS NOT NULL AND value <> -99999 GROUP BY dbkey").fetchall()
    assert set(got) == {k for k, _ in rows}
    for dbkey, values in rows:
        n = len(values)
        r = got[dbkey]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = bisect.bisect_left(values, v)
            hi = bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_hot_well_daily_shuffles_once_by_well_day(spark, small_dir, capsys):
    import re
    S.hot_well_daily(spark, small_dir).explain()
    plan = capsys.readouterr().out
    exchanges = re.findall(r"Exchange hashpartitioning\(([^\n]*)", plan)
    # One shuffle, keyed by well *and* day: the recorder well's readings spread over its days.
    assert len(exchanges) == 1
    assert re.match(r"dbkey#\d+, day#\d+, \d+\)", exchanges[0])


def test_well_days_stay_spread_over_all_shuffle_partitions(spark):
    levels = spark.sql("""
        SELECT concat('W', id % 3) AS dbkey, timestamp_ntz'2020-01-01' + make_dt_interval(id) AS reading_time,
               CAST(id AS double) AS value, 'A' AS code, timestamp_ntz'2020-06-01' AS loaded_at FROM range(90)""")
    daily = S.daily_level_rows(levels)
    assert daily.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert daily.count() == 90


def test_levels_of_wanted_wells_leave_other_readings_unshuffled(spark, capsys):
    levels = spark.sql("""
        SELECT * FROM VALUES ('W1', timestamp_ntz'2020-01-05 10:00:00', 2D), ('W1', timestamp_ntz'2020-01-05 10:00:00', 2D),
          ('W1', timestamp_ntz'2020-01-05 11:00:00', 4D), ('W1', timestamp_ntz'2020-01-20 10:00:00', 9D), ('W1', NULL, 7D),
          ('W2', timestamp_ntz'2020-01-05 10:00:00', 5D), ('W3', timestamp_ntz'2020-01-05 10:00:00', NULL),
          (NULL, timestamp_ntz'2020-01-05 10:00:00', 6D) AS t(dbkey, reading_time, value)
        """).selectExpr("*", "'A' AS code", "timestamp_ntz'2020-06-01' AS loaded_at")
    wells = spark.sql("SELECT * FROM VALUES ('W1'), ('W1'), ('W3'), ('W4') AS t(dbkey)")
    wanted = S.monthly_levels(levels, wells)
    found = sorted(((r.dbkey, str(r.month_end), r.gw) for r in wanted.collect()))
    assert found == [("W1", "2020-01-31 00:00:00", 6.0), ("W1", "None", 7.0)]
    wanted.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan.split("REPARTITION_BY_NUM")[1]  # below the shuffle of the readings
    assert S.monthly_levels(levels, wells.limit(0)).count() == 0
    assert S.monthly_levels(levels).count() == 4
