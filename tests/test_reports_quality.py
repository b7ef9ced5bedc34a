import pytest

from tests.oracle import assert_same_rows, duck
from wellspring.operators import quality as Q
from wellspring.operators import reports as R

CASES = [
    (R.simple_vs_total, R.SIMPLE_VS_TOTAL_SQL),
    (R.top_allocations, R.TOP_ALLOCATIONS_SQL),
    (R.avg_use_by_site, R.AVG_USE_BY_SITE_SQL),
    (R.use_vs_allocation, R.USE_VS_ALLOCATION_SQL),
    (R.permit_counties_report, R.PERMIT_COUNTIES_REPORT_SQL),
    (R.facility_counts, R.FACILITY_COUNTS_SQL),
    (R.county_use, R.COUNTY_USE_SQL),
    (R.efficiency_by_landuse, R.EFFICIENCY_BY_LANDUSE_SQL),
    (R.total_vs_distinct, R.TOTAL_VS_DISTINCT_SQL),
    (R.late_report_audit, R.LATE_REPORT_AUDIT_SQL),
    (R.permit_in_force, R.PERMIT_IN_FORCE_SQL),
    (R.approx_reporting_facilities, R.APPROX_REPORTING_FACILITIES_SQL),
    (R.permit_usage_trend, R.PERMIT_USAGE_TREND_SQL),
    (R.chloride_exceedance, R.CHLORIDE_EXCEEDANCE_SQL),
    (R.allocation_headroom_by_county, R.ALLOCATION_HEADROOM_BY_COUNTY_SQL),
    (R.permit_lapses, R.PERMIT_LAPSES_SQL),
    (R.unpermitted_use, R.UNPERMITTED_USE_SQL),
    (R.conductance_trend, R.CONDUCTANCE_TREND_SQL),
    (Q.duplicate_groups, Q.DUPLICATE_GROUPS_SQL),
    (Q.dedupe_reports, Q.DEDUPE_REPORTS_SQL),
    (Q.check_keys, Q.CHECK_KEYS_SQL),
    (Q.describe_preview, Q.DESCRIBE_PREVIEW_SQL),
    (Q.report_validation, Q.REPORT_VALIDATION_SQL),
    (Q.standardize_nulls_query, Q.STANDARDIZE_NULLS_SQL),
    (Q.coerce_types, Q.COERCE_TYPES_SQL),
    (Q.conform_columns, Q.CONFORM_COLUMNS_SQL),
    (Q.reporting_gaps, Q.REPORTING_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_permit_in_force_outside_application_years(spark):
    import datetime as dt
    d = dt.datetime
    apps = spark.createDataFrame(
        [("A1", "P", d(2000, 3, 1), d(2004, 6, 30)),   # closed span
         ("A2", "P", d(2004, 7, 1), None),              # open ended
         ("A3", "P", None, None),                       # never in force
         ("B1", "Q", d(2001, 1, 1), d(2000, 1, 1))],    # expires before it starts
        "app_no string, permit_no string, final_action_date timestamp_ntz, expiration_date timestamp_ntz")
    reports = spark.createDataFrame(
        [(1, "A1", d(1990, 1, 31)),   # before every application
         (2, "A1", d(2004, 6, 30)),   # last day of A1
         (3, "A2", d(2004, 7, 1)),    # first day of A2
         (4, "A3", d(2030, 12, 31)),  # long after the last application date
         (5, "B1", d(2000, 6, 30)),
         (6, "ZZ", d(2002, 1, 31))],  # application unknown
        "record_id bigint, app_no string, applies_to_date timestamp_ntz")
    got = sorted(tuple(r)[:2] for r in R.permit_in_force_rows(reports, apps).collect())
    assert got == [(2, "A1"), (3, "A2"), (4, "A2")]


def test_report_validation_writes_both_outcomes(spark, small_dir, tmp_path):
    from wellspring.sources.tables import Tables
    t = Tables(spark, small_dir)
    out = str(tmp_path / "validated")
    passed, quarantined = Q.run_report_validation(spark, t.use_reports, t.permit_apps, t.facilities, out)
    assert_same_rows(quarantined, duck(small_dir), Q.REPORT_VALIDATION_SQL)
    assert passed.columns == t.use_reports.columns
    assert_same_rows(passed, duck(small_dir),
                     f"SELECT * FROM use_reports WHERE record_id NOT IN "
                     f"(SELECT record_id FROM ({Q.REPORT_VALIDATION_SQL}))")
    assert sorted(p.name for p in tmp_path.joinpath("validated").iterdir() if p.is_dir()) == [
        "outcome=passed", "outcome=quarantined"]


def test_permit_load_fails_on_key_violations(spark, odd_dir, tmp_path):
    from wellspring.sources.tables import Tables
    t = Tables(spark, odd_dir)
    tables = {name: getattr(t, name) for name in Q.PERMIT_KEY_TABLES}
    with pytest.raises(Q.KeyViolationError):
        Q.load_permit_tables(spark, tables, str(tmp_path / "staging"))
    assert not (tmp_path / "staging").exists()


def test_permit_load_writes_tables_with_valid_keys(spark, tmp_path):
    import datetime as dt
    # Made-up permit rows whose keys all hold.
    tables = {
        "permit_apps": spark.createDataFrame([("A1", "P1", dt.datetime(2001, 1, 1))],
                                             "app_no string, permit_no string, submitted_date timestamp_ntz"),
        "permit_counties": spark.createDataFrame([("A1", 6, 1)], "app_no string, county_code int, priority int"),
        "permit_land_uses": spark.createDataFrame([("A1", "PWS", 1)], "app_no string, lu_code string, use_priority int"),
        "facility_links": spark.createDataFrame([("A1", 7, 1)], "app_no string, facinv_id bigint, seq_no int"),
        "facilities": spark.createDataFrame([(7, "WELL")], "facinv_id bigint, facinv_type string"),
    }
    loaded = Q.load_permit_tables(spark, tables, str(tmp_path / "staging"))
    assert {name: df.count() for name, df in loaded.items()} == {name: 1 for name in Q.PERMIT_KEY_TABLES}


REPORTS = ("record_id long, app_no string, entity_key string, applies_to_date timestamp_ntz, subm_value decimal(25,10), "
           "tmu_code string, req_name string, walr_type string, received_at timestamp_ntz")


def test_gaps_follow_the_facility_across_applications(spark):
    import datetime as dt
    d = dt.datetime
    monthly, daily = "Water Use Report - Monthly Pumpage", "Water Use Report - Daily Withdrawal"
    rows = [("A1", "7", d(2020, 1, 31), monthly), ("A2", " 7", d(2020, 2, 29), monthly), ("A1", "7", d(2020, 3, 15), daily),
            ("A1", "7", d(2020, 5, 31), monthly), ("A2", "8", d(2020, 1, 31), monthly), ("A1", "8", d(2020, 2, 3), monthly)]
    reports = spark.createDataFrame(
        [(i, app, key, date, None, "MG/MONTH", name, "SIMPLE", date) for i, (app, key, date, name) in enumerate(rows)], REPORTS)
    assert [tuple(r) for r in Q.reporting_gap_rows(reports).collect()] == [("7", d(2020, 3, 31), d(2020, 4, 30), 2)]


def test_usage_counts_the_latest_submission_and_complete_applications(spark):
    import datetime as dt
    from decimal import Decimal as D
    d = dt.datetime
    apps = spark.createDataFrame(
        [("A1", "P", "COMPLETE", d(2019, 1, 1), None, D(10)), ("A2", "P", "DENIED", d(2020, 1, 1), None, D(99))],
        "app_no string, permit_no string, app_status string, final_action_date timestamp_ntz, "
        "expiration_date timestamp_ntz, annual_alloc decimal(38,4)")
    values = [(1, d(2020, 1, 31), D(4), d(2020, 2, 1)), (2, d(2020, 1, 31), D(5), d(2020, 3, 1)),  # corrected
              (3, d(2020, 2, 29), D(3), d(2020, 3, 1)), (4, d(2020, 2, 29), D(3), d(2020, 4, 1))]  # repeated
    reports = spark.createDataFrame(
        [(i, "A1", None, date, value, "MG/MONTH", "Water Use Report", "TOTAL", got) for i, date, value, got in values], REPORTS)
    (row,) = R.permit_usage_trend_rows(reports, apps).collect()
    assert (row.used_mg, row.in_force_app_no, row.ratio, row.approaching) == (8.0, "A1", 0.8, False)


def test_surplus_copies(spark):
    groups = spark.createDataFrame([("A", 3), ("B", 2)], "app_no string, copies long")
    assert Q.surplus_copies(groups) == 3


def test_applications_spread_over_their_years_are_not_broadcast(spark, capsys):
    apps = spark.sql("""
        SELECT app_no, permit_no, make_timestamp_ntz(year, 1, 1, 0, 0, 0) AS final_action_date,
               CAST(NULL AS timestamp_ntz) AS expiration_date
        FROM VALUES ('a0', 'p0', 1990), ('a1', 'p1', 1991) AS t(app_no, permit_no, year)""")
    reports = spark.sql("""
        SELECT id AS record_id, concat('a', id % 2) AS app_no,
               make_timestamp_ntz(1989 + CAST(id AS int), 6, 1, 0, 0, 0) AS applies_to_date
        FROM range(4)""")
    rows = R.permit_in_force_rows(reports, apps)
    rows.explain()
    assert "SortMergeJoin [permit_no" in capsys.readouterr().out
    assert sorted(r.record_id for r in rows.collect()) == [2, 3]
