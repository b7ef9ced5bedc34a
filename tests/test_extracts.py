import pytest

from tests.oracle import assert_same_rows, duck
from wellspring.operators import extracts as X
from wellspring.session import output_path

CASES = [
    (X.water_use_extract, X.WATER_USE_EXTRACT_SQL),
    (X.monitoring_extract, X.MONITORING_EXTRACT_SQL),
    (X.permit_info_extract, X.PERMIT_INFO_EXTRACT_SQL),
    (X.app_counties_extract, X.APP_COUNTIES_EXTRACT_SQL),
    (X.app_landuse_extract, X.APP_LANDUSE_EXTRACT_SQL),
    (X.app_type_extract, X.APP_TYPE_EXTRACT_SQL),
    (X.allocation_extract, X.ALLOCATION_EXTRACT_SQL),
    (X.irrigated_acres_extract, X.IRRIGATED_ACRES_EXTRACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_extract_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_water_use_extract_types(spark, small_dir):
    df = X.water_use_extract(spark, small_dir)
    assert dict(df.dtypes) == {
        "app_no": "string", "applies_to_date": "timestamp_ntz", "data_value": "decimal(25,10)",
        "data_value_units": "string", "subm_type": "int", "req_name": "string",
        "report_type": "string", "site_id": "string"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_facilities_extract_picks_latest_application(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.facinv_id: r for r in X.facilities_extract(spark, data_dir).collect()}
    con = duck(data_dir)
    rows = con.execute(f"""
        WITH scope AS ({X.IN_SCOPE_APPS_SQL}),
        pairs AS (
          SELECT DISTINCT l.app_no, l.facinv_id, s.final_action_date FROM facility_links l
          JOIN scope s ON s.app_no = l.app_no
          WHERE EXISTS (SELECT 1 FROM use_reports r WHERE r.app_no = l.app_no
                        AND r.req_name LIKE 'Water Use Report%'
                        AND trim(r.entity_key) = CAST(l.facinv_id AS VARCHAR)))
        SELECT p.facinv_id, p.app_no, p.final_action_date FROM pairs p
        JOIN facilities f ON f.facinv_id = p.facinv_id""").fetchall()
    best = {}
    for fac, app, fad in rows:
        rank = (fad is not None, fad)
        if fac not in best or rank > best[fac][0]:
            best[fac] = (rank, {app})
        elif rank == best[fac][0]:
            best[fac][1].add(app)
    assert set(got) == set(best)
    for fac, (rank, apps) in best.items():
        assert got[fac].app_no in apps
        src = con.execute("SELECT min(source_id) FROM facility_links WHERE app_no = ? AND facinv_id = ?",
                          [got[fac].app_no, fac]).fetchone()[0]
        assert got[fac].source_id == src


def test_facility_groups_and_members_are_those_of_in_scope_applications(spark, sf01_dir):
    groups = {r.facgrp_id: r.app_no for r in X.facility_group_extract(spark, sf01_dir).collect()}
    con = duck(sf01_dir)
    scope = {r[0] for r in con.execute(f"SELECT app_no FROM ({X.IN_SCOPE_APPS_SQL})").fetchall()}
    held = con.execute("SELECT facgrp_id, app_no FROM facility_groups").fetchall()
    assert groups and groups == {g: a for g, a in held if a in scope}
    members = spark.read.parquet(output_path(spark, "staging", "facility_group_members"))
    assert {r.facgrp_id for r in members.collect()} <= set(groups)
