import shutil
import glob
import os
import tempfile

import pytest

from tests.oracle import assert_same_rows, duck
from wellspring.operators import changes as C
from wellspring.operators import extracts as X
from wellspring.plans import exports as E
from wellspring.plans import refresh as RF
from wellspring.sources import staging as ST
from wellspring.operators.series import KEEP_STATIONS_SQL


def test_diff_tables_matches_reference_sql(spark, small_dir):
    assert_same_rows(C.diff_tables(spark, small_dir), duck(small_dir), C.DIFF_TABLES_SQL)


def test_diff_rejects_ambiguous_keys_and_compares_the_rest(spark):
    schema = "k string, v int"
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 4), ("same", 5)], schema)
    new = spark.createDataFrame([("a", 1), ("b", 3), (None, 6), (None, 7), ("c", 1), ("c", 2), ("same", 5)], schema)
    changes = C.diff_rows(old, new, ["k"])
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(
        [("reject", "a", None, None), ("reject", None, None, None), ("reject", "c", None, None), ("update", "b", 1, 3)], key=str)
    applied = C.apply_rows(old.distinct(), changes, ["k"])
    assert sorted(map(tuple, applied.collect()), key=str) == [("a", 1), ("a", 2), ("b", 3), ("same", 5), (None, 4)]


def test_repeated_merge_keeps_the_first_snapshot(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    final, kept = str(tmp_path / "final"), str(tmp_path / "kept")
    C.merge_into_final(spark, rows(1, 2), final)
    for _ in range(2):  # the second merge repeats the first, as after a stop before its marker
        C.merge_into_final(spark, rows(2, 3), final, kept, keep_snapshot=True)
    assert spark.read.parquet(final).columns == ["v"]
    assert sorted(r.v for r in spark.read.parquet(kept).collect()) == [1, 2]


def test_replaced_file_starts_a_new_refresh(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        shutil.copy(os.path.join(small_dir, name), tmp_path / name)
    first = RF.input_fingerprint(spark, str(tmp_path))
    assert RF.input_fingerprint(spark, str(tmp_path)) == first
    os.chmod(tmp_path / "permit_apps.parquet", 0o644)
    shutil.copyfile(os.path.join(small_dir, "facilities.parquet"), tmp_path / "permit_apps.parquet")
    assert RF.input_fingerprint(spark, str(tmp_path)) != first


def test_diff_null_keys_match_and_apply_round_trip(spark):
    schema = "k string, j int, v int"
    old = spark.createDataFrame([(None, 1, 5), ("a", None, 1), ("b", 2, 3), ("c", 3, None), ("c", 3, None)], schema)
    new = spark.createDataFrame([(None, 1, 5), ("a", None, 2), ("c", 3, None), ("d", 4, 4)], schema)
    changes = C.diff_rows(old, new, ["k", "j"])
    got = sorted((r.change, r.k, r.j, r.old_v, r.new_v) for r in changes.collect())
    assert got == [("delete", "b", 2, 3, None), ("insert", "d", 4, None, 4),
                   ("update", "a", None, 1, 2)]
    applied = C.apply_rows(old.distinct(), changes, ["k", "j"])
    assert sorted(map(tuple, applied.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    assert C.change_counts(changes) == {"insert": 1, "update": 1, "delete": 1}


def test_apply_changes_equals_new_table(spark, small_dir):
    assert_same_rows(C.apply_changes(spark, small_dir), duck(small_dir), C.APPLY_CHANGES_SQL)


def test_merge_staging_to_final(spark, small_dir):
    sql = C.MERGE_STAGING_TO_FINAL_SQL_TEMPLATE.format(water_use=X.WATER_USE_EXTRACT_SQL)
    assert_same_rows(C.merge_staging_to_final(spark, small_dir), duck(small_dir), sql)


def test_staging_load_needs_consent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "app_no string, n int")
    first = ST.load_staging(spark, rows, path)
    assert first.columns == ["record_id", "app_no", "n"]
    ids = [r.record_id for r in first.collect()]
    assert len(set(ids)) == 2 and None not in ids
    other = spark.createDataFrame([("z", 9)], "app_no string, n int")
    with pytest.raises(ST.StagingRefused):
        ST.load_staging(spark, other, path)
    assert sorted(r.app_no for r in spark.read.parquet(path).collect()) == ["a", "b"]
    replaced = ST.load_staging(spark, other, path, replace=True)
    assert [r.app_no for r in replaced.collect()] == ["z"]


def test_snapshot_is_independent_of_source(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    src_path = os.path.join(root, "src")
    spark.createDataFrame([("a", 1), ("a", 1)], "k string, v int").write.parquet(src_path)
    snap = ST.snapshot(spark, spark.read.parquet(src_path), os.path.join(root, "snap"))
    spark.createDataFrame([("b", 2)], "k string, v int").write.mode("overwrite").parquet(src_path)
    assert sorted(map(tuple, snap.collect())) == [("a", 1), ("a", 1)]


def test_refresh_restarts_without_double_loading(spark, small_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    with pytest.raises(RF.RefreshStopped):
        RF.run_refresh(spark, small_dir, out, "run1", stop_after="permit_info")
    counts = {r.table: r.rows for r in RF.run_refresh(spark, small_dir, out, "run1").collect()}
    again = {r.table: r.rows for r in RF.run_refresh(spark, small_dir, out, "run1").collect()}
    fresh = {r.table: r.rows for r in RF.run_refresh(spark, small_dir, out, "run2").collect()}
    assert counts == again == fresh
    con = duck(small_dir)
    sql = {"water_use": X.WATER_USE_EXTRACT_SQL, "monitoring": X.MONITORING_EXTRACT_SQL,
           "permit_info": X.PERMIT_INFO_EXTRACT_SQL, "app_counties": X.APP_COUNTIES_EXTRACT_SQL,
           "app_landuse": X.APP_LANDUSE_EXTRACT_SQL, "app_type": X.APP_TYPE_EXTRACT_SQL,
           "allocation": X.ALLOCATION_EXTRACT_SQL, "irrigated_acres": X.IRRIGATED_ACRES_EXTRACT_SQL}
    for table, q in sql.items():
        assert counts[table] == con.execute(f"SELECT count(*) FROM ({q})").fetchone()[0], table
    assert counts["facilities"] == X.facilities_extract(spark, small_dir).count()


def test_county_csv_export(spark, small_dir):
    out = tempfile.mkdtemp(prefix="county-")
    t = X.Tables(spark, small_dir)
    rows = E.county_water_use(t.permit_apps, t.permit_counties, t.permit_land_uses,
                              t.facility_links, t.use_reports)
    sql = E.COUNTY_CSV_EXPORT_SQL_TEMPLATE.format(water_use=X.WATER_USE_EXTRACT_SQL)
    assert_same_rows(rows, duck(small_dir), sql)
    status = E.export_county_csv(spark, rows, out)
    assert set(status.values()) == {"ok"}
    lines = []
    for f in glob.glob(os.path.join(out, "county_*", "*.csv")):
        with open(f) as fh:
            text = fh.read().splitlines()
        assert text[0].startswith('"app_no"')
        lines.extend(text[1:])
    assert len(lines) == rows.count()
    assert all(line.startswith('"') for line in lines)


def test_stage_csv_export(spark, small_dir):
    sql = E.STAGE_CSV_EXPORT_SQL_TEMPLATE.format(keep_stations=KEEP_STATIONS_SQL)
    assert_same_rows(E.stage_csv_export(spark, small_dir), duck(small_dir), sql)


def test_county_csv_round_trip(spark, small_dir, tmp_path):
    t = X.Tables(spark, small_dir)
    rows = E.county_water_use(t.permit_apps, t.permit_counties, t.permit_land_uses,
                              t.facility_links, t.use_reports)
    out = str(tmp_path / "counties")
    E.export_county_csv(spark, rows, out)
    schema = rows.drop("county_code").schema
    checked = 0
    for code in E.SERVICE_COUNTIES:
        want = sorted(tuple(r) for r in rows.filter(rows.county_code == code).drop("county_code").collect())
        back = spark.read.option("header", True).schema(schema).csv(os.path.join(out, f"county_{code}"))
        got = sorted(tuple(r) for r in back.collect())
        assert got == want
        checked += len(want)
    assert checked == rows.count() > 0


def test_any_extract_splits_by_primary_county(spark, small_dir):
    t = X.Tables(spark, small_dir)
    rows = X.monitoring_rows(t.permit_apps, t.permit_counties, t.permit_land_uses,
                             t.facility_links, t.use_reports)
    split = E.by_primary_county(rows, t.permit_counties)
    sql = f"""
        SELECT DISTINCT c.county_code, m.* FROM ({X.MONITORING_EXTRACT_SQL}) m
        JOIN permit_counties c ON c.app_no = m.app_no AND c.priority = 1
         AND c.county_code IN (6,8,11,13,22,26,28,36,43,44,47,48,49,50,53,56)"""
    assert_same_rows(split, duck(small_dir), sql)
