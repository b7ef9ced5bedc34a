import pytest

from tests.oracle import assert_same_rows, duck
from wellspring.plans import csv_loads as L
from wellspring.sources.files import write_csv
from wellspring.sources.staging import StagingRefused


@pytest.mark.parametrize("which", ["sf01_dir", "odd_dir"])
def test_loaded_groups_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(L.csv_staging_load(spark, data_dir), duck(data_dir), L.CSV_STAGING_LOAD_SQL)


def test_text_survives_the_export(spark, tmp_path):
    # Made-up comments with everything that CSV readers stumble over.
    texts = ['"', 'a "b", c', "two\nlines", "two\r\nlines", " outer spaces ", "tab\t", "ends with \\", '\\"', "#7", "Ñandú",
             "NULL", "nan ", "007", "1e5", "", "nan", None, ",", "\n", "'", '""']
    rows = [(i, "190101-0000001", text) for i, text in enumerate(texts)]
    export = spark.createDataFrame(rows, "facgrp_id long, app_no string, comments string").repartition(3)
    write_csv(export, str(tmp_path / "export"), quote_all=True)
    loaded = L.load_export(spark, str(tmp_path / "export"), "facility_group", str(tmp_path / "table"))
    assert loaded.columns == L.staging_schema("facility_group").names
    found = {r.facgrp_id: r.comments for r in loaded.collect()}
    assert found == {i: None if text in ("", "nan") else text for i, text in enumerate(texts)}


def test_replacing_needs_consent(spark, tmp_path):
    for name, value in (("first", 1), ("second", 2)):
        write_csv(spark.createDataFrame([(value, 5, "x")], "facinv_id long, facgrp_id long, other string"),
                  str(tmp_path / name), quote_all=True)
    table = str(tmp_path / "table")
    L.load_export(spark, str(tmp_path / "first"), "facility_group_members", table)
    with pytest.raises(StagingRefused):
        L.load_export(spark, str(tmp_path / "second"), "facility_group_members", table)
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [(1, 5, None)]
    loaded = L.load_export(spark, str(tmp_path / "second"), "facility_group_members", table, replace=True)
    assert [tuple(r) for r in loaded.collect()] == [(2, 5, None)]


def test_tables_ask_for_consent_one_by_one(spark, tmp_path):
    paths = {table: str(tmp_path / table) for table in ("app_type", "app_landuse")}
    for number, replace in enumerate([(), ("app_type",)]):
        export = str(tmp_path / f"export{number}")
        write_csv(spark.createDataFrame([(f"A{number}", "F", "AGR")], "app_no string, fee_category string, landuse_code string"),
                  export, quote_all=True)
        loaded = L.load_shared_export(spark, export, paths, replace)
    assert [tuple(r) for r in loaded["app_type"].collect()] == [("A1", "F", None)]
    assert [tuple(r) for r in loaded["app_landuse"].collect()] == [("A0", "AGR", None)]
    with pytest.raises(ValueError):
        L.load_shared_export(spark, export, paths, ["allocation"])


def test_raw_column_names_and_bad_numbers(spark, tmp_path):
    rows = spark.createDataFrame([("A", "12.5", "2"), ("B", "n/a", "x")], "APP_NO string, subm_value string, tre_id string")
    write_csv(rows, str(tmp_path / "raw"), quote_all=True)
    found = L.read_export(spark, str(tmp_path / "raw"), "water_use").orderBy("app_no").collect()
    assert [(r.app_no, r.data_value and float(r.data_value), r.subm_type) for r in found] == [("A", 12.5, 2), ("B", None, None)]
    # Columns outside a given mapping are dropped even where their names match.
    only = L.read_export(spark, str(tmp_path / "raw"), "water_use", {"subm_value": "data_value"})
    assert {r.app_no for r in only.collect()} == {None}


def test_every_staging_table_has_a_mapping():
    assert len(L.STAGING_TABLES) == 11
    for table in L.STAGING_TABLES:
        assert set(L.column_mapping(table).values()) == set(L.staging_schema(table).names)
