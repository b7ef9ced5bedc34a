"""Versioned tables, the changes applied to them, and the refresh over them."""

import os

import pytest

from wellspring.operators import changes as C
from wellspring.plans import refresh as RF
from wellspring.sources.versions import VersionedTable

COLUMNS = "k string, j int, v int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_merge_rewrites_only_what_differs(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"], buckets=8)
    assert table.current() is None
    first = [(str(n), n, None) for n in range(60)] + [(None, 1, 1), ("0", 0, None)]
    one, counts = C.merge_into_table(table, spark.createDataFrame(first, COLUMNS), "a")
    assert counts["insert"] == one.n_rows == 61 and rows(table.read()) == sorted(set(first), key=str)
    second = [r for r in first if r[0] != "7"] + [("new", None, 5)]
    two, counts = C.merge_into_table(table, spark.createDataFrame(second, COLUMNS), "b")
    assert counts == {"insert": 1, "update": 0, "delete": 1} and two.n_rows == 61
    assert 1 <= sum(part != one.parts.get(bucket) for bucket, part in two.parts.items()) <= 2
    same, counts = C.merge_into_table(table, spark.createDataFrame(second, COLUMNS), "c")
    assert same.parts == two.parts and same.run == "c" and not any(counts.values())
    assert rows(table.read(table.current(1))) == sorted(set(first), key=str)


def test_a_value_that_moves_to_another_column_is_a_change(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"])
    C.merge_into_table(table, spark.createDataFrame([("a", 5, None)], COLUMNS))
    C.merge_into_table(table, spark.createDataFrame([("a", None, 5)], COLUMNS))
    assert rows(table.read()) == [("a", None, 5)]


def test_changes_are_applied_by_key_and_counted_by_the_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k", "j"], buckets=5)
    old = spark.createDataFrame([("a", 1, 1), ("a", None, 2), (None, 1, 3), ("b", 1, 4), ("b", 1, 5), ("c", 1, 6)], COLUMNS)
    new = spark.createDataFrame([("a", 1, 1), ("a", None, 9), ("b", 1, 7), ("c", 1, None), ("d", None, 8)], COLUMNS)
    C.merge_into_table(table, old)
    changes = C.diff_rows(old, new, table.keys)
    version, counts = C.apply_to_table(table, changes)
    assert counts == {"insert": 1, "update": 2, "delete": 1} and version.n_rows == 6
    assert rows(table.read()) == rows(C.apply_rows(old, changes, table.keys))
    again, counts = C.apply_to_table(table, changes.limit(0))
    assert again.parts == version.parts and not any(counts.values())


def test_an_unfinished_write_leaves_the_version_before(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    C.merge_into_table(table, spark.createDataFrame([("a", 1, 1)], COLUMNS))
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "digests", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.commit(table.current(), spark.createDataFrame([("b", 2, 2, "insert")], COLUMNS + ", table_change string"), range(16), "x")
    os.makedirs(tmp_path / "versions" / "version=2" / "_temporary")
    assert rows(table.read()) == [("a", 1, 1)]
    C.merge_into_table(table, spark.createDataFrame([], COLUMNS))
    assert rows(table.read()) == [] and table.current().n_rows == 0


def test_refreshed_inputs_in_turn_leave_the_last_one_in_the_tables(spark, small_dir, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(RF, "REFRESH_TABLES", RF.REFRESH_TABLES[3:5])
    out = str(tmp_path)
    counts = []
    for data_dir in (small_dir, odd_dir, small_dir):
        found = RF.run_refresh(spark, data_dir, out, RF.input_fingerprint(spark, data_dir)).collect()
        assert {r.table: r.rows for r in found} == {
            name: RF.final_table(spark, out, name).read().count() for name, *_ in RF.REFRESH_TABLES}
        counts.append(sorted(found))
    assert counts[0] == counts[2] != counts[1]
