import datetime
import re
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from wellspring.functions.common import REPORT_KEYS
from wellspring.operators import submissions as S
from wellspring.sources.tables import Tables

DAY = datetime.datetime(2001, 5, 6)


def submission(record_id, value, received, entity="12"):
    """A made-up submission of one report; ``received`` is a number of days."""
    return (record_id, "010101-1", DAY, entity, "Water Use Report - Monthly", "MG/MONTH", "SIMPLE",
            None if value is None else Decimal(value), DAY + datetime.timedelta(days=received))


SCHEMA = ("record_id long, app_no string, applies_to_date timestamp_ntz, entity_key string, req_name string, "
          "tmu_code string, walr_type string, subm_value decimal(25,10), received_at timestamp_ntz")


def test_history_of_one_report(spark):
    reports = spark.createDataFrame([
        submission(1, 5, 0), submission(2, 5, 1, " 12 "), submission(3, 7, 2), submission(4, 5, 2), submission(5, None, 3),
        submission(6, None, 4), submission(7, 5, 5), submission(8, 9, 0, None)], SCHEMA)
    found = [(r.entity_key, r.version, r.record_id, r.subm_value, r.valid_to and (r.valid_to - DAY).days)
             for r in S.report_history_rows(reports).orderBy("entity_key", "version").collect()]
    # Record 3 is outdone by record 4, received at the same moment; 2, 4 and 6 repeat the value before them.
    assert found == [(None, 1, 8, 9, None), ("12", 1, 1, 5, 3), ("12", 2, 5, None, 5), ("12", 3, 7, 5, None)]


def test_history_holds_the_latest_reports_of_any_moment(spark, odd_dir):
    reports = Tables(spark, odd_dir).use_reports
    history = S.report_history_rows(reports).cache()
    for moment in ("2005-03-01", "2016-01-01"):
        on_file = history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        latest = S.latest_reports(reports.filter(F.col("received_at") <= moment))
        columns = [*REPORT_KEYS, "subm_value"]
        assert latest.count() == on_file.count() > 0
        assert on_file.select(columns).exceptAll(latest.select(columns)).isEmpty()


def test_medians_and_exact_limits(spark):
    series = {"a": ["1", "2", "3", "3000", "0.003"], "b": ["0.001", "0.003", "0.005", "0.007", "4", "0.000004"], "c": ["1", "5000"],
              "d": ["10", "10", "10", "10000", "9999.9999999999", "0.01"], "e": ["0", "-5", "-5000", "1", "1"]}
    rows = [(f"{name} {value}", name, Decimal(value)) for name, values in series.items() for value in values]
    reports = spark.createDataFrame(rows, "record_id string, app_no string, subm_value decimal(25,10)").withColumns({
        "entity_key": F.lit(None).cast("string"), "req_name": F.lit("Volume"),
        "tmu_code": F.when(F.col("subm_value") > 2, " mgd").otherwise("MGD")})
    found = {r.record_id: r.usual_value for r in S.suspect_value_rows(reports).collect()}
    # Medians: a 2, b 0.004, d 10; c has too few values, and e only two positive ones.
    assert found == {"a 3000": 2, "b 4": 0.004, "b 0.000004": 0.004, "d 10000": 10, "d 0.01": 10}


def test_statements_turn_the_old_table_into_the_new_one(spark, odd_dir, tmp_path):
    reports = Tables(spark, odd_dir).use_reports.select("record_id", *REPORT_KEYS, "subm_value", "received_at")
    old = S.latest_reports(reports.filter(F.col("received_at") < "2015-01-01"))
    new = S.latest_reports(reports.filter(F.col("received_at") >= "2005-01-01"))
    changes = S.write_back_rows(old, new, REPORT_KEYS, "final_reports").orderBy(F.xxhash64("record_id", "change")).collect()
    assert {r.change for r in changes} == {"insert", "update", "delete"}
    con = duckdb.connect()
    for name, rows in (("final_reports", old), ("wanted", new)):
        rows.write.parquet(str(tmp_path / name))
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    for row in changes:
        names = re.findall(r":(\w+)", row.statement)
        done = con.execute(re.sub(r":(\w+)", r"$\1", row.statement), {name: row[name] for name in names}).fetchone()
        assert done == (1,), row
    for a, b in (("final_reports", "wanted"), ("wanted", "final_reports")):
        assert con.execute(f"SELECT count(*) FROM (FROM {a} EXCEPT ALL FROM {b})").fetchone() == (0,)
