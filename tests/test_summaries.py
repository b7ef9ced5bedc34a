import pytest

from tests.oracle import assert_same_rows, duck
from wellspring.operators import submissions, summaries
from wellspring.plans import csv_loads


@pytest.mark.parametrize("which", ["sf01_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (summaries.annual_use_report, summaries.ANNUAL_USE_REPORT_SQL),
    (summaries.monthly_conditions, summaries.MONTHLY_CONDITIONS_SQL),
    (summaries.pumpage_near_wells, summaries.PUMPAGE_NEAR_WELLS_SQL),
    (submissions.report_history, submissions.REPORT_HISTORY_SQL),
    (submissions.suspect_values, submissions.SUSPECT_VALUES_SQL),
    (csv_loads.shared_export_load, csv_loads.SHARED_EXPORT_LOAD_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_pumpage_is_summed_where_facilities_meet_their_wells(spark, capsys):
    wells = spark.sql("SELECT * FROM VALUES ('W1', 0D, 0D), ('W2', 9000D, 0D), ('W3', 99000D, 0D) AS t(dbkey, xcoord, ycoord)")
    facilities = spark.sql("""
        SELECT * FROM VALUES (1L, 100D, 0D), (2L, 4700D, 0D), (3L, 50000D, 0D) AS t(facinv_id, pump_coordx, pump_coordy)""")
    reports = spark.sql("""
        SELECT entity_key, CAST(value AS decimal(20, 4)) AS subm_value, timestamp_ntz'2020-02-10' AS applies_to_date,
               'SIMPLE' AS walr_type, 3 AS tre_id, 'MG/MONTH' AS tmu_code
        FROM VALUES ('1', 5), (' 2', 7), ('2', 1), ('3', 9) AS t(entity_key, value)""")
    rows = summaries.pumpage_near_rows(wells, facilities, reports)
    rows.explain()
    after_join = capsys.readouterr().out.split("Join [_cx")[0]
    assert after_join.count("Exchange") == 1  # the sums of each well, not its pairs
    assert sorted((r.dbkey, r.n_facilities, r.pumpage) for r in rows.collect()) == [("W1", 2, 13.0), ("W2", 1, 8.0)]
