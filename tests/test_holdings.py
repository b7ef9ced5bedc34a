import datetime

from tests.oracle import assert_same_rows, duck
from wellspring.operators import holdings as H


def test_data_index_matches_reference_sql(spark, sf01_dir):
    index = H.data_index(spark, sf01_dir)
    assert_same_rows(index.drop("series_id"), duck(sf01_dir), H.DATA_INDEX_SQL)
    assert index.select("series_id").distinct().count() == index.count()


def test_months_below_minimum_matches_reference_sql(spark, sf01_dir):
    assert_same_rows(H.months_below_minimum(spark, sf01_dir), duck(sf01_dir), H.MONTHS_BELOW_MINIMUM_SQL)


def test_thresholds_count_on_their_first_and_last_day(spark):
    d = datetime.datetime
    levels = spark.createDataFrame([("W", d(2020, 1, 5), 1.0, "A", d(2020, 2, 1)), ("W", d(2020, 2, 5), 3.0, "A", d(2020, 3, 1))],
                                   "dbkey string, reading_time timestamp_ntz, value double, code string, loaded_at timestamp_ntz")
    limits = spark.createDataFrame(
        [(1, "W", 2.0, d(2020, 1, 31), d(2020, 1, 31)), (2, "W", 2.0, d(2020, 2, 1), None), (3, "W", 1.0, d(2019, 1, 1), None),
         (4, "W", None, d(2019, 1, 1), None), (5, "W", 4.0, d(2019, 1, 1), d(2020, 2, 28))],
        "threshold_id long, dbkey string, min_level double, effective_from timestamp_ntz, effective_to timestamp_ntz")
    found = sorted((r.threshold_id, r.month_end, r.shortfall) for r in H.months_below_minimum_rows(limits, levels).collect())
    assert found == [(1, d(2020, 1, 31), 1.0), (5, d(2020, 1, 31), 3.0)]
