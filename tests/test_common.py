from wellspring.functions.common import rows_with_keys


def test_rows_with_keys_keep_every_match_and_few_others(spark):
    rows = spark.sql("SELECT IF(id % 10 = 0, NULL, id) AS a, id % 7 AS b FROM range(20000) UNION ALL SELECT 5, 5")
    keys = rows.filter("b = 5")
    kept = rows_with_keys(rows, ["a", "b"], keys)
    assert kept.filter("b = 5").exceptAll(keys).isEmpty() and keys.exceptAll(kept).isEmpty()
    assert kept.count() < keys.count() * 1.2
