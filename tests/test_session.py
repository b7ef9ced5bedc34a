from wellspring.session import OUTPUT_DIR_KEY, output_path


def test_jobs_on_a_cluster_write_to_the_warehouse_unless_told_otherwise(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    chosen = spark.conf.get(OUTPUT_DIR_KEY)
    assert output_path(spark, "staging", "allocation") == f"{chosen}/staging/allocation"
    spark.conf.set(OUTPUT_DIR_KEY, "")
    try:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        assert output_path(spark, "staging", "allocation") == f"{warehouse}/staging/allocation"
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, chosen)
