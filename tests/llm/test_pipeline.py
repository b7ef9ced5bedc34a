"""The whole pipeline on the small documents, stage by stage."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_do_their_work(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns
        seen[name] = {r.doc_id for r in after.select("doc_id").collect()}
        assert seen[name] and seen[name] <= {r.doc_id for r in docs.select("doc_id").collect()}
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*docs.columns, "token_ids"]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(small_dir, "labels.parquet")).collect()}
    kept = [labels[r.doc_id] for r in result.select("doc_id").distinct().collect() if r.doc_id in labels]
    assert sum(kept) > 0.95 * len(kept)
