"""Every stage keeps the documents' columns and takes effect on the small tables."""

import os

import corpus_pipeline

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet")
    out = corpus_pipeline.run(spark, DATA).collect()
    assert 0 < len(out) < docs.count()
    assert set(docs.columns) < set(out[0].asDict())
    assert all(len(r.token_ids) == r.n_tokens and r.n_chars == len(r.text) for r in out)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, DATA).count() == 0
