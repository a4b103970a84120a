"""The corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns
        assert before * 0.7 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, odd)
    assert packed.where("start = 0").count() == before
