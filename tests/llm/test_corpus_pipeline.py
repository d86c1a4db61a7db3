"""The pipeline's stages keep clean documents and the table's columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_rows_with_nulls_and_repeats(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns, name
    final = corpus_pipeline.run(spark, odd)
    assert final.where("taken > 0").count() == final.count() > 500
