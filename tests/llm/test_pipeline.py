"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    base = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns and 0 < out.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, base)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_one_of_many_exact_copies_stays(spark):
    text = "The first line of an invented text\nand a second line with other words"
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.dedup_lines, corpus_pipeline.dedup_near_copies):
        docs = stage(spark, docs, "")
    assert [(r.doc_id, r.text) for r in docs.collect()] == [(0, text)]
