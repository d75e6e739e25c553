from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_odd_rows(spark, data_root, odd, empty):
    base = f"{data_root}/sf0.001"
    *inner, (_, last) = corpus_pipeline.STAGES
    for docs in (odd, empty):
        for _, stage in inner:
            assert stage(spark, docs, base).columns == docs.columns
            assert stage(spark, docs, base).count() <= 5 * docs.count()
        assert last(spark, docs, base).where("decodes").count() == docs.count()


def test_whole_run(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", "decodes"]
    assert found.where("n_tokens <> octet_length(token_ids) / 4").count() == 0 and found.where("decodes").count() == found.count() > 100


def test_ids_that_do_not_give_the_text_are_noticed(spark, data_root):
    # Made up for the test: a text with a byte that is not UTF-8.
    docs = spark.createDataFrame([(1, b"a \xff"), (2, b"a b")], "doc_id bigint, text binary").withColumn("text", F.col("text").cast("string"))
    found = corpus_pipeline.encode_tokens(spark, docs, data_root).collect()
    assert {row.doc_id: row.decodes for row in found} == {1: False, 2: True}
