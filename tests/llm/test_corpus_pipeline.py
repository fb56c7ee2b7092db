from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    result = corpus_pipeline.run(spark, corpus)
    assert result.columns == [*docs.columns, "piece_ids"]
    assert 0.3 * docs.count() < result.count() < docs.count()
    assert all(r["piece_ids"] for r in result.filter("length(text) > 0").select("piece_ids").collect())


def test_clean_documents_pass_the_filters(spark, data_root):
    """Documents labelled good are rarely lost to anything but copies."""
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id")
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder).join(good, "doc_id").count()
    assert kept > 0.9 * docs.join(good, "doc_id").count()


def test_without_labels_no_text_is_rejected(spark, make_docs, scratch_dir):
    """Labels of other documents teach nothing about these."""
    spark.createDataFrame([(99, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = make_docs(["some words", None, "BUY $$$ ###"])
    assert corpus_pipeline.keep_good_texts(spark, docs, scratch_dir).count() == 3
