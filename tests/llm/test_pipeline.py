"""The corpus pipeline end to end."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.7 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_no_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_documents_without_a_doc_id_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    text = "a short note that nobody has numbered"
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(text)}))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert [r["text"] for r in docs.where("doc_id IS NULL").collect()] == [text], name
    assert corpus_pipeline.pack_sequences(spark, docs, folder).where("doc_id IS NULL").count() == 1


def test_columns_named_like_counts_stay(documents):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = documents([passage, f"also {passage}"]).selectExpr("*", "doc_id + 70 AS n_words", "'mine' AS n_removed")
    rows = {r["doc_id"]: tuple(r)[1:] for r in corpus_pipeline.drop_repeated_passages(docs.sparkSession, docs, "").collect()}
    assert rows == {0: (passage, 70, "mine"), 1: ("also", 71, "mine")}
