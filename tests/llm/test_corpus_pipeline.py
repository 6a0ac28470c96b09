"""The stages on a small table with nulls, an extra column and no labels at all."""

import tempfile

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = " ".join(f"word{i}" for i in range(60))
    passage = " ".join(f"test{i}" for i in range(30))
    rows = [(1, text, "en", "a", 5), (2, text, "en", "a", 5), (3, passage, "en", None, 5), (4, "1 2 3", None, "a", 5), (5, "another short text", "en", "a", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "score"]
    assert {r["doc_id"] for r in docs.collect()} == {1, 5}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == {1, 5}
