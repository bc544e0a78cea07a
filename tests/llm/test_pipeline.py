from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.common import documents, prose


def test_stages_keep_columns_and_drop_what_they_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert len(corpus_pipeline.STAGES) == 5
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_run_drops_copies_leaks_and_texts_without_words(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tests = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count()
    copied = docs.where(docs.doc_id == min(kept))
    new = lambda i, text: copied.withColumns({"doc_id": F.lit(10**9 + i).cast("long"), "text": text})
    item = tests.where(F.size(F.split("text", " ")) >= 10).orderBy("item_id").first().text
    planted = [new(0, F.col("text")), copied, new(1, F.lit(None).cast("string")), new(2, F.lit("12 34 56")), new(3, F.lit(item))]
    for rows in planted:
        docs = docs.unionByName(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tests.write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
    assert packed.groupBy("doc_id", "piece").count().where("count > 1").count() == 0


def test_documents_that_share_four_fifths_of_their_shingles_are_near_duplicates(spark):
    text = prose(1, 200, 10**6)
    docs = documents(spark, [(1, text), (2, f"{text} {prose(2, 43, 10**6)}"), (3, f"{text} {prose(3, 80, 10**6)}")])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
