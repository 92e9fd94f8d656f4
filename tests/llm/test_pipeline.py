import os

import corpus_pipeline
from pyspark.sql import functions as F
from corpus_rows import documents


def test_stages_run_one_after_another(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    before = docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    left = pieces.select("doc_id").distinct().count()
    assert 0.5 * before < left < before


def test_other_columns_may_have_any_name(spark):
    docs = documents(spark)
    for name in ("_dropped", "_cut", "_spans", "spans", "head", "node", "text_"):
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and out.where("_cut <> '_cut' or spans <> 'spans'").isEmpty()
        assert out.count() > 0


def test_stages_accept_an_empty_table(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and out.count() == 0
