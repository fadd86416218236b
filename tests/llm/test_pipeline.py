"""The corpus pipeline on small tables with nulls, repeated rows and clashing column names."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("size", "target", "copies", "component_id", "fingerprint", "score", "length", "sequence_id"):
        docs = docs.withColumn(name, F.lit("own"))
    docs = docs.union(docs.limit(3))
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.filter("size <> 'own' or copies <> 'own'").count() == 0
        counts.append(docs.count())
    start, clean, distinct, private, mixed = counts
    assert 0.8 * start < clean < start and 0.7 * clean < distinct < clean and private == distinct and mixed > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_on_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/odd").count() == 0
