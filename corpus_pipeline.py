"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the one
before kept. All but the last return the columns of ``documents``. Between
stages the documents are written to the shared folder and read again, so a
lost executor never sends the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecredit.llm import queries
from tradecredit.llm.mixing import mix
from tradecredit.llm.packing import pack, token_pieces
from tradecredit.llm.simhash import without_near_duplicates
from tradecredit.llm.surrogates import with_surrogates
from tradecredit.llm.toxicity import learn, toxicity
from tradecredit.session import new_run_dir
from tradecredit.sources.ledger import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    labels = spark.read.parquet(table_path(folder, "labels")).filter(~queries.held_out(F.col("doc_id")))
    return docs.filter(toxicity(F.col("text"), learn(docs, labels))["score"] < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, with or without an id."""
    return without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data and credentials."""
    docs = docs.withColumn("text", with_surrogates(F.col("text"), key="tradecredit")["text"])
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    mixed = mix(docs.select("doc_id", "text", "source", F.struct("*").alias("document"))).filter("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(token_pieces(docs, queries.tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, out = spark.read.parquet(table_path(folder, "documents")), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
