"""Training-data jobs over a folder of Parquet tables, each with the parameters used in production.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecredit.llm.collision_search import nearest_by_collisions
from tradecredit.llm.language_id import language, learn_languages
from tradecredit.llm.lexical_search import search_texts
from tradecredit.llm.licenses import license_notices
from tradecredit.llm.mixing import mix
from tradecredit.llm.packing import pack, token_pieces
from tradecredit.llm.pivot_search import top_k_inner_product
from tradecredit.llm.resampling import resample
from tradecredit.llm.sharding import assign_shards
from tradecredit.llm.simhash import near_duplicates
from tradecredit.llm.surrogates import with_surrogates
from tradecredit.llm.toxicity import learn, toxicity
from tradecredit.llm.url_filter import judge_urls
from tradecredit.sources.ledger import table_path

LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
URL_RULES = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/fr/": True, "com/de/": False}
SHARDS = [f"shard-{i:03d}" for i in range(128)]
TOXIC_FROM = 0.7


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_path() -> str:
    """The tokenizer file that packing uses, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every 50th vector."""
    return top_k_inner_product(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(_read(spark, folder, "documents"), shingle=3, most_bits=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens, with a checksum of its tokens."""
    pieces = token_pieces(_read(spark, folder, "documents"), tokenizer_path(), length=2048)
    placed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), length=2048)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every 20th vector."""
    return nearest_by_collisions(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and what was replaced where."""
    # A fixed key keeps reruns comparable; pass a secret one to with_surrogates() to publish texts.
    replaced = with_surrogates(F.col("text"), key="tradecredit").alias("replaced")
    return _read(spark, folder, "documents").select("doc_id", replaced).select("doc_id", "replaced.*")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    found = license_notices(F.col("text"), LICENSE_PHRASES).alias("found")
    return _read(spark, folder, "documents").select("doc_id", found).select("doc_id", "found.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    judged = judge_urls(_read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "ratio")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(_read(spark, folder, "documents").select("doc_id"), SHARDS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix(_read(spark, folder, "documents"), weights=(5, 2, 1), most_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    documents, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    model = learn(documents, labels.filter(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.examples")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, by ranked word search."""
    return search_texts(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the documents that have one."""
    documents = _read(spark, folder, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    filters = learn_languages(documents.filter(~unseen))
    found = documents.select("doc_id", unseen.alias("held_out"), language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark's texts."""
    return resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
