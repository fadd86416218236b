"""Breaches of overdue limits, kept current while invoice versions stream in.

Versions are stored as they arrive. Each micro-batch finds the customers whose
invoices it touches, former customers of an invoice included, and works out
their breaches anew from all stored versions of their invoices. A late version
so corrects what was reported before, and a due date that passes opens a breach
without a new row. The other customers' rows stay as they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecredit.operators.breaches import overdue_breaches, overdue_steps
from tradecredit.session import work_root
from tradecredit.sources.ledger import read_table
from tradecredit.streaming.screening import COMMITS, committed

# The last instant, exclusive, for which breaches are told.
HORIZON = datetime(2026, 10, 1, tzinfo=timezone.utc)

TABLES = {
    "versions": "doc_id string, customer_id string, docstatus int, due_date date, outstanding_amount decimal(18,4), modified timestamp",
    "touched": "customer_id string, as_of_batch long",
    "breaches": "customer_id string, company string, started_at timestamp, ended_at timestamp, highest_overdue decimal(38,4), as_of_batch long",
}


def stored(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of finished micro-batches."""
    return committed(spark.read.schema(f"{TABLES[table]}, {COMMITS}").parquet(f"{out}/{table}"), out)


def start(spark: SparkSession, out: str) -> None:
    """Lay down empty tables, unless an earlier run did."""
    try:
        spark.read.parquet(f"{out}/commits")
    except AnalysisException:
        for table, schema in TABLES.items():
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{out}/{table}/batch_id=-1/attempt=start")
        spark.createDataFrame([(-1, "start")], COMMITS).coalesce(1).write.parquet(f"{out}/commits")


def correct_breaches(batch: DataFrame, batch_id: int, folder: str, out: str, until: datetime = HORIZON) -> None:
    """Add one micro-batch of invoice versions and renew the breaches of the customers it touches.

    Each attempt writes to folders of its own, and a line in ``commits`` makes
    them count, so a batch that failed half-way is done again.
    """
    spark = batch.sparkSession
    work_root(spark)
    if not spark.read.parquet(f"{out}/commits").filter(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex[:12]
    place = f"batch_id={batch_id}/attempt={attempt}"
    before = stored(spark, out, "versions")
    batch.select(*before.columns).write.parquet(f"{out}/versions/{place}")
    arrived = spark.read.schema(TABLES["versions"]).parquet(f"{out}/versions/{place}")
    versions = before.unionByName(arrived)
    touched = versions.join(arrived.select("doc_id").distinct(), "doc_id", "left_semi").select("customer_id").filter("customer_id is not null").distinct()
    touched.withColumn("as_of_batch", F.lit(batch_id).cast("long")).write.parquet(f"{out}/touched/{place}")
    touched = spark.read.schema(TABLES["touched"]).parquet(f"{out}/touched/{place}")
    theirs = versions.join(touched, "customer_id", "left_semi").select("doc_id").distinct()
    steps = overdue_steps(versions.join(theirs, "doc_id", "left_semi"), until).join(touched, "customer_id", "left_semi")
    breaches = overdue_breaches(steps, read_table(spark, folder, "customers"))
    breaches.withColumn("as_of_batch", F.lit(batch_id).cast("long")).write.parquet(f"{out}/breaches/{place}")
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{out}/commits")


def current_breaches(spark: SparkSession, out: str) -> DataFrame:
    """Each customer's breaches by the last micro-batch that touched it."""
    newest = stored(spark, out, "touched").groupBy("customer_id").agg(F.max("as_of_batch").alias("as_of_batch"))
    return stored(spark, out, "breaches").join(newest, ["customer_id", "as_of_batch"]).drop("as_of_batch")
