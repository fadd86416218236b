"""Structured Streaming jobs over the submission stream and document versions.

* :func:`dedup_submissions` passes each submission event on once, keeping
  every event id seen as state.
* :func:`screen_batch` judges submissions as they arrive. What each party's
  allowed documents have added is kept as a table, which every micro-batch
  starts from and replaces. A batch is judged by the parallel replay, so a
  party with most of its rows spans many tasks. The outcome equals an in-order
  replay by arrival time, whatever the batch sizes.
* :func:`decision_counts` keeps hourly counts of decisions by event time,
  with a five-day watermark for late rows.
* :func:`rejection_waits` keeps hourly figures of how long blocked documents
  waited for their decision.
* :func:`merge_versions` keeps each customer's exposure components current
  while document versions stream in: the current version of every document is
  held in a table, and a newer version retracts the old contribution and adds
  the new one.

The ledger snapshot a stream is judged against is written once, as a table,
before the stream starts; micro-batches join to that table instead of
re-aggregating the ledger.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradecredit.functions import expressions as X
from tradecredit.operators import gates as G
from tradecredit.operators import replay as RP
from tradecredit.session import work_root
from tradecredit.sources import schemas
from tradecredit.sources.ledger import Ledger

LATE_HORIZON = "5 days"

COMMITS = "batch_id int, attempt string"
PARTY_FIGURES = "fold_lane string, party_id string, opened decimal(38,4)"

def read_stream(spark: SparkSession, schema: StructType, source: str, max_files: int | None = None) -> DataFrame:
    """A Parquet stream with a declared schema.

    ``source`` is a folder that files arrive in, or one file. A name that ends
    in ``.parquet`` may be either.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = source.rstrip("/")
    if path.endswith(".parquet"):
        path = path.removesuffix("t") + "[t]"  # streams take a single file only as a match of a pattern
    return reader.parquet(path)


def read_submissions(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Submissions as a stream with the declared schema."""
    return read_stream(spark, schemas.SUBMISSIONS, source, max_files)


def dedup_submissions(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of an event (copies repeat the whole row).

    Without a watermark: one would also drop events that were never seen but
    arrive out of order, as in a backfill. The state keeps every event id, so
    use the RocksDB state store for long streams.
    """
    return stream.dropDuplicates(["event_id"])


def committed(rows: DataFrame, out: str) -> DataFrame:
    """The rows of a stored table (or a stream of it) that belong to finished micro-batches."""
    # One row for each micro-batch.
    commits = rows.sparkSession.read.parquet(f"{out}/commits")
    return rows.join(F.broadcast(commits), ["batch_id", "attempt"]).drop("batch_id", "attempt")


def screen_batch(batch: DataFrame, batch_id: int, out: str, gates: tuple[str, ...] = G.ALL_GATES) -> None:
    """Judge one micro-batch of deduplicated submissions against the snapshot in ``out`` and what was allowed since.

    Decisions and the new party figures go into folders of this attempt, and
    a line in ``commits`` makes them count. A batch that failed half-way is
    judged again from the same figures; one that was finished is left alone.
    """
    spark = batch.sparkSession
    work_root(spark)
    subs = batch.checkpoint()  # also completes the state of the deduplication
    done = spark.read.parquet(f"{out}/commits")
    if not done.filter(F.col("batch_id") == batch_id).isEmpty():
        return
    state = spark.read.parquet(f"{out}/state")
    before = committed(state.filter(F.col("batch_id") == done.agg(F.max("batch_id")).scalar()), out)
    lookups = spark.read.parquet(f"{out}/snapshot/facts"), spark.read.parquet(f"{out}/snapshot/users")
    judged = RP.judge_in_order(subs, lookups, spark.read.parquet(f"{out}/snapshot/weights"), gates, RP.ORDER_BY_ARRIVAL, before)
    attempt = f"batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    judged.select(*G.DECISION_COLUMNS, "submitted_at", "received_at", "fold_lane", "counted").write.parquet(f"{out}/decisions/{attempt}")
    added = spark.read.parquet(f"{out}/decisions/{attempt}").filter("counted is not null").select("fold_lane", "party_id", F.col("counted").alias("opened"))
    before.unionByName(added).groupBy("fold_lane", "party_id").agg(X.total(F.sum("opened")).alias("opened")).write.parquet(f"{out}/state/{attempt}")
    line = spark.createDataFrame([(batch_id, attempt.rpartition("=")[2])], COMMITS)
    line.coalesce(1).write.mode("append").parquet(f"{out}/commits")


def decision_counts(decisions: DataFrame) -> DataFrame:
    """Hourly decision counts by document type and reason, by event time."""
    w = F.window("submitted_at", "1 hour")
    counted = (
        decisions.withWatermark("submitted_at", LATE_HORIZON)
        .groupBy(w.alias("w"), "doc_type", "reason")
        .agg(F.count(F.lit(1)).alias("decisions"))
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "doc_type", "reason", "decisions"
    )


def rejection_waits(decisions: DataFrame) -> DataFrame:
    """Exact median and longest wait of blocked documents per hour of arrival.

    Without a watermark, so a document counts in its own hour however late its
    row is read.
    """
    wait = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000)
    hours = decisions.filter(~F.col("allowed")).groupBy(F.window("received_at", "1 hour").alias("hour"))
    return hours.agg(F.count("*").alias("blocked"), F.median(wait).alias("median_wait"), F.max(wait).alias("longest_wait")).select(
        F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "blocked", "median_wait", "longest_wait"
    )


# --- exposure from streaming document versions -------------------------------------

CONTRIBUTIONS = ["unpaid_invoices", "open_orders", "unbilled_deliveries", "advances"]

FIGURES = ", ".join(f"{c} decimal(38,4)" for c in ["links", *CONTRIBUTIONS])
HELD = f"customer_id string, {', '.join(f'{c} decimal(18,4)' for c in CONTRIBUTIONS)}"
EXPOSURE_TABLES = {
    "documents": f"doc_table string, doc_id string, modified_us long, now struct<{HELD}>, before struct<{HELD}>, batch_id long",
    "figures": f"customer_id string, {FIGURES}, batch_id long",
}


def version_contributions(ledger_streams: dict[str, DataFrame]) -> DataFrame:
    """Each streamed document version with what it would add to its customer's exposure."""
    parts = []
    zero = F.lit(0).cast(schemas.MONEY)

    def shape(df: DataFrame, table: str, customer, **c) -> DataFrame:
        return df.select(
            F.lit(table).alias("doc_table"),
            "doc_id",
            F.unix_micros("modified").alias("modified_us"),
            customer.alias("customer_id"),
            *[F.coalesce(c.get(n, zero), zero).cast(schemas.MONEY).alias(n) for n in CONTRIBUTIONS],
        )

    s = X.submitted()
    if "sales_invoices" in ledger_streams:
        parts.append(shape(ledger_streams["sales_invoices"], "sales_invoices", F.col("customer_id"),
                           unpaid_invoices=F.when(s & X.unpaid(), F.col("outstanding_amount"))))
    if "sales_orders" in ledger_streams:
        parts.append(shape(ledger_streams["sales_orders"], "sales_orders", F.col("customer_id"),
                           open_orders=F.when(s & X.not_fully_delivered(), F.col("grand_total"))))
    if "delivery_notes" in ledger_streams:
        parts.append(shape(ledger_streams["delivery_notes"], "delivery_notes", F.col("customer_id"),
                           unbilled_deliveries=F.when(s & X.not_fully_billed(), F.col("grand_total"))))
    if "payment_entries" in ledger_streams:
        pe = ledger_streams["payment_entries"]
        parts.append(shape(pe, "payment_entries", F.when(F.col("party_type") == "Customer", F.col("party_id")),
                           advances=F.when(s & X.customer_advance(), F.col("unallocated_amount"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exposure_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table that :func:`merge_versions` keeps in ``out``, with the micro-batch that wrote each row."""
    return spark.read.schema(EXPOSURE_TABLES[table]).parquet(f"{out}/{table}")


def start_exposure(spark: SparkSession, out: str) -> None:
    """Lay down empty tables, unless an earlier run did."""
    for table, schema in EXPOSURE_TABLES.items():
        try:
            spark.read.parquet(f"{out}/{table}")
        except AnalysisException:
            spark.createDataFrame([], schema).drop("batch_id").write.parquet(f"{out}/{table}/batch_id=-1")


def newer_versions(batch: DataFrame, held: DataFrame) -> DataFrame:
    """The documents that ``batch`` brings a newer version of than ``held`` has, with what they add ``now`` and added ``before``."""
    key = ["doc_table", "doc_id"]
    version = F.struct("customer_id", *CONTRIBUTIONS)
    newest = batch.groupBy(*key).agg(F.max_by(version, "modified_us").alias("now"), F.max("modified_us").alias("modified_us"))
    touched = held.join(batch.select(*key), key, "left_semi").groupBy(*key)
    last = touched.agg(F.max_by("now", "modified_us").alias("before"), F.max("modified_us").alias("_held_us"))
    newer = newest.join(last, key, "left").filter("_held_us is null or modified_us > _held_us")
    return newer.select(*key, "modified_us", "now", "before")


def exposure_deltas(changed: DataFrame) -> DataFrame:
    """Signed changes to each customer's exposure: what documents added before is taken back, what they add now counts."""
    sides = [F.struct(F.lit(sign).alias("links"), F.col(side).alias("held")) for side, sign in (("before", -1), ("now", 1))]
    signed = changed.select(F.inline(F.array(*sides))).filter("held.customer_id is not null")
    values = [(F.col("links") * F.col(f"held.{c}")).cast(schemas.TOTAL).alias(c) for c in CONTRIBUTIONS]
    return signed.select("held.customer_id", F.col("links").cast(schemas.TOTAL).alias("links"), *values)


def merge_versions(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add one micro-batch of document versions to the tables in ``out``.

    ``documents`` gains the versions that became current, ``figures`` a new
    set of all customers' figures. A batch that failed half-way starts from
    what earlier batches wrote and replaces its own rows.
    """
    spark = batch.sparkSession
    documents, figures = (exposure_table(spark, out, t).filter(F.col("batch_id") < batch_id) for t in EXPOSURE_TABLES)
    newer_versions(batch, documents).write.mode("overwrite").parquet(f"{out}/documents/batch_id={batch_id}")
    deltas = exposure_deltas(exposure_table(spark, out, "documents").filter(F.col("batch_id") == batch_id))
    both = newest_figures(figures).unionByName(deltas).groupBy("customer_id")
    merged = both.agg(*[F.sum(c).cast(schemas.TOTAL).alias(c) for c in ["links", *CONTRIBUTIONS]])
    merged.write.mode("overwrite").parquet(f"{out}/figures/batch_id={batch_id}")


def newest_figures(figures: DataFrame) -> DataFrame:
    """Each customer's figures after the last micro-batch."""
    return figures.filter(F.col("batch_id") == figures.agg(F.max("batch_id")).scalar()).drop("batch_id")


def write_snapshot(spark: SparkSession, ledger: Ledger, as_of: date, out: str) -> None:
    """Store the screening snapshot once, with empty party figures; a restart uses the stored one."""
    try:
        spark.read.parquet(f"{out}/commits")
    except AnalysisException:
        facts, users = G.snapshot(ledger, as_of)
        weights = RP.line_weights(ledger.raw("purchase_invoice_items")).filter("line_weight <> 1")
        for name, table in (("facts", facts), ("users", users), ("weights", weights)):
            table.write.mode("overwrite").parquet(f"{out}/snapshot/{name}")
        spark.createDataFrame([], PARTY_FIGURES).write.mode("overwrite").parquet(f"{out}/state/batch_id=-1/attempt=start")
        spark.createDataFrame([(-1, "start")], COMMITS).coalesce(1).write.parquet(f"{out}/commits")
