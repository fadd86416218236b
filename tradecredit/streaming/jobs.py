"""Streaming jobs run to completion over the files present, then read back.

Each job keeps its checkpoints and output under one folder, ``out``. Calling
a job again with the same ``out`` (or restarting it after a failure)
continues from the checkpoint: it neither repeats nor skips input. Without
``out`` a call starts a new run folder. ``max_files`` bounds the files read
per micro-batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tradecredit.operators import gates as G
from tradecredit.plans.tables import SNAPSHOT_DATE, new_run, output_dir
from tradecredit.sources import schemas
from tradecredit.sources.ledger import Ledger, latest_versions, table_path
from tradecredit.streaming import breaches as O
from tradecredit.streaming import screening as S

# Bounds a micro-batch, so that a first run works off a backlog in steps.
FILES_PER_BATCH = 100

DECISION_FILES = StructType(
    schemas.DECISION.fields
    + [schemas.SUBMISSIONS[c] for c in ("submitted_at", "received_at")]
    + [StructField("batch_id", IntegerType()), StructField("attempt", StringType())]
)


def _run(query) -> None:
    query.awaitTermination()


def _newest_updates(rows: DataFrame, out: str, keys: tuple[str, ...]) -> DataFrame:
    """Run a stream of updated rows to completion and return the newest row of each key.

    Every micro-batch writes its updates to a folder of its own, which a
    repeated batch replaces.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    _run(
        rows.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoints/updates")
        .trigger(availableNow=True)
        .start()
    )
    values = [c for c in rows.columns if c not in keys]
    newest = F.max_by(F.struct(*values), "batch_id").alias("newest")
    return rows.sparkSession.read.parquet(f"{out}/updates").groupBy(*keys).agg(newest).select(*keys, "newest.*").select(*rows.columns)


def stream_submissions(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    out: str | None = None,
    source: str | None = None,
    max_files: int | None = FILES_PER_BATCH,
    gates: tuple[str, ...] = G.ALL_GATES,
) -> DataFrame:
    """Screen the submission stream, appending decisions and blocked decisions.

    ``source`` is the folder (or file) the submissions arrive in; by default
    the ledger's own submissions table.
    """
    out = out or new_run(output_dir(spark, "stream_submissions", folder))
    S.write_snapshot(spark, Ledger.load(spark, folder), as_of, out)
    stream = S.dedup_submissions(S.read_submissions(spark, source or table_path(folder, "submissions"), max_files))
    _run(
        stream.writeStream.foreachBatch(lambda batch, batch_id: S.screen_batch(batch, batch_id, out, gates))
        .option("checkpointLocation", f"{out}/checkpoints/decisions")
        .trigger(availableNow=True)
        .start()
    )
    _run(
        decision_stream(spark, out).filter(~F.col("allowed")).drop("allowed")
        .writeStream.format("parquet")
        .partitionBy("reason")
        .option("checkpointLocation", f"{out}/checkpoints/rejections")
        .trigger(availableNow=True)
        .start(f"{out}/rejections")
    )
    return S.committed(spark.read.schema(DECISION_FILES).parquet(f"{out}/decisions"), out).select(*G.DECISION_COLUMNS)


def decision_stream(spark: SparkSession, out: str) -> DataFrame:
    """The decisions that :func:`stream_submissions` stored in ``out``, as a stream."""
    return S.committed(spark.readStream.schema(DECISION_FILES).parquet(f"{out}/decisions"), out)


def stream_dedup_submissions(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Pass each submission event on exactly once into a deduplicated table."""
    out = out or new_run(output_dir(spark, "stream_dedup_submissions", folder))
    stream = S.dedup_submissions(S.read_submissions(spark, source or table_path(folder, "submissions"), max_files))
    _run(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoints/dedup")
        .trigger(availableNow=True)
        .start(f"{out}/submissions")
    )
    return spark.read.schema(schemas.SUBMISSIONS).parquet(f"{out}/submissions")


def stream_decision_counts(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    out: str | None = None,
    source: str | None = None,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Hourly counts of streamed decisions by document type and reason, updated as windows change."""
    out = out or new_run(output_dir(spark, "stream_decision_counts", folder))
    stream_submissions(spark, folder, as_of, f"{out}/screened", source, max_files)
    decisions = decision_stream(spark, f"{out}/screened")
    return _newest_updates(S.decision_counts(decisions), out, ("window_start", "doc_type", "reason"))


def stream_rejection_latency(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    out: str | None = None,
    source: str | None = None,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """How long blocked documents waited from submission to decision, per hour of arrival."""
    out = out or new_run(output_dir(spark, "stream_rejection_latency", folder))
    stream_submissions(spark, folder, as_of, f"{out}/screened", source, max_files)
    decisions = decision_stream(spark, f"{out}/screened")
    return _newest_updates(S.rejection_waits(decisions), out, ("window_start",))


def stream_overdue_breaches(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files: int | None = FILES_PER_BATCH
) -> DataFrame:
    """When each customer came to be blocked for overdue invoices, from a stream of invoice versions."""
    out = out or new_run(output_dir(spark, "stream_overdue_breaches", folder))
    O.start(spark, out)
    versions = S.read_stream(spark, schemas.TABLES["sales_invoices"], source or table_path(folder, "sales_invoices"), max_files)
    _run(
        versions.writeStream.foreachBatch(lambda batch, batch_id: O.correct_breaches(batch, batch_id, folder, out))
        .option("checkpointLocation", f"{out}/checkpoints/breaches")
        .trigger(availableNow=True)
        .start()
    )
    return O.current_breaches(spark, out)


EXPOSURE_TABLES = ("sales_invoices", "sales_orders", "delivery_notes", "payment_entries")


def stream_exposure_updates(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    sources: dict[str, str] | None = None,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Keep each customer's exposure components current from streams of document versions.

    Every batch's signed deltas are merged into the per-customer figures,
    written as a new table version; the result is the latest version.
    """
    out = out or new_run(output_dir(spark, "stream_exposure_updates", folder))
    streams = {}
    for t in EXPOSURE_TABLES:
        streams[t] = S.read_stream(spark, schemas.TABLES[t], (sources or {}).get(t) or table_path(folder, t), max_files)
    S.start_exposure(spark, out)
    _run(
        S.version_contributions(streams)
        .writeStream.foreachBatch(lambda batch, batch_id: S.merge_versions(batch, batch_id, out))
        .option("checkpointLocation", f"{out}/checkpoints/exposure")
        .trigger(availableNow=True)
        .start()
    )
    current = S.newest_figures(S.exposure_table(spark, out, "figures"))
    return current.filter(F.col("links") > 0).select("customer_id", *S.CONTRIBUTIONS)


def exposure_from_versions(ledger: Ledger) -> DataFrame:
    """The batch answer the exposure stream converges to (current versions only)."""
    contrib = S.version_contributions({t: latest_versions(ledger.raw(t)) for t in EXPOSURE_TABLES})
    live = contrib.filter(F.col("customer_id").isNotNull())
    return live.groupBy("customer_id").agg(*[F.sum(c).cast(schemas.TOTAL).alias(c) for c in S.CONTRIBUTIONS])
