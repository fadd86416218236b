"""Jobs that write tables: screening output, the current-state ledger,
validation results and the daily credit-position export.

Every job writes under an output folder (by default a folder derived from the
input folder under the session's shared ``spark.checkpoint.dir``). Each run
writes a new, time-ordered run folder ``run=<UTC time>-<id>`` inside it and
never deletes or overwrites earlier output: the current table is the newest
run, so a rerun replaces the table for its readers without duplicates, and a
reader never sees a half-written table. Jobs return their written result read
back, so the returned DataFrame does not recompute the job.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradecredit.operators import analytics as A
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G
from tradecredit.session import work_root
from tradecredit.sources import schemas
from tradecredit.sources.ledger import Ledger, latest_versions, read_table, versions_at

SNAPSHOT_DATE = date(2026, 7, 1)
# Versions saved before this instant form the initial current-state load of
# the version merge; the rest arrive as one later batch.
MERGE_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)

VERSION_COLUMNS = ["doc_table", "doc_id", "modified", "docstatus", "party_id", "company", "amount"]


def output_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Stable output folder of ``job`` for the ledger in ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tables/{job}/{tag}"


def new_run(out: str) -> str:
    """A fresh run folder inside ``out``; names sort in time order."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One table of the newest run in ``out``, for readers outside the job (such as ``decisions``)."""
    stored = spark.read.option("basePath", out).parquet(f"{out.rstrip('/')}/run=*/{table}")
    return stored.join(F.broadcast(stored.agg(F.max("run").alias("run"))), "run").drop("run")


# --- screening -------------------------------------------------------------------


def screen_submissions(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    out: str | None = None,
    gates: tuple[str, ...] = G.ALL_GATES,
) -> DataFrame:
    """Judge every submission event against one snapshot of the current ledger.

    Writes ``decisions`` (one row per event_id) and ``rejections`` (blocked
    decisions, partitioned by reason). A rerun replaces both.
    """
    return _screen(spark, folder, as_of, out, gates)[0]


def _screen(spark, folder, as_of, out, gates=G.ALL_GATES) -> tuple[DataFrame, str]:
    run = new_run(out or output_dir(spark, "screen_submissions", folder))
    decisions = G.screen(Ledger.load(spark, folder), as_of, gates)
    decisions.write.parquet(f"{run}/decisions")
    written = spark.read.parquet(f"{run}/decisions")
    G.rejections(written).write.partitionBy("reason").parquet(f"{run}/rejections")
    return written, run


def write_rejections(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE, out: str | None = None) -> DataFrame:
    """Publish the blocked documents of a screening run, partitioned by reason."""
    run = _screen(spark, folder, as_of, out)[1]
    cols = [c for c in G.DECISION_COLUMNS if c != "allowed"]
    schema = StructType([f for f in schemas.DECISION.fields if f.name != "allowed"])
    return spark.read.schema(schema).parquet(f"{run}/rejections").select(*cols)


# --- current-state ledger ----------------------------------------------------------


def ingest_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every raw table with its declared schema and write current-state tables.

    Document tables keep one row per doc_id (the latest version); invoice
    lines keep one row per (doc_id, idx); masters, roles and settings are
    written with exact copies merged. Returns per table the rows read, the
    rows left after merging exact copies and the rows written.
    """
    out = new_run(out or output_dir(spark, "ingest_ledger", folder))
    stats = None
    for name in [n for n in schemas.TABLES if n != "submissions"]:
        raw = read_table(spark, folder, name)
        if name in schemas.DOCUMENT_TABLES:
            current = latest_versions(raw)
        elif name == "purchase_invoice_items":
            current = raw.dropDuplicates(["doc_id", "idx"])
        else:
            current = raw.distinct()
        current.write.parquet(f"{out}/{name}")
        copies = raw.groupBy(*raw.columns).count()
        row = copies.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        written = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("current_rows"))
        row = row.withColumn("current_rows", written.scalar())
        stats = row if stats is None else stats.unionByName(row)
    return stats


def ledger_versions(ledger: Ledger) -> DataFrame:
    """All stored versions of the six document tables in one common shape."""
    out = None
    for t in schemas.DOCUMENT_TABLES:
        part = ledger.raw(t).select(
            F.lit(t).alias("doc_table"),
            "doc_id",
            "modified",
            "docstatus",
            F.col(schemas.PARTY_COLUMN[t]).alias("party_id"),
            "company",
            F.col(schemas.AMOUNT_COLUMN[t]).alias("amount"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def merge_versions(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``state``: per document, the version with the latest ``modified`` wins.

    Order of arrival does not matter, a late older version never replaces a
    newer one, and merging the same batch again changes nothing.
    """
    return latest_versions(state.unionByName(batch), ("doc_table", "doc_id")).select(*VERSION_COLUMNS)


def merge_ledger_versions(
    spark: SparkSession, folder: str, cutoff: datetime = MERGE_CUTOFF, out: str | None = None
) -> DataFrame:
    """Build the current-state ledger by an initial load and one merged batch.

    Writes the initial state (versions before ``cutoff``), then the state
    after merging the later versions as a new table version, and returns
    the merged state.
    """
    out = new_run(out or output_dir(spark, "merge_ledger_versions", folder))
    versions = ledger_versions(Ledger.load(spark, folder, schemas.DOCUMENT_TABLES))
    cut = F.lit(cutoff)
    initial = latest_versions(versions.filter(F.col("modified") < cut), ("doc_table", "doc_id")).select(*VERSION_COLUMNS)
    initial.write.partitionBy("doc_table").parquet(f"{out}/state_initial")
    state = spark.read.parquet(f"{out}/state_initial")
    batch = versions.filter(F.col("modified") >= cut)
    merge_versions(state, batch).write.partitionBy("doc_table").parquet(f"{out}/state_merged")
    return spark.read.parquet(f"{out}/state_merged").select(*VERSION_COLUMNS)


def ledger_as_of_time(spark: SparkSession, folder: str, at: datetime = datetime(2025, 12, 31, tzinfo=timezone.utc)) -> DataFrame:
    """The current-state ledger as it stood at instant ``at``."""
    versions = ledger_versions(Ledger.load(spark, folder, schemas.DOCUMENT_TABLES))
    return versions_at(versions, at, ("doc_table", "doc_id")).select(*VERSION_COLUMNS)


def validate_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine current documents that break a gate rule; keep the rest as clean tables.

    Per document table, failing rows (with their ``problems``) go to
    ``quarantine/<table>`` and passing rows to ``clean/<table>``.
    """
    out = new_run(out or output_dir(spark, "validate_ledger", folder))
    led = Ledger.load(spark, folder)
    result = None
    for t in A.VALIDATED_TABLES:
        checked = A.document_problems(led, t)
        checked.filter(F.size("problems") > 0).write.parquet(f"{out}/quarantine/{t}")
        checked.filter(F.size("problems") == 0).drop("problems").write.parquet(f"{out}/clean/{t}")
        part = spark.read.parquet(f"{out}/quarantine/{t}").select(F.lit(t).alias("doc_table"), "doc_id", "problems")
        result = part if result is None else result.unionByName(part)
    return result


# --- exports -----------------------------------------------------------------------


def credit_positions(ledger: Ledger, as_of: date) -> DataFrame:
    """Every customer-company credit position: available credit and overdue breach."""
    avail = E.available_credit(ledger, as_of).select("customer_id", "company", "available_credit")
    check = E.overdue_limit_check(ledger, as_of).filter(F.col("company").isNotNull()).select(
        "customer_id", "company", "breached", "breached_limit"
    )
    overdue = E.overdue_by_due_date(ledger, as_of).select("customer_id", F.col("overdue_amount").alias("_overdue"))
    pairs = avail.join(check, ["customer_id", "company"], "full").join(overdue, "customer_id", "left")
    return pairs.select(
        F.lit(as_of).alias("snapshot_date"),
        "customer_id",
        "company",
        "available_credit",
        F.coalesce(F.col("_overdue"), F.lit(0).cast(schemas.TOTAL)).alias("overdue_amount"),
        F.coalesce(F.col("breached"), F.lit(False)).alias("breached"),
        "breached_limit",
    )


def publish_credit_positions(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE, out: str | None = None) -> DataFrame:
    """Write the day's credit positions to a folder partitioned by date and company.

    A run writes ``snapshot_date=<date>/run=<id>/company=<company>``; the
    newest run of a date is that date's current partition (see
    :func:`read_credit_positions`), so rerunning a date replaces that date
    only and leaves other dates alone.
    """
    out = (out or output_dir(spark, "publish_credit_positions", folder)).rstrip("/")
    positions = credit_positions(Ledger.load(spark, folder), as_of)
    run = new_run(f"{out}/snapshot_date={as_of.isoformat()}")
    positions.drop("snapshot_date").write.partitionBy("company").parquet(run)
    back = spark.read.schema(positions.drop("snapshot_date").schema).parquet(run).withColumn("snapshot_date", F.lit(as_of))
    return back.select("snapshot_date", "customer_id", "company", "available_credit", "overdue_amount", "breached", "breached_limit")


def read_credit_positions(spark: SparkSession, out: str) -> DataFrame:
    """The published positions of every date, each from its newest run."""
    stored = spark.read.option("basePath", out).parquet(out)
    newest = stored.groupBy("snapshot_date").agg(F.max("run").alias("run"))
    return stored.join(newest, ["snapshot_date", "run"]).drop("run")
