"""Jobs that write tables: reruns replace rather than append, merges are idempotent,
exports replace only their own date, and validation splits clean from quarantined rows."""

import os
import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tradecredit.plans import history, tables
from tradecredit.sources import schemas
from tradecredit.sources.ledger import Ledger


def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_screening_rerun_replaces_decisions(spark, data_dir):
    out = tempfile.mkdtemp(prefix="screen-")
    first = tables.screen_submissions(spark, folder(data_dir), out=out).count()
    second = tables.screen_submissions(spark, folder(data_dir), out=out)
    assert second.count() == first == second.select("event_id").distinct().count()
    runs = sorted(p for p in os.listdir(out) if p.startswith("run="))
    assert len(runs) == 2
    rejections = spark.read.parquet(f"{out}/{runs[-1]}/rejections")
    assert rejections.count() == second.filter(~F.col("allowed")).count()
    assert tables.write_rejections(spark, folder(data_dir), out=out).count() == rejections.count()
    assert {r.reason for r in rejections.select("reason").distinct().collect()} <= {"credit_limit", "overdue_limit", "billing_limit", "unknown_party"}


def test_ingest_rerun_overwrites_and_keeps_one_row_per_document(spark, data_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    a = sorted(tables.ingest_ledger(spark, folder(data_dir), out=out).collect())
    b = sorted(tables.ingest_ledger(spark, folder(data_dir), out=out).collect())
    assert a == b
    newest = sorted(p for p in os.listdir(out) if p.startswith("run="))[-1]
    so = spark.read.parquet(f"{out}/{newest}/sales_orders")
    assert so.count() == so.select("doc_id").distinct().count()


def test_merge_is_order_free_and_idempotent(spark, data_dir):
    out = tempfile.mkdtemp(prefix="merge-")
    merged = tables.merge_ledger_versions(spark, folder(data_dir), out=out)
    led = Ledger.load(spark, folder(data_dir))
    versions = tables.ledger_versions(led)
    at_end = tables.ledger_as_of_time(spark, folder(data_dir), at=datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert merged.count() == at_end.count() and merged.exceptAll(at_end).count() == 0
    again = tables.merge_versions(merged, versions.filter(F.col("modified") >= F.lit(tables.MERGE_CUTOFF)))
    assert again.exceptAll(merged).count() == 0 and again.count() == merged.count()
    shuffled = tables.merge_versions(versions.filter(F.col("modified") >= F.lit(tables.MERGE_CUTOFF)).repartition(5),
                                     versions.filter(F.col("modified") < F.lit(tables.MERGE_CUTOFF)))
    assert shuffled.exceptAll(merged).count() == 0


def test_export_rerun_replaces_only_its_date(spark, data_dir):
    out = tempfile.mkdtemp(prefix="positions-")
    first = tables.publish_credit_positions(spark, folder(data_dir), as_of=date(2026, 6, 1), out=out).count()
    tables.publish_credit_positions(spark, folder(data_dir), as_of=date(2026, 7, 1), out=out)
    again = tables.publish_credit_positions(spark, folder(data_dir), as_of=date(2026, 7, 1), out=out)
    stored = tables.read_credit_positions(spark, out)
    assert stored.filter(F.col("snapshot_date") == date(2026, 6, 1)).count() == first
    assert stored.filter(F.col("snapshot_date") == date(2026, 7, 1)).count() == again.count()
    assert again.count() == again.select("customer_id", "company").distinct().count()


def test_validation_splits_every_current_document(spark, data_dir):
    out = tempfile.mkdtemp(prefix="validate-")
    failing = tables.validate_ledger(spark, folder(data_dir), out=out)
    led = Ledger.load(spark, folder(data_dir))
    run = sorted(p for p in os.listdir(out) if p.startswith("run="))[-1]
    for t in ("sales_orders", "purchase_invoices"):
        clean = spark.read.parquet(f"{out}/{run}/clean/{t}").count()
        bad = failing.filter(F.col("doc_table") == t).count()
        assert clean + bad == led.current(t).count()
    assert failing.filter(F.size("problems") == 0).count() == 0


def test_reading_fails_on_a_column_type_mismatch(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import pytest

    from tradecredit.sources.ledger import read_table

    # A made-up user_roles table whose role column is stored as a number.
    src = tempfile.mkdtemp(prefix="mismatch-")
    pq.write_table(pa.table({"user_id": ["u1"], "role": [7]}), f"{src}/user_roles.parquet")
    with pytest.raises(Exception):
        read_table(spark, src, "user_roles").collect()
    pq.write_table(pa.table({"user_id": ["u1"], "role": ["Buyer"]}), f"{src}/user_roles.parquet")
    assert read_table(spark, src, "user_roles").collect()[0].role == "Buyer"


def test_history_gives_the_ledger_of_any_instant_from_few_partitions(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "odd"), str(tmp_path)
    before = history.ledger_history(spark, folder, out=out)
    for at in (datetime(2024, 5, 31, 23, 59, tzinfo=timezone.utc), tables.MERGE_CUTOFF, datetime(2026, 6, 20, tzinfo=timezone.utc)):
        want, got = tables.ledger_as_of_time(spark, folder, at), history.ledger_at(spark, out, at)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    ended = {path.split("ended=")[1].split("/")[0] for path in got.inputFiles()}
    assert ended and min(ended) >= "2026-06"
    versions = tables.ledger_versions(Ledger.load(spark, folder, schemas.DOCUMENT_TABLES))
    history.add_versions(spark, out, versions.filter("modified > '2025-11-01' and hash(doc_id) % 3 = 0"))
    again = history.read_history(spark, out)
    assert again.count() == before.count() and again.exceptAll(before).isEmpty()
