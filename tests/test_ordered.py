"""Replay against a brute-force fold, streaming against replay (with a restart),
approximate summaries against exact answers, and the shape of the plans."""

import glob
import math
import os
import shutil
import statistics
import tempfile
from datetime import date
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import ledger
from tradecredit.operators import analytics as A
from tradecredit.operators import gates as G
from tradecredit.operators import replay as RP
from tradecredit.plans.oracles import SQL_DIR, _strip_comments
from tradecredit.sources.ledger import Ledger
from tradecredit.streaming import jobs as streams

AS_OF = date(2026, 7, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def snapshot_facts(folder):
    """Per-event snapshot figures from the screening SQL check, as dicts."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{n}.sql").read_text()) for n in ("current_versions", "screening"))
    lines = "SELECT doc_id, count(*) FILTER (purchase_order IS NULL) AS n FROM purchase_invoice_items GROUP BY doc_id"
    cur = con.execute(f"WITH {ctes} SELECT f2.*, coalesce(n, 1) AS line_weight FROM f2 LEFT JOIN ({lines}) USING (doc_id)")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def brute_force_replay(facts, order, carry=True, trace=None, supplier_trace=None):
    """Judge rows one by one in order, per party, with the gate rules written out plainly.

    ``carry=False`` never adds allowed documents (the snapshot decision).
    ``trace`` collects each sales order's or delivery's available credit before it.
    """
    state = {}
    out = {}
    for r in sorted(facts, key=order):
        t, p = r["doc_type"], r["party_id"]
        blank = p is None or p == ""
        side = "c" if t in ("Sales Order", "Delivery Note", "Sales Invoice") else "s" if t in ("Purchase Order", "Purchase Invoice") else None
        st = state.setdefault((side, p), {"e": Decimal(0), "po": Decimal(0), "hpo": False, "pi": Decimal(0), "hpi": False})
        amt = r["amount"] if r["amount"] is not None else Decimal(0)
        if not carry:
            st = {"e": Decimal(0), "po": Decimal(0), "hpo": False, "pi": Decimal(0), "hpi": False}
        if trace is not None and t in ("Sales Order", "Delivery Note") and not blank:
            trace[r["event_id"]] = r["climit"] - (r["exposure"] + st["e"])
        if t in ("Sales Order", "Delivery Note"):
            if blank:
                reason = "no_party"
            elif amt > r["climit"] - (r["exposure"] + st["e"]):
                reason = "credit_limit"
            elif not r["cust_known"]:
                reason = "unknown_party"
            elif r["breach_limit"] is not None:
                reason = "overdue_limit"
            else:
                reason = "within_limit"
            if reason == "within_limit" and not blank:
                st["e"] += amt
        elif t == "Sales Invoice":
            if blank or not r["cust_known"]:
                reason = "unknown_party"
            elif r["n_ol"] == 0:
                reason = "no_limit"
            elif r["is_oc"]:
                reason = "bypass"
            elif r["st_amt"] is None:
                reason = "no_history"
            elif r["st_amt"] >= r["min_ol"]:
                reason = "overdue_limit"
            else:
                reason = "within_limit"
            if reason != "overdue_limit" and reason != "unknown_party" and amt > 0:
                st["e"] += amt
        elif t in ("Purchase Order", "Purchase Invoice"):
            k, hk, lim, base, role = ("po", "hpo", "p_climit", "po_total", "is_cc") if t == "Purchase Order" else ("pi", "hpi", "p_blimit", "direct_billing", "is_oc")
            total = None if (r[base] is None and not st[hk]) else (r[base] or Decimal(0)) + st[k]
            if supplier_trace is not None and not blank:
                supplier_trace[r["event_id"]] = total if r["supp_known"] else None
            if blank or not r["supp_known"]:
                reason = "unknown_party"
            elif r[lim] is None:
                reason = "no_limit"
            elif r[role]:
                reason = "bypass"
            elif total is None:
                reason = "no_history"
            elif total >= r[lim]:
                reason = "credit_limit" if t == "Purchase Order" else "billing_limit"
            else:
                reason = "within_limit"
            weight = r["line_weight"] if t == "Purchase Invoice" else 1
            if reason not in ("credit_limit", "billing_limit", "unknown_party") and weight:
                st[k] += amt * weight
                st[hk] = True
        else:
            reason = "not_gated"
        out[r["event_id"]] = reason
    return out


def test_replay_matches_brute_force_fold(spark, folder):
    facts = snapshot_facts(folder)
    expected = brute_force_replay(facts, lambda r: (r["submitted_at"], r["doc_type"], r["doc_id"], r["event_id"]))
    got = {r.event_id: r.reason for r in RP.replay(Ledger.load(spark, folder), AS_OF).collect()}
    assert got == expected


@pytest.mark.parametrize(("orders", "reasons"), [([None, None], ["no_history", "billing_limit", "billing_limit"]), (["PO-1", "PO-2"], ["no_history"] * 3)])
def test_a_purchase_invoice_counts_once_for_each_line_without_an_order(spark, orders, reasons):
    submissions = [{"doc_type": "Purchase Invoice", "doc_id": f"PI-{i}", "party_id": "S", "amount": 60} for i in range(3)]
    lines = [{"doc_id": f"PI-{i}", "idx": j, "purchase_order": o} for i in range(3) for j, o in enumerate(orders)]
    led = ledger(spark, suppliers=[{"supplier_id": "S", "billing_limit": 100}], submissions=submissions, purchase_invoice_items=lines)
    assert [r.reason for r in RP.replay(led, AS_OF).orderBy("event_id").collect()] == reasons


def test_replay_reports_match_brute_force(spark, folder):
    facts = snapshot_facts(folder)
    def key(r):
        return (r["submitted_at"], r["doc_type"], r["doc_id"], r["event_id"])

    trace = {}
    replayed = brute_force_replay(facts, key, trace=trace)
    snapshot = brute_force_replay(facts, key, carry=False)
    led = Ledger.load(spark, folder)
    got = {r.event_id: (r.snapshot_reason, r.replay_reason) for r in RP.replay_vs_snapshot(led, AS_OF).collect()}
    assert got == {e: (snapshot[e], replayed[e]) for e in replayed if snapshot[e] != replayed[e]}
    got = {r.event_id: r.available_before for r in RP.replay_exposure_trace(led, AS_OF).collect()}
    assert got == trace
    blocking = {"credit_limit", "overdue_limit", "billing_limit", "unknown_party"}
    first, passed = {}, {}
    for r in sorted(facts, key=key):
        p = r["party_id"]
        if p is None or p == "" or p in first:
            continue
        if replayed[r["event_id"]] in blocking:
            first[p] = (r["event_id"], replayed[r["event_id"]], passed.get(p, 0))
        else:
            passed[p] = passed.get(p, 0) + 1
    got = {r.party_id: (r.first_blocked_event, r.reason, r.allowed_before) for r in RP.first_block_per_party(led, AS_OF).collect()}
    assert got == first
    supplier_trace = {}
    brute_force_replay(facts, key, supplier_trace=supplier_trace)
    got = {r.event_id: r.total_before for r in RP.replay_supplier_trace(led, AS_OF).collect()}
    assert got == supplier_trace


def test_single_submission_parties_get_the_snapshot_decision(spark, folder):
    led = Ledger.load(spark, folder)
    rows = RP.replay_rows(led, AS_OF)
    lone = rows.groupBy("fold_side", "party_id").count().filter("count = 1").select("fold_side", "party_id")
    diff = rows.join(lone, ["fold_side", "party_id"]).filter(F.col("reason") != F.col("snap_reason"))
    assert diff.count() == 0


def split_by_arrival(folder, parts):
    """Copy the submissions into ``parts`` files in arrival order."""
    table = pq.read_table(f"{folder}/submissions.parquet").sort_by([("received_at", "ascending"), ("event_id", "ascending")])
    src = tempfile.mkdtemp(prefix="arrivals-")
    size = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = f"{src}/part-{i:03d}.parquet"
        paths.append((path, table.slice(i * size, size)))
    return src, paths


def ledger_of_folders(folder, names, parts=3):
    """Copy a ledger with the tables in ``names`` stored as folders of several files."""
    copy = tempfile.mkdtemp(prefix="folders-")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)
        if name.removesuffix(".parquet") not in names:
            shutil.copy(path, copy)
            continue
        os.mkdir(f"{copy}/{name}")
        table = pq.read_table(path)
        size = math.ceil(table.num_rows / parts)
        for i in range(parts):
            pq.write_table(table.slice(i * size, size), f"{copy}/{name}/part-{i}.parquet")
    return copy


def test_submissions_stream_from_a_folder_of_files(spark, folder):
    got = streams.stream_submissions(spark, ledger_of_folders(folder, ["submissions"]))
    assert {r.event_id for r in got.collect()} == {r.event_id for r in Ledger.load(spark, folder).submissions.collect()}


def test_stream_equals_arrival_order_replay_across_a_restart(spark, folder):
    src, paths = split_by_arrival(folder, 6)
    out = tempfile.mkdtemp(prefix="stream-")
    for path, part in paths[:3]:
        pq.write_table(part, path)
    streams.stream_submissions(spark, folder, out=out, source=src, max_files=1)
    for path, part in paths[3:]:
        pq.write_table(part, path)
    got = streams.stream_submissions(spark, folder, out=out, source=src, max_files=2)
    want = RP.replay_rows(Ledger.load(spark, folder), AS_OF, order=RP.ORDER_BY_ARRIVAL).select(*G.DECISION_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert spark.read.parquet(f"{out}/rejections").count() == got.filter(~F.col("allowed")).count()


def test_stream_dedup_and_exposure_match_batch(spark, folder):
    src, paths = split_by_arrival(folder, 3)
    for path, part in paths:
        pq.write_table(part, path)
    out = tempfile.mkdtemp(prefix="dedup-")
    got = streams.stream_dedup_submissions(spark, folder, out=out, source=src, max_files=1)
    want = Ledger.load(spark, folder).submissions
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    exp = streams.stream_exposure_updates(spark, folder, out=tempfile.mkdtemp(prefix="exposure-"))
    batch = streams.exposure_from_versions(Ledger.load(spark, folder))
    assert exp.count() == batch.count() and exp.exceptAll(batch).count() == 0


def test_exposure_from_folders_of_versions_matches_batch(spark, folder):
    copy, out = ledger_of_folders(folder, streams.EXPOSURE_TABLES), tempfile.mkdtemp(prefix="exposure-")
    got = streams.stream_exposure_updates(spark, copy, out=out, max_files=1)
    want = streams.exposure_from_versions(Ledger.load(spark, folder))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert spark.read.parquet(f"{out}/figures").select("batch_id").distinct().count() > 2


def test_streams_keep_events_that_arrive_newest_first(spark, folder):
    src, paths = split_by_arrival(folder, 4)
    out = tempfile.mkdtemp(prefix="backfill-")
    for path, part in reversed(paths):
        pq.write_table(part, path)
        got = streams.stream_dedup_submissions(spark, folder, out=out, source=src, max_files=1)
    assert got.count() == got.select("event_id").distinct().count() == Ledger.load(spark, folder).submissions.count()


def test_decision_counts_match_batch_windows(spark, folder):
    out = tempfile.mkdtemp(prefix="counts-")
    got = streams.stream_decision_counts(spark, folder, out=out)
    decisions = streams.stream_submissions(spark, folder, out=f"{out}/screened-check")
    w = F.window("submitted_at", "1 hour")
    subs = Ledger.load(spark, folder).submissions.select("event_id", "submitted_at")
    want = (
        decisions.join(subs, "event_id")
        .groupBy(w.alias("w"), "doc_type", "reason")
        .agg(F.count(F.lit(1)).alias("decisions"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "doc_type", "reason", "decisions")
    )
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_decision_counts_from_a_folder_of_files(spark, folder):
    got = streams.stream_decision_counts(spark, ledger_of_folders(folder, ["submissions"]))
    assert got.agg(F.sum("decisions")).first()[0] == Ledger.load(spark, folder).submissions.count()


def test_rejection_waits_do_not_depend_on_batches(spark, folder):
    src, paths = split_by_arrival(folder, 3)
    out = tempfile.mkdtemp(prefix="waits-")
    for path, part in paths:
        pq.write_table(part, path)
        got = streams.stream_rejection_latency(spark, folder, out=out, source=src, max_files=1)
    decisions = spark.read.parquet(f"{out}/screened/decisions")
    waits = {}
    for r in decisions.filter(~F.col("allowed")).collect():
        waits.setdefault(r.received_at.replace(minute=0, second=0, microsecond=0), []).append((r.received_at - r.submitted_at).total_seconds())
    want = {h: (len(w), pytest.approx(statistics.median(w)), pytest.approx(max(w))) for h, w in waits.items()}
    assert {r.window_start: (r.blocked, r.median_wait, r.longest_wait) for r in got.collect()} == want


def test_rejection_waits_from_a_folder_of_files(spark, folder):
    out = tempfile.mkdtemp(prefix="waits-")
    got = streams.stream_rejection_latency(spark, ledger_of_folders(folder, ["submissions"]), out=out).agg(F.sum("blocked")).first()[0]
    assert got == spark.read.parquet(f"{out}/screened/decisions").filter(~F.col("allowed")).count() > 0


def test_heavy_parties_bounds(spark, folder):
    subs = Ledger.load(spark, folder).submissions.filter(F.col("party_id").isNotNull() & (F.col("party_id") != ""))
    n = subs.count()
    exact = {r.party_id: r["count"] for r in subs.groupBy("party_id").count().collect()}
    got = {r.party_id: r.est_count for r in A.approx_heavy_parties(subs).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.005 * n
        assert abs(est - exact[p]) <= 0.001 * n


def test_quantiles_and_distinct_bounds(spark, folder):
    led = Ledger.load(spark, folder)
    subs = led.submissions.filter(F.col("amount").isNotNull())
    amounts = {}
    for r in subs.select("doc_type", "amount").collect():
        amounts.setdefault(r.doc_type, []).append(r.amount)
    for r in A.approx_amount_quantiles(led.submissions).collect():
        vals = sorted(amounts[r.doc_type])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
    dec = G.screen(led, AS_OF, keep=("company",))
    blocked = dec.filter(~F.col("allowed") & F.col("party_id").isNotNull())
    exact = {(r.doc_type, r.company): r.n for r in blocked.groupBy("doc_type", "company").agg(F.count_distinct("party_id").alias("n")).collect()}
    got = {(r.doc_type, r.company): r.parties for r in A.approx_distinct_blocked_parties(dec).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (2 if v < 40 else 0.05 * v)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_screening_plan_stays_in_the_jvm(spark, folder):
    plan = plan_text(G.screen(Ledger.load(spark, folder), AS_OF))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, folder):
    from tradecredit.operators import exposure as E

    df = E.available_credit(Ledger.load(spark, folder), AS_OF)
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_orders" in line]
    assert scans
    for s in scans:
        schema = s.split("ReadSchema: ")[1]
        assert "owner" not in schema and "transaction_date" not in schema
