"""What the sales gates would have decided for documents already submitted.

Every stored version counts from the moment it was saved until the next
version of its document. Both moments change the customer's figures, so the
figures at any instant are running sums over those changes. One pass over
range chunks gives every document the figures just before its submission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import gates as G
from tradecredit.operators import ranks as RK
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import MONEY, TOTAL

FIGURES = ("exposure", "overdue_amount", "status_overdue", "marked")
DAY = 86_400_000_000
JUDGED = {"sales_orders": G.SALES_ORDER, "delivery_notes": G.DELIVERY_NOTE, "sales_invoices": G.SALES_INVOICE}


def figure_changes(ledger: Ledger) -> DataFrame:
    """``(party_id, at, *FIGURES)``: by how much each version changes its customer's figures, and when.

    ``at`` is in microseconds; a change shows to documents submitted after it.
    """

    def spans(table: str, party: str, live: Column, start: Column = F.unix_micros("modified"), **figures: Column) -> DataFrame:
        until = F.unix_micros(F.lead("modified").over(Window.partitionBy("doc_id").orderBy("modified")))
        versions = ledger.raw(table).withColumn("until", until).filter(live & ~X.blank(F.col(party)))
        return versions.select(
            F.col(party).alias("party_id"), start.alias("start"), "until", *[figures.get(f, F.lit(0)).cast(TOTAL).alias(f) for f in FIGURES]
        ).filter("until IS NULL OR until > start")  # also leaves out all but one of several copies

    owed = X.submitted() & X.unpaid()
    # Overdue from the first instant of the day after the due date.
    overdue_from = F.greatest(F.unix_micros("modified"), (F.unix_date("due_date").cast("bigint") + 1) * DAY - 1)
    parts = [
        spans("sales_orders", "customer_id", X.submitted() & X.not_fully_delivered(), exposure=F.col("grand_total")),
        spans("delivery_notes", "customer_id", X.submitted() & X.not_fully_billed(), exposure=F.col("grand_total")),
        spans("payment_entries", "party_id", X.submitted() & X.customer_advance(), exposure=-F.col("unallocated_amount")),
        spans("sales_invoices", "customer_id", owed, exposure=F.col("outstanding_amount")),
        spans("sales_invoices", "customer_id", owed & F.col("due_date").isNotNull(), overdue_from, overdue_amount=F.col("outstanding_amount")),
        spans("sales_invoices", "customer_id", X.marked_overdue(), status_overdue=F.col("outstanding_amount"), marked=F.lit(1)),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    begins = rows.select("party_id", F.col("start").alias("at"), *FIGURES)
    ends = rows.filter("until IS NOT NULL").select("party_id", F.col("until").alias("at"), *[X.total(-F.col(f)).alias(f) for f in FIGURES])
    return begins.unionByName(ends)


def first_submissions(ledger: Ledger) -> DataFrame:
    """Sales documents as they stood when first submitted."""
    out = None
    for table, doc_type in JUDGED.items():
        as_submitted = F.min_by(F.struct(F.col("customer_id").alias("party_id"), "company", F.col("grand_total").cast(MONEY).alias("amount")), "modified")
        part = ledger.raw(table).filter(X.submitted()).groupBy("doc_id").agg(as_submitted.alias("doc"), F.min("modified").alias("submitted_at"))
        part = part.select(F.lit(doc_type).alias("doc_type"), "doc_id", "doc.*", "submitted_at")
        out = part if out is None else out.unionByName(part)
    return out


def backtest_sales_gates(ledger: Ledger) -> DataFrame:
    """The sales gates' decision on every document, at its own moment of submission.

    Limits are those stored now, and nobody holds a bypass role. Documents the
    gates would have blocked still count for later ones.
    """
    chunks = int(ledger.customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = first_submissions(ledger)
    blank = X.blank(F.col("party_id"))
    zeros = {f: X.zero_total() for f in FIGURES}
    asked = docs.filter(~blank).select("party_id", F.unix_micros("submitted_at").alias("at"), F.struct(*docs.columns).alias("doc")).withColumns(zeros)
    timeline = figure_changes(ledger).unionByName(asked, allowMissingColumns=True)
    known = RK.running_sums(timeline, "party_id", ("at",), FIGURES, chunks, before=True).filter("doc IS NOT NULL").select("doc.*", *FIGURES)
    limits = ledger.customers.select(F.col("customer_id").alias("party_id"), F.lit(True).alias("known"), "credit_limits", "overdue_limits")
    facts = known.join(limits, "party_id", "left").unionByName(docs.filter(blank).withColumns(zeros), allowMissingColumns=True)
    facts = facts.withColumns({"known": F.coalesce("known", F.lit(False)), "status_overdue": F.when(F.col("marked") > 0, F.col("status_overdue"))})
    return G.decide(facts, G.CUSTOMER_SIDE, skip_roles=True).select(*docs.columns[:2], "party_id", "company", "amount", "submitted_at", "allowed", "reason", "measured", "threshold")
