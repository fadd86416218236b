"""Named jobs over a folder of ledger tables.

Each job takes a ``SparkSession`` and the folder holding the ledger's Parquet
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame. Nothing
is collected to the driver; the caller decides whether to write, show or
count the result.

The snapshot date of the ledger is a parameter of every job that needs one;
``SNAPSHOT_DATE`` is the date the bundled ledgers were extracted for.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecredit.operators import analytics as A
from tradecredit.operators import backtest as B
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G
from tradecredit.operators import limits as L
from tradecredit.operators import queues as Q
from tradecredit.operators import receivables as V
from tradecredit.operators import replay as RP
from tradecredit.operators import report as R
from tradecredit.sources.ledger import Ledger

SNAPSHOT_DATE = date(2026, 7, 1)
# A past instant used to explain earlier decisions.
AUDIT_INSTANT = datetime(2025, 12, 31, tzinfo=timezone.utc)
# Month ends covered by the exposure history.
HISTORY_START = date(2023, 1, 31)
HISTORY_END = date(2026, 6, 30)


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.load(spark, folder)


# --- limits and roles --------------------------------------------------------


def customer_credit_limit(spark: SparkSession, folder: str) -> DataFrame:
    return L.customer_credit_limit(_ledger(spark, folder).customers)


def customer_overdue_limits(spark: SparkSession, folder: str) -> DataFrame:
    return L.customer_overdue_limits(_ledger(spark, folder).customers)


def supplier_limits(spark: SparkSession, folder: str) -> DataFrame:
    return L.supplier_limits(_ledger(spark, folder).suppliers)


def controller_users(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return L.controller_users(led.raw("user_roles"), led.raw("account_settings"))


# --- exposure sums -----------------------------------------------------------


def unpaid_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return E.unpaid_invoices(_ledger(spark, folder))


def open_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    return E.open_sales_orders(_ledger(spark, folder))


def unbilled_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return E.unbilled_deliveries(_ledger(spark, folder))


def unallocated_advances(spark: SparkSession, folder: str) -> DataFrame:
    return E.unallocated_advances(_ledger(spark, folder))


def overdue_by_due_date(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return E.overdue_by_due_date(_ledger(spark, folder), as_of)


def overdue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return E.overdue_by_status(_ledger(spark, folder))


def overdue_invoice_total(spark: SparkSession, folder: str) -> DataFrame:
    return E.overdue_invoice_total(_ledger(spark, folder))


def customer_order_total(spark: SparkSession, folder: str) -> DataFrame:
    return E.customer_order_total(_ledger(spark, folder))


def supplier_order_total(spark: SparkSession, folder: str) -> DataFrame:
    return E.supplier_order_total(_ledger(spark, folder))


def invoice_line_weights(spark: SparkSession, folder: str) -> DataFrame:
    return E.invoice_line_weights(_ledger(spark, folder)).drop("outstanding_amount")


def supplier_direct_billing(spark: SparkSession, folder: str) -> DataFrame:
    return E.supplier_direct_billing(_ledger(spark, folder))


def supplier_direct_billing_count_once(spark: SparkSession, folder: str) -> DataFrame:
    return E.supplier_direct_billing(_ledger(spark, folder), count_once=True)


def supplier_billing_aging(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return E.supplier_billing_aging(_ledger(spark, folder), as_of)


def available_credit(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return E.available_credit(_ledger(spark, folder), as_of)


def overdue_limit_check(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return E.overdue_limit_check(_ledger(spark, folder), as_of)


# --- gates and screening -----------------------------------------------------


def sales_order_gate(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.gate(_ledger(spark, folder), as_of, G.SALES_ORDER)


def delivery_note_gate(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.gate(_ledger(spark, folder), as_of, G.DELIVERY_NOTE)


def sales_invoice_gate(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.gate(_ledger(spark, folder), as_of, G.SALES_INVOICE)


def purchase_order_gate(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.gate(_ledger(spark, folder), as_of, G.PURCHASE_ORDER)


def purchase_invoice_gate(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.gate(_ledger(spark, folder), as_of, G.PURCHASE_INVOICE)


def screen_decisions(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    """All five gates over every submission event, against one snapshot (not written)."""
    return G.screen(_ledger(spark, folder), as_of)


def screen_submissions_as_shipped(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.screen(_ledger(spark, folder), as_of, G.SHIPPED_GATES)


def rejection_notices(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.rejection_notices(screen_decisions(spark, folder, as_of))


def decision_summary(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    """Decision counts and document value per document type and reason."""
    dec = G.screen(_ledger(spark, folder), as_of, keep=("amount",))
    return dec.groupBy("doc_type", "reason").agg(
        F.first("allowed").alias("allowed"),
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum(F.coalesce(F.col("amount"), F.lit(0))), F.lit(0)).cast("decimal(38,4)").alias("amount_total"),
    )


# --- report ------------------------------------------------------------------


def overdue_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.overdue_report(_ledger(spark, folder))


def overdue_report_count_once(spark: SparkSession, folder: str) -> DataFrame:
    return R.overdue_report(_ledger(spark, folder), count_once=True)


def overdue_report_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return R.overdue_report(_ledger(spark, folder), by_company=True)


def overdue_report_for_name(spark: SparkSession, folder: str, customer_name: str | None = None) -> DataFrame:
    return R.overdue_report(_ledger(spark, folder), customer_name=customer_name)


# --- analytics ---------------------------------------------------------------


def customer_exposure_summary(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.customer_exposure_summary(_ledger(spark, folder), as_of)


def most_overdrawn_customers(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.most_overdrawn_customers(_ledger(spark, folder), as_of)


def supplier_commitment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.supplier_commitment_summary(_ledger(spark, folder))


def supplier_headroom_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.supplier_headroom_ranking(_ledger(spark, folder))


def overdue_three_ways(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.overdue_three_ways(_ledger(spark, folder), as_of)


def overdue_aging(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.overdue_aging(_ledger(spark, folder), as_of)


def monthly_exposure_history(
    spark: SparkSession, folder: str, first_month_end: date = HISTORY_START, last_month_end: date = HISTORY_END
) -> DataFrame:
    return A.monthly_exposure_history(_ledger(spark, folder), first_month_end, last_month_end)


def available_credit_at(spark: SparkSession, folder: str, at: datetime = AUDIT_INSTANT, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return E.available_credit(_ledger(spark, folder).at(at), as_of)


def minimal_credit_limit(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.minimal_credit_limit(_ledger(spark, folder), as_of)


def limit_config_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.limit_config_audit(_ledger(spark, folder).customers)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return A.orphan_references(_ledger(spark, folder))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_customers(_ledger(spark, folder))


def unbacked_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.unbacked_invoice_lines(_ledger(spark, folder))


def allocate_advances(spark: SparkSession, folder: str) -> DataFrame:
    return V.allocate_advances(_ledger(spark, folder))


def customer_payment_record(spark: SparkSession, folder: str) -> DataFrame:
    return V.customer_payment_record(_ledger(spark, folder))


def payment_survival(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return V.payment_survival(_ledger(spark, folder), as_of)


def cash_forecast(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return V.cash_forecast(_ledger(spark, folder), as_of)


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    return V.customer_statements(_ledger(spark, folder))


def queue_credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    return Q.queue_credit_limits(_ledger(spark, folder))


def split_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Q.split_orders(_ledger(spark, folder))


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.near_duplicate_customers(_ledger(spark, folder))


def duplicate_supplier_bills(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_supplier_bills(_ledger(spark, folder))


def backtest_sales_gates(spark: SparkSession, folder: str) -> DataFrame:
    return B.backtest_sales_gates(_ledger(spark, folder))


def version_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.version_stats(_ledger(spark, folder))


def customer_overdue_risk(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.customer_overdue_risk(_ledger(spark, folder), as_of)


# --- screening reports ---------------------------------------------------------


def _decisions(spark: SparkSession, folder: str, as_of: date, keep: tuple[str, ...]) -> DataFrame:
    return G.screen(_ledger(spark, folder), as_of, keep=keep)


def blocked_amount_by_company(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.blocked_amount_by_company(_decisions(spark, folder, as_of, ("company", "amount")))


def party_block_rates(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.party_block_rates(_decisions(spark, folder, as_of, ()))


def blocked_by_user(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.blocked_by_user(_decisions(spark, folder, as_of, ("user_id",)))


def repeated_submissions(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.repeated_submissions(_decisions(spark, folder, as_of, ("submitted_at",)))


def bypass_audit(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return G.bypass_audit(_ledger(spark, folder), as_of)


def approx_distinct_blocked_parties(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return A.approx_distinct_blocked_parties(_decisions(spark, folder, as_of, ("company",)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_amount_quantiles(_ledger(spark, folder).submissions)


# --- replay --------------------------------------------------------------------


def replay_submissions(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return RP.replay(_ledger(spark, folder), as_of)


def replay_vs_snapshot(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return RP.replay_vs_snapshot(_ledger(spark, folder), as_of)


def replay_exposure_trace(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return RP.replay_exposure_trace(_ledger(spark, folder), as_of)


def first_block_per_party(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return RP.first_block_per_party(_ledger(spark, folder), as_of)


def approx_heavy_parties(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_heavy_parties(_ledger(spark, folder).submissions)


def late_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_submissions(_ledger(spark, folder).submissions)


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of the six document tables in one shape, with the columns the gates read."""
    led = _ledger(spark, folder)
    none = {"string": F.lit(None).cast("string"), "money": F.lit(None).cast("decimal(18,4)"), "double": F.lit(None).cast("double"), "date": F.lit(None).cast("date")}
    shapes = {
        "sales_orders": dict(party="customer_id", amount="grand_total", done="per_delivered"),
        "delivery_notes": dict(party="customer_id", amount="grand_total", done="per_billed"),
        "sales_invoices": dict(party="customer_id", amount="grand_total", outstanding="outstanding_amount", due="due_date"),
        "payment_entries": dict(party="party_id", amount="paid_amount", unallocated="unallocated_amount", ptype="party_type", pay="payment_type"),
        "purchase_orders": dict(party="supplier_id", amount="grand_total"),
        "purchase_invoices": dict(party="supplier_id", amount="grand_total", outstanding="outstanding_amount", due="due_date"),
    }
    out = None
    for t, m in shapes.items():
        df = led.current(t)
        part = df.select(
            F.lit(t).alias("doc_table"),
            "doc_id",
            F.col(m["party"]).alias("party_id"),
            F.col("party_type") if "ptype" in m else none["string"].alias("party_type"),
            "company",
            "docstatus",
            F.col("status") if "status" in df.columns else none["string"].alias("status"),
            F.col(m["amount"]).alias("amount"),
            F.col(m["outstanding"]).alias("outstanding_amount") if "outstanding" in m else none["money"].alias("outstanding_amount"),
            F.col(m["unallocated"]).alias("unallocated_amount") if "unallocated" in m else none["money"].alias("unallocated_amount"),
            F.col(m["pay"]).alias("payment_type") if "pay" in m else none["string"].alias("payment_type"),
            F.col(m["done"]).alias("per_done") if "done" in m else none["double"].alias("per_done"),
            F.col(m["due"]).alias("due_date") if "due" in m else none["date"].alias("due_date"),
            "modified",
        )
        out = part if out is None else out.unionByName(part)
    return out


def replay_supplier_trace(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    return RP.replay_supplier_trace(_ledger(spark, folder), as_of)
