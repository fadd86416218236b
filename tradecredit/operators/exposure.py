"""Exposure: what customers owe or have on order, and what suppliers are owed.

Every sum is over current document versions and is keyed by the party link
as stored (exact text; links to unknown parties are kept, null links are
dropped). Sums are plain ``groupBy().agg(sum)``, which Spark computes with a
map-side partial aggregate, so one party holding a large share of the
documents does not make one task do all the work.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import limits as L
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import MONEY, TOTAL


def _sum_by(df: DataFrame, key: str, amount: Column, name: str, count_name: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(X.total(F.sum(amount)).alias(name), F.count(F.lit(1)).alias(count_name))
    )


# --- customer side -----------------------------------------------------------


def unpaid_invoices(ledger: Ledger) -> DataFrame:
    """Outstanding amount of submitted, unpaid sales invoices per customer."""
    inv = ledger.current("sales_invoices").filter(X.submitted() & X.unpaid())
    return _sum_by(inv, "customer_id", F.col("outstanding_amount"), "unpaid_invoices", "invoices")


def open_sales_orders(ledger: Ledger) -> DataFrame:
    """Full value of submitted sales orders not yet fully delivered."""
    so = ledger.current("sales_orders").filter(X.submitted() & X.not_fully_delivered())
    return _sum_by(so, "customer_id", F.col("grand_total"), "open_orders", "orders")


def unbilled_deliveries(ledger: Ledger) -> DataFrame:
    """Full value of submitted deliveries not yet fully billed; returns count negative."""
    dn = ledger.current("delivery_notes").filter(X.submitted() & X.not_fully_billed())
    return _sum_by(dn, "customer_id", F.col("grand_total"), "unbilled_deliveries", "deliveries")


def unallocated_advances(ledger: Ledger) -> DataFrame:
    """Unallocated customer receipts per paying party."""
    pe = ledger.current("payment_entries").filter(X.submitted() & X.customer_advance())
    return _sum_by(pe, "party_id", F.col("unallocated_amount"), "advances", "entries")


def overdue_by_due_date(ledger: Ledger, as_of: date) -> DataFrame:
    """Outstanding amount of submitted invoices due before ``as_of``."""
    inv = ledger.current("sales_invoices").filter(X.submitted() & X.unpaid() & X.past_due(as_of))
    return _sum_by(inv, "customer_id", F.col("outstanding_amount"), "overdue_amount", "invoices")


def overdue_by_status(ledger: Ledger) -> DataFrame:
    """Outstanding amount of invoices the host marked Overdue, any docstatus.

    A customer without such an invoice has no row, which the sales-invoice
    gate reads differently from a zero.
    """
    inv = ledger.current("sales_invoices").filter(X.marked_overdue())
    return _sum_by(inv, "customer_id", F.coalesce(F.col("outstanding_amount"), F.lit(0)), "overdue_amount", "invoices")


def overdue_invoice_total(ledger: Ledger) -> DataFrame:
    """Grand total (not outstanding) of invoices marked Overdue, as the report sums it."""
    inv = ledger.current("sales_invoices").filter(X.marked_overdue())
    return _sum_by(inv, "customer_id", F.col("grand_total"), "overdue_total", "invoices")


def customer_order_total(ledger: Ledger) -> DataFrame:
    """Value of every submitted sales order per customer, delivered or not."""
    so = ledger.current("sales_orders").filter(X.submitted())
    return _sum_by(so, "customer_id", F.col("grand_total"), "order_total", "orders")


def customer_figures(ledger: Ledger, as_of: date | None = None) -> DataFrame:
    """All per-customer sums in one shuffle. Without ``as_of`` nothing is past due.

    The four exposure components, the past-due amount and the status-overdue
    amount are read from one union of the current ledgers and summed by one
    ``groupBy``. Empty components are 0, except ``status_overdue`` which is
    null when the customer has no invoice marked Overdue.
    """
    zero = F.lit(None).cast(MONEY)
    cols = ["unpaid_invoices", "open_orders", "unbilled_deliveries", "advances", "overdue_amount", "status_overdue"]

    def rows(df: DataFrame, key: str, **values: Column) -> DataFrame:
        return df.select(
            F.col(key).alias("customer_id"),
            *[values.get(c, zero).cast(MONEY).alias(c) for c in cols],
            (values.get("status_flag", F.lit(False))).alias("status_flag"),
        )

    inv = ledger.current("sales_invoices").filter(X.submitted() | X.marked_overdue())
    live = X.submitted() & X.unpaid()
    invoices = rows(
        inv,
        "customer_id",
        unpaid_invoices=F.when(live, F.col("outstanding_amount")),
        overdue_amount=F.when(live & X.past_due(as_of), F.col("outstanding_amount")),
        status_overdue=F.when(X.marked_overdue(), F.coalesce(F.col("outstanding_amount"), F.lit(0))),
        status_flag=X.marked_overdue(),
    )
    orders = rows(
        ledger.current("sales_orders").filter(X.submitted() & X.not_fully_delivered()),
        "customer_id",
        open_orders=F.col("grand_total"),
    )
    deliveries = rows(
        ledger.current("delivery_notes").filter(X.submitted() & X.not_fully_billed()),
        "customer_id",
        unbilled_deliveries=F.col("grand_total"),
    )
    advances = rows(
        ledger.current("payment_entries").filter(X.submitted() & X.customer_advance()),
        "party_id",
        advances=F.col("unallocated_amount"),
    )
    union = invoices.unionByName(orders).unionByName(deliveries).unionByName(advances)
    agg = union.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.coalesce(X.total(F.sum(c)), X.zero_total()).alias(c) for c in cols[:-1]],
        F.when(F.max("status_flag"), X.total(F.sum("status_overdue"))).alias("status_overdue"),
    )
    return agg.withColumn(
        "net_exposure",
        X.total(F.col("unpaid_invoices") + F.col("open_orders") + F.col("unbilled_deliveries") - F.col("advances")),
    )


def available_credit(ledger: Ledger, as_of: date) -> DataFrame:
    """Credit left per customer and company.

    credit limit of that company − unpaid invoices − open orders − unbilled
    deliveries + unallocated advances, where the four sums span all
    companies. May be negative.
    """
    pairs = L.customer_credit_limit(ledger.customers).select("customer_id", "company", "credit_limit")
    figs = customer_figures(ledger, as_of).select(
        "customer_id", "unpaid_invoices", "open_orders", "unbilled_deliveries", "advances"
    )
    out = pairs.join(figs, "customer_id", "left")
    comps = ["unpaid_invoices", "open_orders", "unbilled_deliveries", "advances"]
    out = out.select("customer_id", "company", "credit_limit", *[F.coalesce(F.col(c), X.zero_total()).alias(c) for c in comps])
    return out.withColumn(
        "available_credit",
        X.total(
            F.col("credit_limit") - F.col("unpaid_invoices") - F.col("open_orders") - F.col("unbilled_deliveries") + F.col("advances")
        ),
    )


def breached_overdue_row(rows: Column, company: Column, overdue: Column) -> Column:
    """First (lowest idx) overdue-limit row of ``company`` that ``overdue`` reaches.

    Companies compare with two nulls equal; a blank limit counts as 0, so it is
    reached even with nothing overdue.
    """
    return F.array_min(
        F.filter(
            rows,
            lambda e: e["company"].eqNullSafe(company) & (F.coalesce(e["credit_limit"], F.lit(0).cast(MONEY)) <= overdue),
        )
    )


def overdue_limit_check(ledger: Ledger, as_of: date) -> DataFrame:
    """For each customer and company with overdue-limit rows, whether one is reached."""
    companies = F.array_distinct(F.transform("overdue_limits", lambda e: e["company"]))
    pairs = ledger.customers.select("customer_id", "overdue_limits", F.explode(companies).alias("company"))
    overdue = overdue_by_due_date(ledger, as_of).select("customer_id", "overdue_amount")
    joined = pairs.join(overdue, "customer_id", "left").withColumn(
        "overdue_amount", F.coalesce(F.col("overdue_amount"), X.zero_total())
    )
    row = breached_overdue_row(F.col("overdue_limits"), F.col("company"), F.col("overdue_amount"))
    return joined.select(
        "customer_id",
        "company",
        "overdue_amount",
        row.isNotNull().alias("breached"),
        F.when(row.isNotNull(), F.coalesce(row["credit_limit"], F.lit(0).cast(MONEY))).alias("breached_limit"),
    )


# --- supplier side -----------------------------------------------------------


def supplier_order_total(ledger: Ledger) -> DataFrame:
    """Value of every submitted purchase order per supplier, for all time."""
    po = ledger.current("purchase_orders").filter(X.submitted())
    return _sum_by(po, "supplier_id", F.col("grand_total"), "order_total", "orders")


def direct_lines(items: DataFrame) -> DataFrame:
    """Lines, and lines that name no purchase order, of each invoice that has lines. Copied lines count."""
    return items.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("purchase_order").isNull()).alias("direct_lines"),
    )


def invoice_line_weights(ledger: Ledger, also: tuple[str, ...] = ()) -> DataFrame:
    """How many times each submitted purchase invoice counts toward direct billing.

    An invoice counts once per line without a purchase order, once if it has
    no lines at all, and never when every line names an order. Copied lines
    count as lines. Line counts are aggregated per invoice before the join, so
    the join is one row to one row. ``also`` names more invoice columns to keep.
    """
    items = direct_lines(ledger.raw("purchase_invoice_items"))
    inv = ledger.current("purchase_invoices").filter(X.submitted())
    out = inv.join(items, "doc_id", "left").select(
        "doc_id",
        "supplier_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("direct_lines"), F.lit(0)).cast("bigint").alias("direct_lines"),
        "outstanding_amount",
        *also,
    )
    return out.withColumn("weight", F.when(F.col("lines") > 0, F.col("direct_lines")).otherwise(F.lit(1)).cast("bigint"))


def supplier_direct_billing(ledger: Ledger, count_once: bool = False) -> DataFrame:
    """Outstanding amount on invoices billed without an order, per supplier.

    By default an invoice counts once per qualifying line (the weight);
    ``count_once`` caps the weight at 1. Suppliers whose invoices all have
    weight 0 have no row.
    """
    w = invoice_line_weights(ledger).filter(F.col("weight") > 0)
    weight = F.least(F.col("weight"), F.lit(1)) if count_once else F.col("weight")
    return _sum_by(w, "supplier_id", F.col("outstanding_amount") * weight, "direct_billing", "invoices")


def supplier_billing_aging(ledger: Ledger, as_of: date) -> DataFrame:
    """Direct billing per supplier, split by days past the invoice's due date.

    ``direct_billing`` weighs invoices as the billing limit does;
    ``outstanding`` counts each once, which is what is owed.
    """
    w = invoice_line_weights(ledger, also=("due_date",)).filter((F.col("weight") > 0) & (F.col("outstanding_amount") != 0) & F.col("supplier_id").isNotNull())
    days = F.datediff(F.lit(as_of), "due_date")
    bucket = F.when(days <= 0, "not_due").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("90+")
    return w.groupBy("supplier_id", bucket.alias("bucket")).agg(
        X.total(F.sum(F.col("outstanding_amount") * F.col("weight"))).alias("direct_billing"),
        X.total(F.sum("outstanding_amount")).alias("outstanding"),
        F.count("*").alias("invoices"),
    )
