"""Reports built on the exposure sums, the limits and the screening decisions.

Everything here is composed from grouped sums, joins on party keys and array
functions over the limit rows on the customer master; top-k lists use
``orderBy().limit()``, which Spark runs as a per-partition top-k followed by
a merge of at most k rows per partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G
from tradecredit.operators import limits as L
from tradecredit.operators import ranks as RK
from tradecredit.operators.components import component_ids
from tradecredit.operators.dominance import dominance_counts
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import DOCUMENT_TABLES, MONEY, PARTY_COLUMN, TOTAL


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with their 1-based position as ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- customers -----------------------------------------------------------------


def customer_exposure_summary(ledger: Ledger, as_of: date) -> DataFrame:
    """One wide row per customer: exposure components, overdue figures, limit row counts."""
    figs = E.customer_figures(ledger, as_of)
    cust = ledger.customers.select(
        "customer_id",
        L.row_count(F.col("credit_limits")).cast("int").alias("credit_limit_rows"),
        L.row_count(F.col("overdue_limits")).cast("int").alias("overdue_limit_rows"),
    )
    out = cust.join(figs, "customer_id", "left")
    z = X.zero_total()
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c), z).alias(c) for c in ("unpaid_invoices", "open_orders", "unbilled_deliveries", "advances", "net_exposure", "overdue_amount")],
        F.coalesce(F.col("status_overdue"), z).alias("status_overdue"),
        "credit_limit_rows",
        "overdue_limit_rows",
    )


def most_overdrawn_customers(ledger: Ledger, as_of: date, k: int = 100) -> DataFrame:
    """The ``k`` customer-company pairs with the least available credit."""
    avail = E.available_credit(ledger, as_of)
    order = [F.col("available_credit").asc(), F.col("customer_id").asc(), F.col("company").asc()]
    return _ranked(avail, order, k).select("rank", "customer_id", "company", "credit_limit", "available_credit")


def overdue_three_ways(ledger: Ledger, as_of: date) -> DataFrame:
    """The three readings of "overdue" side by side, from one pass over invoices.

    ``by_due_date``: submitted, unpaid and past due at ``as_of``;
    ``by_status``: outstanding of invoices marked Overdue, any docstatus;
    ``status_grand_total``: grand total of those same invoices.
    """
    inv = ledger.current("sales_invoices").filter(F.col("customer_id").isNotNull())
    due = X.submitted() & X.unpaid() & X.past_due(as_of)
    marked = X.marked_overdue()
    agg = inv.filter(due | marked).groupBy("customer_id").agg(
        X.total(F.sum(F.when(due, F.col("outstanding_amount")))).alias("by_due_date"),
        F.when(F.max(marked), X.total(F.sum(F.when(marked, F.coalesce(F.col("outstanding_amount"), F.lit(0)))))).alias("by_status"),
        F.when(F.max(marked), X.total(F.sum(F.when(marked, F.col("grand_total"))))).alias("status_grand_total"),
    )
    a, b, c = F.col("by_due_date"), F.col("by_status"), F.col("status_grand_total")
    same = a.isNotNull() & b.isNotNull() & c.isNotNull() & (a == b) & (b == c)
    return agg.withColumn("differs", ~same)


def overdue_aging(ledger: Ledger, as_of: date) -> DataFrame:
    """Past-due outstanding amount per customer by days overdue."""
    inv = ledger.current("sales_invoices").filter(
        X.submitted() & X.unpaid() & X.past_due(as_of) & F.col("customer_id").isNotNull()
    )
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = (
        F.when(days <= 30, F.lit("1-30")).when(days <= 60, F.lit("31-60")).when(days <= 90, F.lit("61-90")).otherwise(F.lit("90+"))
    )
    return inv.groupBy("customer_id", bucket.alias("bucket")).agg(
        X.total(F.sum("outstanding_amount")).alias("outstanding"), F.count(F.lit(1)).alias("invoices")
    )


def monthly_exposure_history(ledger: Ledger, first_month_end: date, last_month_end: date) -> DataFrame:
    """Each customer's unpaid and past-due invoice amounts at every month end.

    Each stored invoice version is current from its ``modified`` until the
    next version of the same document. A version is expanded only to the month
    ends at which it is current, so the work is proportional to the number of
    (document, month) pairs the report describes, never to versions × months.
    A month end M sees versions saved up to M 23:59:59.999999 UTC, i.e. before
    the first instant of the next month.
    """
    raw = ledger.raw("sales_invoices").dropDuplicates(["doc_id", "modified"])
    w = Window.partitionBy("doc_id").orderBy("modified")
    v = raw.withColumn("next_modified", F.lead("modified").over(w))
    lo = F.lit(first_month_end) + F.expr("INTERVAL 1 DAY")
    hi = F.lit(last_month_end) + F.expr("INTERVAL 1 DAY")
    first_cut = F.add_months(F.trunc(X.utc_date(F.col("modified")), "MM"), 1)
    last_cut = F.coalesce(F.trunc(X.utc_date(F.col("next_modified")), "MM"), hi)
    start = F.greatest(first_cut, lo.cast("date"))
    end = F.least(last_cut, hi.cast("date"))
    live = v.filter(X.submitted() & X.unpaid() & F.col("customer_id").isNotNull())
    live = live.filter(start <= end).select(
        "customer_id",
        "outstanding_amount",
        "due_date",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("cut"),
    )
    month_end = F.date_sub(F.col("cut"), 1)
    out = live.groupBy(month_end.alias("month_end"), "customer_id").agg(
        X.total(F.sum("outstanding_amount")).alias("unpaid"),
        F.coalesce(X.total(F.sum(F.when(F.col("due_date") < month_end, F.col("outstanding_amount")))), X.zero_total()).alias("overdue"),
    )
    return out.filter(F.col("unpaid") > 0)


def minimal_credit_limit(ledger: Ledger, as_of: date) -> DataFrame:
    """Smallest limit at which every waiting sales order of a customer and company passes.

    Each order is judged alone against the snapshot: it passes when its
    amount is at most limit − exposure, so the limit needed is exposure plus
    the largest order.
    """
    subs = ledger.submissions.filter(
        (F.col("doc_type") == G.SALES_ORDER) & ~X.blank(F.col("party_id")) & F.col("company").isNotNull()
    )
    waiting = subs.groupBy("party_id", "company").agg(
        F.max(F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))).alias("largest_order")
    )
    figs = E.customer_figures(ledger, as_of).select(F.col("customer_id").alias("party_id"), "net_exposure")
    cust = ledger.customers.select(F.col("customer_id").alias("party_id"), "credit_limits")
    out = waiting.join(figs, "party_id", "left").join(cust, "party_id", "left")
    exposure = F.coalesce(F.col("net_exposure"), X.zero_total())
    current = L.credit_limit_for(F.col("credit_limits"), F.col("company"))
    return out.select(
        "party_id",
        "company",
        exposure.alias("exposure"),
        "largest_order",
        X.total(exposure + F.col("largest_order")).alias("needed_limit"),
        current.alias("current_limit"),
        X.total(exposure + F.col("largest_order") - current).alias("shortfall"),
    )


def limit_config_audit(customers: DataFrame) -> DataFrame:
    """Customers whose limit rows are set up in ways that make the gates surprising."""
    lists = [F.coalesce(F.col(c), F.array()) for c in ("credit_limits", "overdue_limits")]

    def duplicate_company(rows: Column) -> Column:
        named = F.transform(F.filter(rows, lambda e: e["company"].isNotNull()), lambda e: e["company"])
        return F.size(named) > F.size(F.array_distinct(named))

    def any_row(rows: Column, pred) -> Column:
        return F.exists(rows, pred)

    def padded(e: Column) -> Column:
        return e["company"] != F.regexp_replace(e["company"], r"^\s+|\s+$", "")

    checks = {
        "duplicate_company": duplicate_company(lists[0]) | duplicate_company(lists[1]),
        "null_company": any_row(lists[0], lambda e: e["company"].isNull()) | any_row(lists[1], lambda e: e["company"].isNull()),
        "padded_company": any_row(lists[0], padded) | any_row(lists[1], padded),
        "null_limit": any_row(lists[0], lambda e: e["credit_limit"].isNull()) | any_row(lists[1], lambda e: e["credit_limit"].isNull()),
        "zero_overdue_limit": any_row(lists[1], lambda e: e["credit_limit"] == 0),
    }
    issues = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in sorted(checks.items())]))
    out = customers.select(
        "customer_id",
        issues.alias("issues"),
        (F.size(lists[0]) + F.size(lists[1])).cast("int").alias("elements"),
    )
    return out.filter(F.size("issues") > 0)


# --- suppliers -----------------------------------------------------------------


def supplier_commitment_summary(ledger: Ledger) -> DataFrame:
    """Per supplier: order total and direct billing beside their caps, with headroom."""
    lim = L.supplier_limits(ledger.suppliers)
    out = lim.join(E.supplier_order_total(ledger).select("supplier_id", "order_total"), "supplier_id", "left").join(
        E.supplier_direct_billing(ledger).select("supplier_id", "direct_billing"), "supplier_id", "left"
    )
    return out.select(
        "supplier_id",
        "credit_limit",
        "billing_limit",
        "order_total",
        "direct_billing",
        X.total(F.col("credit_limit") - F.col("order_total")).alias("order_headroom"),
        X.total(F.col("billing_limit") - F.col("direct_billing")).alias("billing_headroom"),
        F.coalesce(F.col("order_total") >= F.col("credit_limit"), F.lit(False)).alias("order_blocked"),
        F.coalesce(F.col("direct_billing") >= F.col("billing_limit"), F.lit(False)).alias("billing_blocked"),
    )


def supplier_headroom_ranking(ledger: Ledger, k: int = 50) -> DataFrame:
    """The ``k`` suppliers closest to, or past, their purchase-order cap."""
    s = supplier_commitment_summary(ledger).filter(F.col("order_headroom").isNotNull())
    order = [F.col("order_headroom").asc(), F.col("supplier_id").asc()]
    return _ranked(s, order, k).select("rank", "supplier_id", "credit_limit", "order_total", "order_headroom")


# --- ledger hygiene ------------------------------------------------------------


def orphan_references(ledger: Ledger) -> DataFrame:
    """Party links that do not resolve to a master record, counted by source and fault.

    Faults: ``null``, ``empty``, ``near`` (matches an id only after trimming
    outer white space and ignoring case) and ``unknown``. All links are
    resolved with one join on ``(side, normalised id)`` against the masters,
    grouped so each normalised id carries the exact ids it stands for.
    """
    def norm(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    links = []
    for t in ("sales_orders", "delivery_notes", "sales_invoices", "purchase_orders", "purchase_invoices"):
        side = "supplier" if t.startswith("purchase") else "customer"
        links.append(
            ledger.current(t).select(F.lit(t).alias("source"), F.lit(side).alias("side"), F.col(PARTY_COLUMN[t]).alias("link"))
        )
    subs = ledger.submissions.select(
        F.lit("submissions").alias("source"), G.side_of(F.col("doc_type")).alias("side"), F.col("party_id").alias("link")
    ).filter(F.col("side").isNotNull())
    links.append(subs)
    allv = links[0]
    for d in links[1:]:
        allv = allv.unionByName(d)
    # One row per distinct link, so a busy party is joined once per source.
    allv = allv.groupBy("source", "side", "link").agg(F.count("*").alias("links"))
    masters = (
        ledger.customers.select(F.lit("customer").alias("side"), F.col("customer_id").alias("id"))
        .unionByName(ledger.suppliers.select(F.lit("supplier").alias("side"), F.col("supplier_id").alias("id")))
        .groupBy("side", norm(F.col("id")).alias("key"))
        .agg(F.collect_set("id").alias("ids"))
    )
    # Null and empty links are classed without a join, so a large share of
    # blank links never lands on one join partition.
    blank = allv.filter(X.blank(F.col("link"))).select(
        "source", F.when(F.col("link").isNull(), F.lit("null")).otherwise(F.lit("empty")).alias("fault"), "links"
    )
    joined = allv.filter(~X.blank(F.col("link"))).withColumn("key", norm(F.col("link"))).join(masters, ["side", "key"], "left")
    fault = (
        F.when(F.coalesce(F.array_contains(F.col("ids"), F.col("link")), F.lit(False)), F.lit(None))
        .when(F.col("ids").isNotNull(), F.lit("near"))
        .otherwise(F.lit("unknown"))
    )
    linked = joined.select("source", fault.alias("fault"), "links").filter(F.col("fault").isNotNull())
    return linked.unionByName(blank).groupBy("source", "fault").agg(F.sum("links").alias("links"))


def customer_names(ledger: Ledger) -> DataFrame:
    """Customers' names in lower case with white space trimmed and collapsed; empty ones are left out."""
    name = F.trim(F.regexp_replace(F.lower("customer_name"), r"(?U)\s+", " "))
    return ledger.customers.select("customer_id", name.alias("name")).filter("name != ''")


def joint_positions(named: DataFrame, ledger: Ledger, key: str, *more: Column) -> DataFrame:
    """The customers that ``named(customer_id, <key>)`` puts together, with the sums of their limits and exposure."""
    limits = L.customer_credit_limit(ledger.customers).groupBy("customer_id").agg(F.sum("credit_limit").alias("credit_limit"))
    figures = E.customer_figures(ledger).select("customer_id", "net_exposure")
    return named.join(limits, "customer_id", "left").join(figures, "customer_id", "left").groupBy(key).agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.coalesce(X.total(F.sum("credit_limit")), X.zero_total()).alias("credit_limit"),
        F.coalesce(X.total(F.sum("net_exposure")), X.zero_total()).alias("exposure"),
        *more,
    )


def near_duplicate_customers(ledger: Ledger) -> DataFrame:
    """Groups of customers whose names are one character apart, directly or through others.

    Two names are one replacement apart if they are equal without the
    character at one place, and one insertion apart if one equals the other
    without some character. Both are plain equalities, so no pairs are compared.
    """
    named = customer_names(ledger)
    names = named.select("name").distinct()
    place = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place")
    shorter = names.select("name", place).withColumn("rest", F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)")))
    # All names with one rest and place are close, so a link from each to the first is enough.
    firsts = shorter.groupBy("rest", "place").agg(F.min("name").alias("first"), F.count("*").alias("n")).filter("n > 1")
    replaced = shorter.join(firsts, ["rest", "place"]).select(F.col("name").alias("a"), F.col("first").alias("b"))
    inserted = shorter.join(names.select(F.col("name").alias("rest")), "rest").select(F.col("name").alias("a"), F.col("rest").alias("b"))
    groups = component_ids(replaced.union(inserted)).toDF("name", "group")
    groups = groups.union(groups.select("group", "group").distinct())
    joint = joint_positions(named.join(groups, "name"), ledger, "group", F.array_sort(F.collect_set("name")).alias("names"))
    return joint.select(F.get("customer_ids", F.lit(0)).alias("first_id"), "names", "customer_ids", "credit_limit", "exposure")


def duplicate_supplier_bills(ledger: Ledger) -> DataFrame:
    """Bills that a supplier's invoices name more than once, whatever their case and punctuation."""
    bill = F.trim(F.regexp_replace(F.lower("bill_no"), r"[^\p{L}\p{Nd}]+", " "))
    invoices = ledger.current("purchase_invoices").filter(X.submitted() & (F.col("is_return") == 0) & ~X.blank(F.col("supplier_id")))
    entered = invoices.withColumn("bill", bill).filter("bill != ''").groupBy("supplier_id", "bill").agg(
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        (F.min("grand_total") == F.max("grand_total")).alias("same_total"),
        X.total(F.sum("grand_total")).alias("grand_total"),
        X.total(F.sum("outstanding_amount")).alias("outstanding_amount"),
    )
    return entered.filter(F.size("doc_ids") > 1)


def duplicate_customers(ledger: Ledger) -> DataFrame:
    """Names under which two or more customers are registered, with joint limits and exposure.

    Names compare in lower case with white space trimmed and collapsed. The
    gates judge each id alone, so such a customer is granted credit twice.
    """
    joint = joint_positions(customer_names(ledger), ledger, "name")
    return joint.filter(F.size("customer_ids") > 1)


def unbacked_invoice_lines(ledger: Ledger) -> DataFrame:
    """Submitted purchase invoices with lines naming an order that cannot back them.

    Such lines do not count as direct billing, so they escape the billing
    limit. Faults, first match per line: ``empty``, ``unknown_order``,
    ``not_submitted``, ``other_supplier``.
    """
    invoices = ledger.current("purchase_invoices").filter(X.submitted()).select("doc_id", "supplier_id", "outstanding_amount")
    lines = ledger.raw("purchase_invoice_items").filter(F.col("purchase_order").isNotNull())
    lines = lines.groupBy("doc_id", "purchase_order").agg(F.count("*").alias("lines"), F.sum("amount").alias("line_amount")).join(invoices, "doc_id")
    orders = ledger.current("purchase_orders").select(
        F.col("doc_id").alias("purchase_order"), F.col("docstatus").alias("order_status"), F.col("supplier_id").alias("order_supplier")
    )
    # Lines with an empty order need no join, where they would share one key.
    empty = F.col("purchase_order").rlike(r"(?U)^\s*$")
    fault = (
        F.when(F.col("order_status").isNull(), "unknown_order")
        .when(F.col("order_status") != 1, "not_submitted")
        .when(~F.coalesce(F.col("order_supplier") == F.col("supplier_id"), F.lit(False)), "other_supplier")
    )
    named = lines.filter(~empty).join(orders, "purchase_order", "left").withColumn("fault", fault).filter("fault IS NOT NULL")
    faulty = named.drop("order_status", "order_supplier").unionByName(lines.filter(empty).withColumn("fault", F.lit("empty")))
    return faulty.groupBy("doc_id", "fault", "supplier_id", "outstanding_amount").agg(
        F.sum("lines").alias("lines"), X.total(F.sum("line_amount")).alias("line_amount")
    )


def version_stats(ledger: Ledger) -> DataFrame:
    """How each document extract stores versions and copies.

    Rows equal in ``doc_id`` and ``modified`` are exact copies, so one version
    is one ``(doc_id, modified)`` group. Two grouped passes per table: by
    version, then by document, then one global row.
    """
    out = None
    for t in DOCUMENT_TABLES:
        amount = "paid_amount" if t == "payment_entries" else "grand_total"
        df = ledger.raw(t)
        versions = df.groupBy("doc_id", "modified").agg(
            F.count(F.lit(1)).alias("n"), F.first("docstatus").alias("docstatus"), F.first(amount).alias("amount")
        )
        docs = versions.groupBy("doc_id").agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.max_by("docstatus", "modified").alias("current_status"),
            F.count_distinct(F.when(F.col("docstatus") == 1, F.col("amount"))).alias("submitted_amounts"),
        )
        row = docs.agg(
            F.lit(t).alias("table_name"),
            F.sum("rows").cast("bigint").alias("rows"),
            (F.sum("rows") - F.sum("versions")).cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("versions") > 1).alias("versioned"),
            F.max("versions").cast("int").alias("max_versions"),
            F.count_if(F.col("current_status") == 2).alias("cancelled"),
            F.count_if(F.col("submitted_amounts") > 1).alias("resubmitted_changes"),
        )
        out = row if out is None else out.unionByName(row)
    return out


VALIDATED_TABLES = ("sales_orders", "delivery_notes", "sales_invoices", "purchase_orders", "purchase_invoices")


def document_problems(ledger: Ledger, table: str) -> DataFrame:
    """Current documents of ``table`` with a ``problems`` list of the rules they break.

    Rules: ``unknown_party`` (link null, empty or not exactly a master id),
    ``no_company``, ``bad_percent`` (delivered/billed percentage outside
    0..100; null passes) and ``bad_outstanding`` (a non-return invoice whose
    outstanding amount is negative or above its grand total). Names are
    sorted; a document breaking nothing has an empty list. The full current
    row is kept, so passing and failing documents can be written as they are.
    """
    df = ledger.current(table)
    party = PARTY_COLUMN[table]
    if table.startswith("purchase"):
        ids = ledger.suppliers.select(F.col("supplier_id").alias("_known_id"))
    else:
        ids = ledger.customers.select(F.col("customer_id").alias("_known_id"))
    joined = df.join(ids, F.col(party) == F.col("_known_id"), "left")
    pct = {"sales_orders": "per_delivered", "delivery_notes": "per_billed"}.get(table)
    rules = {
        "bad_outstanding": (F.col("is_return") == 0)
        & ((F.col("outstanding_amount") < 0) | (F.col("outstanding_amount") > F.col("grand_total")))
        if table.endswith("invoices")
        else F.lit(False),
        "bad_percent": ~F.col(pct).between(0, 100) if pct else F.lit(False),
        "no_company": F.col("company").isNull(),
        "unknown_party": X.blank(F.col(party)) | F.col("_known_id").isNull(),
    }
    problems = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in sorted(rules.items())]))
    return joined.withColumn("problems", problems).drop("_known_id")


def validate_ledger(ledger: Ledger) -> DataFrame:
    """Failing current documents of the five document tables, with every rule they break."""
    out = None
    for t in VALIDATED_TABLES:
        part = document_problems(ledger, t).filter(F.size("problems") > 0).select(F.lit(t).alias("doc_table"), "doc_id", "problems")
        out = part if out is None else out.unionByName(part)
    return out


# --- screening summaries -------------------------------------------------------


def blocked_amount_by_company(decisions: DataFrame) -> DataFrame:
    """Value of blocked documents per submitted company and blocking reason.

    ``decisions`` must carry the submission's ``company`` and ``amount``.
    """
    return decisions.filter(~F.col("allowed")).groupBy("company", "reason").agg(
        F.count(F.lit(1)).alias("documents"),
        X.total(F.coalesce(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))), F.lit(0))).alias("blocked_amount"),
        F.count_distinct("party_id").alias("parties"),
    )


def party_block_rates(decisions: DataFrame) -> DataFrame:
    """Screened and blocked counts per party, gated documents only."""
    d = decisions.filter(~X.blank(F.col("party_id")) & (F.col("reason") != "not_gated"))
    out = d.groupBy("party_id").agg(F.count(F.lit(1)).alias("screened"), F.count_if(~F.col("allowed")).alias("blocked"))
    return out.withColumn("block_share", (F.col("blocked") / F.col("screened")).cast("double"))


def blocked_by_user(decisions: DataFrame) -> DataFrame:
    """Screened, blocked and bypassed counts per submitting user (``decisions`` carries ``user_id``)."""
    d = decisions.filter(F.col("reason") != "not_gated")
    return d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("screened"),
        F.count_if(~F.col("allowed")).alias("blocked"),
        F.count_if(F.col("reason") == "bypass").alias("bypassed"),
    )


def repeated_submissions(decisions: DataFrame) -> DataFrame:
    """Documents submitted under two or more events, with how the attempts went.

    ``decisions`` must carry ``submitted_at``.
    """
    g = decisions.groupBy("doc_type", "doc_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
        F.count_if(~F.col("allowed")).alias("blocked_attempts"),
        F.max_by("allowed", F.struct("submitted_at", "event_id")).alias("final_allowed"),
    )
    return g.filter(F.col("attempts") >= 2)


# --- approximate summaries -------------------------------------------------------


def approx_distinct_blocked_parties(decisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct blocked parties per document type and company (HyperLogLog++)."""
    d = decisions.filter(~F.col("allowed") & F.col("party_id").isNotNull())
    return d.groupBy("doc_type", "company").agg(F.approx_count_distinct("party_id", rsd).alias("parties"))


def approx_amount_quantiles(submissions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per document type.

    Spark's streaming quantile summary keeps the rank error under n / accuracy
    and always returns a value present in the group.
    """
    s = submissions.filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("doc_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "doc_type", "n", *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def customer_overdue_risk(ledger: Ledger, as_of: date, prior_weight: float = 5.0) -> DataFrame:
    """Score each customer's likelihood of invoices going overdue.

    Features per customer over current submitted invoices: how many fell past
    due with money outstanding, the past-due share of the outstanding balance,
    and how far past due the oldest one is; unallocated advances offset risk.
    The overdue rate is smoothed towards the ledger-wide rate (an empirical
    Bayes average with ``prior_weight`` pseudo-invoices), so customers with few
    invoices are not scored 0 or 1 on one document. The score lies in [0, 1].
    """
    inv = ledger.current("sales_invoices").filter(X.submitted() & F.col("customer_id").isNotNull())
    late = X.unpaid() & X.past_due(as_of)
    per = inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(late).alias("overdue_invoices"),
        F.coalesce(F.sum(F.when(X.unpaid(), F.col("outstanding_amount"))), F.lit(0)).cast("double").alias("outstanding"),
        F.coalesce(F.sum(F.when(late, F.col("outstanding_amount"))), F.lit(0)).cast("double").alias("past_due"),
        F.max(F.when(late, F.datediff(F.lit(as_of), F.col("due_date")))).alias("max_days_late"),
    )
    prior = per.agg((F.sum("overdue_invoices") / F.greatest(F.sum("invoices"), F.lit(1))).alias("prior_rate"))
    adv = E.unallocated_advances(ledger).select(F.col("party_id").alias("customer_id"), F.col("advances").cast("double").alias("advances"))
    # The ledger-wide rate is one scalar, planned as a scalar subquery.
    s = per.withColumn("prior_rate", prior.scalar()).join(adv, "customer_id", "left")
    rate = (F.col("overdue_invoices") + F.lit(prior_weight) * F.col("prior_rate")) / (F.col("invoices") + F.lit(prior_weight))
    share = F.when(F.col("outstanding") > 0, F.col("past_due") / F.col("outstanding")).otherwise(F.lit(0.0))
    age = F.least(F.coalesce(F.col("max_days_late"), F.lit(0)) / F.lit(180.0), F.lit(1.0))
    cover = F.when(F.col("past_due") > 0, F.least(F.coalesce(F.col("advances"), F.lit(0.0)) / F.col("past_due"), F.lit(1.0))).otherwise(F.lit(0.0))
    score = (F.lit(0.5) * rate + F.lit(0.3) * share + F.lit(0.2) * age) * (F.lit(1.0) - F.lit(0.5) * cover)
    out = s.select(
        "customer_id",
        "invoices",
        "overdue_invoices",
        rate.alias("overdue_rate"),
        share.alias("past_due_share"),
        F.coalesce(F.col("max_days_late"), F.lit(0)).alias("max_days_late"),
        F.coalesce(F.col("advances"), F.lit(0.0)).alias("advances"),
        score.alias("risk_score"),
    )
    band = F.when(F.col("risk_score") >= 0.5, "high").when(F.col("risk_score") >= 0.25, "medium").otherwise("low")
    return out.withColumn("risk_band", band)


def approx_heavy_parties(submissions: DataFrame, share: float = 0.01) -> DataFrame:
    """Parties holding at least ``share`` of submissions, from Spark's frequent-items sketch.

    With this many tracked items, estimates are within a thousandth of the
    number of submissions, so every party at or above ``share`` is returned.
    """
    named = submissions.filter(F.col("party_id").isNotNull() & (F.col("party_id") != ""))
    top = F.expr(f"approx_top_k(party_id, {2 * int(1 / share)}, 10000)")
    found = named.agg(top.alias("top"), F.count("*").alias("n")).select("n", F.explode("top").alias("party"))
    return found.filter(F.col("party.count") >= (share - 0.001) * F.col("n")).select(F.col("party.item").alias("party_id"), F.col("party.count").alias("est_count"))


def late_submissions(submissions: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Submissions that arrived more than ``lag_seconds`` after they were made.

    ``overtaken`` counts submissions of the same party made later but
    received earlier. With A = rows of the party received before this one,
    B = rows submitted at or before it and C = rows submitted at or before it
    but received at or after it:  overtaken = A − B + C.  A and B are
    ranks by window; every row counted in C is itself late (it was made no
    later and arrived no earlier than a late row), so C is an exact sorted
    count over late rows only.
    """
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000)).cast("bigint")
    subs = submissions.withColumn("delay_seconds", delay)
    late_flag = F.unix_micros("received_at") - F.unix_micros("submitted_at") > lag_seconds * 1_000_000
    party = F.col("party_id").isNotNull()
    chunks = int(submissions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = subs.filter(party).select("event_id", "party_id", "submitted_at", "received_at", late_flag.alias("late"))
    a = RK.count_before(keyed, "party_id", "received_at", "received_before", chunks, inclusive=False)
    b = RK.count_before(keyed.select("event_id", "party_id", "submitted_at"), "party_id", "submitted_at", "submitted_by", chunks, inclusive=True)
    ranked = a.filter("late").select("event_id", "received_before").join(b.select("event_id", "submitted_by"), "event_id")
    late_rows = subs.filter(late_flag & party).select("event_id", "party_id", "submitted_at", "received_at")
    dominance = dominance_counts(late_rows, chunks).withColumnRenamed("dominated_by", "late_later_arrivals")
    counts = ranked.join(dominance, "event_id").select(
        "event_id", (F.col("received_before") - F.col("submitted_by") + F.col("late_later_arrivals")).alias("overtaken")
    )
    out = subs.filter(late_flag).join(counts, "event_id", "left")
    return out.select(
        "event_id",
        "party_id",
        "submitted_at",
        "received_at",
        "delay_seconds",
        F.coalesce(F.col("overtaken"), F.lit(0)).cast("bigint").alias("overtaken"),
    )
