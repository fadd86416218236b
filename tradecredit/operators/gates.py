"""The five submission gates and the screening of a table of submissions.

A gate allows or blocks one submitted document by comparing a party's
exposure with a limit. Screening judges a whole table of submissions at once:

1. every per-party figure a gate needs is computed once, as one row per
   party (:func:`party_facts`), keyed by ``(side, party_id)`` where side is
   ``customer`` for the three sales document types and ``supplier`` for the
   two purchase types;
2. submissions (one per event) are joined to those facts and to the
   submitting user's bypass roles;
3. an ordered ``when`` chain per document type picks the first step that
   decides, exactly as a sequence of early returns would.

Per-company lookups (credit limit of the order's company, overdue-limit rows
of that company) run on the limit rows carried on the customer master, with
array functions, so the join count does not grow with the number of gates.

Decision rows carry ``allowed``, ``reason`` and, for blocked rows, the two
sides of the comparison that blocked (``measured``, ``threshold``) and a
message. Blocking reasons: ``credit_limit``, ``overdue_limit``,
``billing_limit``, ``unknown_party``. Allowing reasons: ``within_limit``,
``no_party``, ``no_limit``, ``bypass``, ``no_history``, ``not_gated``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import exposure as E
from tradecredit.operators import limits as L
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import MONEY, TOTAL

SALES_ORDER = "Sales Order"
DELIVERY_NOTE = "Delivery Note"
SALES_INVOICE = "Sales Invoice"
PURCHASE_ORDER = "Purchase Order"
PURCHASE_INVOICE = "Purchase Invoice"

ALL_GATES = (SALES_ORDER, DELIVERY_NOTE, SALES_INVOICE, PURCHASE_ORDER, PURCHASE_INVOICE)
# The gates of the default registration: the two purchase gates.
SHIPPED_GATES = (PURCHASE_ORDER, PURCHASE_INVOICE)

CUSTOMER_SIDE = (SALES_ORDER, DELIVERY_NOTE, SALES_INVOICE)
SUPPLIER_SIDE = (PURCHASE_ORDER, PURCHASE_INVOICE)

BLOCKING_REASONS = ("credit_limit", "overdue_limit", "billing_limit", "unknown_party")

DECISION_COLUMNS = ["event_id", "doc_type", "doc_id", "party_id", "allowed", "reason", "measured", "threshold", "message"]


def side_of(doc_type: Column) -> Column:
    """``customer`` for sales documents, ``supplier`` for purchase documents, else null."""
    return (
        F.when(doc_type.isin(*CUSTOMER_SIDE), F.lit("customer"))
        .when(doc_type.isin(*SUPPLIER_SIDE), F.lit("supplier"))
    )


def party_facts(ledger: Ledger, as_of: date, gates: tuple[str, ...] = ALL_GATES) -> DataFrame:
    """One row per party with every snapshot figure a gate reads.

    Customers: master rows full-outer-joined with the per-customer sums, so
    sums linked to an id missing from the master still count (``known`` is
    then false). Suppliers: master rows with their order total and direct
    billing, each null when the supplier has no such history. Only tables that
    ``gates`` need are read; other figures are left empty.
    """
    if {SALES_ORDER, DELIVERY_NOTE} & set(gates):
        figs = E.customer_figures(ledger, as_of)
    else:
        figs = E.overdue_by_status(ledger).select(
            "customer_id", F.col("overdue_amount").alias("status_overdue"), *[X.zero_total().alias(c) for c in ("net_exposure", "overdue_amount")]
        )
    cust = ledger.customers.select(
        "customer_id", F.lit(True).alias("known"), "credit_limits", "overdue_limits"
    ).join(figs, "customer_id", "full")
    customers = cust.select(
        F.lit("customer").alias("side"),
        F.col("customer_id").alias("party_id"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "credit_limits",
        "overdue_limits",
        F.coalesce(F.col("net_exposure"), X.zero_total()).alias("exposure"),
        F.coalesce(F.col("overdue_amount"), X.zero_total()).alias("overdue_amount"),
        "status_overdue",
        F.lit(None).cast(MONEY).alias("order_limit"),
        F.lit(None).cast(MONEY).alias("billing_limit"),
        F.lit(None).cast(TOTAL).alias("order_total"),
        F.lit(None).cast(TOTAL).alias("direct_billing"),
    )
    sup = L.supplier_limits(ledger.suppliers)
    for doc_type, total, figure in ((PURCHASE_ORDER, "order_total", E.supplier_order_total), (PURCHASE_INVOICE, "direct_billing", E.supplier_direct_billing)):
        if doc_type in gates:
            sup = sup.join(figure(ledger).select("supplier_id", total), "supplier_id", "left")
        else:
            sup = sup.withColumn(total, F.lit(None).cast(TOTAL))
    limit_rows = customers.schema["credit_limits"].dataType
    suppliers = sup.select(
        F.lit("supplier").alias("side"),
        F.col("supplier_id").alias("party_id"),
        F.lit(True).alias("known"),
        F.lit(None).cast(limit_rows).alias("credit_limits"),
        F.lit(None).cast(limit_rows).alias("overdue_limits"),
        X.zero_total().alias("exposure"),
        X.zero_total().alias("overdue_amount"),
        F.lit(None).cast(TOTAL).alias("status_overdue"),
        F.col("credit_limit").alias("order_limit"),
        "billing_limit",
        "order_total",
        "direct_billing",
    )
    if not set(gates) & set(SUPPLIER_SIDE):
        return customers
    return customers.unionByName(suppliers) if set(gates) & set(CUSTOMER_SIDE) else suppliers


def snapshot(ledger: Ledger, as_of: date, gates: tuple[str, ...] = ALL_GATES) -> tuple[DataFrame, DataFrame]:
    """The two lookup tables screening joins to: party facts and users' bypass roles."""
    return party_facts(ledger, as_of, gates), L.controller_users(ledger.raw("user_roles"), ledger.raw("account_settings"))


def with_facts(
    submissions: DataFrame,
    ledger: Ledger | None,
    as_of: date | None,
    lookups: tuple[DataFrame, DataFrame] | None = None,
    split_blank: bool = True,
    gates: tuple[str, ...] = ALL_GATES,
) -> DataFrame:
    """Submissions joined to their party's facts and the user's bypass roles.

    Both joins are left joins on equality keys. With adaptive execution on,
    Spark broadcasts a side that turns out small at run time and otherwise
    sort-merges, splitting partitions of a party that dominates the input.
    ``lookups`` passes an already materialised :func:`snapshot` (streams use
    it so the ledger is not re-aggregated every micro-batch). ``split_blank``
    keeps rows without a party out of the party join; a stream turns it off,
    because its input may feed only one branch after a stateful step.
    """
    facts, users = lookups if lookups is not None else snapshot(ledger, as_of, gates)
    subs = submissions.withColumn("side", side_of(F.col("doc_type")))
    # Blank parties and ungated types decide without party facts; keeping them
    # out of the join means a large share of blank links never piles onto one
    # join partition.
    if not split_blank:
        return _select_facts(subs, subs.join(facts, ["side", "party_id"], "left").join(users, "user_id", "left"))
    keyed = ~X.blank(F.col("party_id")) & F.col("side").isNotNull()
    with_party = subs.filter(keyed).join(facts, ["side", "party_id"], "left")
    joined = with_party.unionByName(subs.filter(~keyed), allowMissingColumns=True).join(users, "user_id", "left")
    return _select_facts(subs, joined)


def reduce_limits(facts: DataFrame) -> DataFrame:
    """Replace the limit rows by the few values the decisions read from them."""
    return facts.withColumns(lookups()).drop("credit_limits", "overdue_limits")


def _select_facts(subs: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.select(
        *subs.columns,
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "credit_limits",
        "overdue_limits",
        F.coalesce(F.col("exposure"), X.zero_total()).alias("exposure"),
        F.coalesce(F.col("overdue_amount"), X.zero_total()).alias("overdue_amount"),
        "status_overdue",
        "order_limit",
        "billing_limit",
        "order_total",
        "direct_billing",
        F.coalesce(F.col("is_credit_controller"), F.lit(False)).alias("is_credit_controller"),
        F.coalesce(F.col("is_overdue_controller"), F.lit(False)).alias("is_overdue_controller"),
    )


# --- decision chains ---------------------------------------------------------


class Outcome:
    """An ordered list of (condition, allowed, reason, measured, threshold) steps."""

    def __init__(self) -> None:
        self.steps: list[tuple[Column, bool, str, Column | None, Column | None]] = []

    def step(self, cond: Column, allowed: bool, reason: str, measured: Column | None = None, threshold: Column | None = None) -> "Outcome":
        self.steps.append((cond, allowed, reason, measured, threshold))
        return self

    def columns(self, default_reason: str = "within_limit") -> dict[str, Column]:
        def chain(pick, default):
            expr = None
            for s in self.steps:
                expr = F.when(s[0], pick(s)) if expr is None else expr.when(s[0], pick(s))
            return expr.otherwise(default) if expr is not None else default

        none = F.lit(None).cast(TOTAL)
        return {
            "allowed": chain(lambda s: F.lit(s[1]), F.lit(True)),
            "reason": chain(lambda s: F.lit(s[2]), F.lit(default_reason)),
            "measured": chain(lambda s: X.total(s[3]) if (s[3] is not None and not s[1]) else none, none),
            "threshold": chain(lambda s: X.total(s[4]) if (s[4] is not None and not s[1]) else none, none),
        }


def available_credit_col() -> Column:
    """Credit left for the submission's party and company, from reduced limits."""
    return X.total(F.col("_g_climit") - F.col("exposure"))


def sales_credit_outcome(available: Column) -> Outcome:
    """Sales order and delivery note: credit test, then party check, then overdue limit."""
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    breach = F.col("_g_breach")  # the limit reached, null if none
    return (
        Outcome()
        .step(X.blank(F.col("party_id")), True, "no_party")
        .step(amount > available, False, "credit_limit", amount, available)
        .step(~F.col("known"), False, "unknown_party")
        .step(breach.isNotNull(), False, "overdue_limit", F.col("overdue_amount"), breach)
    )


def lowest_overdue_limit() -> Column:
    """Lowest overdue limit among all the customer's rows, any company; blank is 0."""
    return F.array_min(F.transform("overdue_limits", lambda e: F.coalesce(e["credit_limit"], F.lit(0).cast(MONEY))))


def sales_invoice_outcome(skip_roles: bool = False) -> Outcome:
    o = (
        Outcome()
        .step(X.blank(F.col("party_id")) | ~F.col("known"), False, "unknown_party")
        .step(F.col("_g_limit_rows") == 0, True, "no_limit")
    )
    if not skip_roles:
        o.step(F.col("is_overdue_controller"), True, "bypass")
    return (
        o.step(F.col("status_overdue").isNull(), True, "no_history")
        .step(F.col("status_overdue") >= F.col("_g_lowest"), False, "overdue_limit", F.col("status_overdue"), F.col("_g_lowest"))
    )


def supplier_outcome(limit: str, total: str, role: str, reason: str, skip_roles: bool = False) -> Outcome:
    """Purchase gates: the party's history total against its cap; own amount plays no part."""
    o = (
        Outcome()
        .step(X.blank(F.col("party_id")) | ~F.col("known"), False, "unknown_party")
        .step(F.coalesce(F.col(limit), F.lit(0).cast(MONEY)) == 0, True, "no_limit")
    )
    if not skip_roles:
        o.step(F.col(role), True, "bypass")
    return (
        o.step(F.col(total).isNull(), True, "no_history")
        .step(F.col(total) >= F.col(limit), False, reason, F.col(total), F.col(limit))
    )


def lookups() -> dict[str, Column]:
    """Array lookups the decision chains read, computed once per row as helper columns."""
    breach = E.breached_overdue_row(F.col("overdue_limits"), F.col("company"), F.col("overdue_amount"))
    return {
        "_g_climit": L.credit_limit_for(F.col("credit_limits"), F.col("company")),
        "_g_breach": F.when(breach.isNotNull(), F.coalesce(breach["credit_limit"], F.lit(0).cast(MONEY))),
        "_g_lowest": lowest_overdue_limit(),
        "_g_limit_rows": L.row_count(F.col("overdue_limits")),
    }


def gate_outcomes(skip_roles: bool = False) -> dict[str, Outcome]:
    avail = available_credit_col()
    return {
        SALES_ORDER: sales_credit_outcome(avail),
        DELIVERY_NOTE: sales_credit_outcome(avail),
        SALES_INVOICE: sales_invoice_outcome(skip_roles),
        PURCHASE_ORDER: supplier_outcome("order_limit", "order_total", "is_credit_controller", "credit_limit", skip_roles),
        PURCHASE_INVOICE: supplier_outcome("billing_limit", "direct_billing", "is_overdue_controller", "billing_limit", skip_roles),
    }


def message_col(doc_type: Column, reason: Column, measured: Column, threshold: Column) -> Column:
    """Notice text for a blocked document; null for an allowed one."""
    m, t = X.money_text(measured), X.money_text(threshold)
    return (
        F.when(reason == "unknown_party", F.format_string("%s cannot be submitted: the party is not a known master record.", doc_type))
        .when(
            reason == "credit_limit",
            F.format_string("%s cannot be submitted: the credit limit is reached (exposure or amount %s against %s).", doc_type, m, t),
        )
        .when(
            reason == "overdue_limit",
            F.format_string("%s cannot be submitted: overdue amount %s reaches the allowed overdue limit %s.", doc_type, m, t),
        )
        .when(
            reason == "billing_limit",
            F.format_string("%s cannot be submitted: direct billing %s reaches the billing limit %s.", doc_type, m, t),
        )
    )


def decide(
    df: DataFrame,
    gates: tuple[str, ...] = ALL_GATES,
    skip_roles: bool = False,
    prefix: str = "",
) -> DataFrame:
    """Add ``allowed, reason, measured, threshold, message`` to rows that carry their facts.

    Rows whose ``doc_type`` is not among ``gates`` (exact text) are allowed as
    ``not_gated``. ``skip_roles`` leaves out the bypass-role step (what the gate
    would decide without the role); ``prefix`` is put before the names of the
    added columns. Rows may come with their limit rows or from
    :func:`reduce_limits`.
    """
    reduced = "_g_climit" in df.columns
    df = df if reduced else df.withColumns(lookups())
    outcomes = {g: o.columns() for g, o in gate_outcomes(skip_roles).items()}
    cols: dict[str, Column] = {}
    for name in ("allowed", "reason", "measured", "threshold"):
        expr = None
        for g in gates:
            c = outcomes[g][name]
            cond = F.col("doc_type") == g
            expr = F.when(cond, c) if expr is None else expr.when(cond, c)
        default = {"allowed": F.lit(True), "reason": F.lit("not_gated")}.get(name, F.lit(None).cast(TOTAL))
        cols[prefix + name] = expr.otherwise(default) if expr is not None else default
    out = df.withColumns(cols)

    def p(name: str) -> Column:
        return F.col(prefix + name)

    out = out.withColumn(
        prefix + "message",
        F.when(~p("allowed"), message_col(F.col("doc_type"), p("reason"), p("measured"), p("threshold"))),
    )
    return out if reduced else out.drop(*lookups())


def screen(
    ledger: Ledger,
    as_of: date,
    gates: tuple[str, ...] = ALL_GATES,
    submissions: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One decision per submission event, all judged against one snapshot.

    ``keep`` names extra submission columns (``company``, ``amount``,
    ``user_id``, ...) to carry beside the decision, which saves joining the
    decisions back to the submissions.
    """
    subs = submissions if submissions is not None else ledger.submissions
    return decide(with_facts(subs, ledger, as_of, gates=gates), gates).select(*DECISION_COLUMNS, *keep)


def gate(ledger: Ledger, as_of: date, doc_type: str) -> DataFrame:
    """Decisions of one gate for the submissions of its document type.

    Copies of an event are identical, so the type filter goes before the
    de-duplication and reaches the Parquet scan.
    """
    subs = ledger.raw("submissions").filter(F.col("doc_type") == doc_type).dropDuplicates(["event_id"])
    return screen(ledger, as_of, (doc_type,), subs)


def bypass_audit(ledger: Ledger, as_of: date) -> DataFrame:
    """For each document let through by a bypass role, what the gate would decide without it.

    Only documents of users who hold such a role are judged. Both decisions
    come from the same joined facts, so the audit costs one screening pass.
    """
    gates = (SALES_INVOICE, PURCHASE_ORDER, PURCHASE_INVOICE)
    facts, users = snapshot(ledger, as_of, gates)
    holders = users.filter("is_credit_controller OR is_overdue_controller")
    judged = ledger.submissions.filter(F.col("doc_type").isin(*gates)).join(holders.select("user_id"), "user_id", "left_semi")
    rows = reduce_limits(with_facts(judged, None, None, (facts, holders)))
    both = decide(decide(rows, gates), gates, skip_roles=True, prefix="would_")
    return both.filter(F.col("reason") == "bypass").select(
        "event_id",
        "doc_type",
        "party_id",
        "user_id",
        "would_reason",
        (~F.col("would_allowed")).alias("would_block"),
        F.col("would_measured").alias("measured"),
        F.col("would_threshold").alias("threshold"),
    )


def rejections(decisions: DataFrame) -> DataFrame:
    """Blocked decisions, one per event, without the ``allowed`` flag."""
    return decisions.filter(~F.col("allowed")).drop("allowed")


def rejection_notices(decisions: DataFrame) -> DataFrame:
    """Figures of each blocked decision rendered as money text."""
    return decisions.filter(~F.col("allowed") & F.col("measured").isNotNull()).select(
        "event_id",
        "reason",
        X.money_text(F.col("measured")).alias("measured_text"),
        X.money_text(F.col("threshold")).alias("threshold_text"),
    )
