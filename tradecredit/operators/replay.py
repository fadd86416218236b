"""Replaying submissions in order, so each allowed document adds to exposure.

Screening judges every document against one snapshot. Replay judges each
party's documents in order, where an allowed document changes the figures
later documents of that party are judged against:

* an allowed sales order or delivery note adds its amount (null as 0) to the
  customer's exposure, lowering available credit for every company;
* an allowed sales invoice with a positive amount adds it to unpaid invoices;
* an allowed purchase order adds its amount to the supplier's order total and
  gives the supplier order history;
* an allowed purchase invoice adds its amount to direct billing, once for each
  of its lines that name no order (once if it has no lines), and gives the
  supplier billing history. If all its lines name an order it does neither.

Blocked documents add nothing; limits, roles and overdue figures stay at the
snapshot. This is a fold, not a running sum: with 100 available, orders of
60, 50 and 40 give allow, block, allow.

Plan: Spark joins every submission to its party's snapshot facts and
computes every part of the decision that does not depend on earlier
documents. The running figures are then folded in order by the exact
parallel scan of :mod:`tradecredit.operators.scan`, which splits a busy
party across many tasks. The resulting figures are fed back into the same
``when`` chains the snapshot screening uses
(:func:`tradecredit.operators.gates.decide`), so the gate rules exist once.
A stream judges its micro-batches the same way, each from the figures that the
one before left (:func:`judge_in_order`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G
from tradecredit.operators import scan as SC
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import MONEY, TOTAL

# How a row takes part in the fold.
STATIC = 0      # decided without looking at earlier documents (allowed_static)
CREDIT = 1      # sales order / delivery note: amount against available credit
INVOICE = 2     # sales invoice: decided statically, adds a positive amount
ORDERS = 3      # purchase order past the static steps: order history against the cap
BILLING = 4     # purchase invoice past the static steps: billing history against the cap

ORDER_BY_TIME = ("submitted_at", "doc_type", "doc_id", "event_id")
ORDER_BY_ARRIVAL = ("received_at", "event_id")

def fold_inputs(facts: DataFrame, gates: tuple[str, ...]) -> DataFrame:
    """Add to rows with reduced limits the columns the fold reads: ``fold_mode``, ``fold_amount``, ``fold_base``,
    ``fold_limit``, ``fold_ok`` and the party key ``fold_side``.

    ``fold_side`` is null for rows that never take part (document types not
    gated, blank parties); they keep their snapshot decision.
    """
    snap = G.decide(facts, gates, prefix="snap_")
    doc = F.col("doc_type")
    amount = X.total(F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)) * F.col("line_weight"))
    available = G.available_credit_col()
    gated = doc.isin(*gates)
    # Purchase documents decided before the history step (unknown party, no
    # cap, bypass role) keep that decision; the fold still adds them if allowed.
    static_reasons = ("unknown_party", "no_limit", "bypass")
    mode = (
        F.when(F.col("line_weight") == 0, F.lit(STATIC))  # judged, but changes no figure
        .when(doc.isin(G.SALES_ORDER, G.DELIVERY_NOTE), F.lit(CREDIT))
        .when(doc == G.SALES_INVOICE, F.lit(INVOICE))
        .when(doc == G.PURCHASE_ORDER, F.lit(ORDERS))
        .when(doc == G.PURCHASE_INVOICE, F.lit(BILLING))
        .otherwise(F.lit(STATIC))
    )
    base = F.when(doc == G.PURCHASE_ORDER, F.col("order_total")).when(doc == G.PURCHASE_INVOICE, F.col("direct_billing"))
    limit = F.when(doc == G.PURCHASE_ORDER, F.col("order_limit")).when(doc == G.PURCHASE_INVOICE, F.col("billing_limit"))
    ok = (
        F.when(doc.isin(G.SALES_ORDER, G.DELIVERY_NOTE), F.col("known") & F.col("_g_breach").isNull())
        .when(doc.isin(*G.SUPPLIER_SIDE) & ~F.col("snap_reason").isin(*static_reasons), F.lit(None).cast("boolean"))
        .otherwise(F.col("snap_allowed"))
    )
    side = F.when(gated & ~X.blank(F.col("party_id")), G.side_of(doc))
    return snap.drop("snap_measured", "snap_threshold", "snap_message").select(
        "*",
        side.alias("fold_side"),
        mode.alias("fold_mode"),
        amount.alias("fold_amount"),
        X.total(available).alias("fold_available"),
        X.total(base).alias("fold_base"),
        limit.alias("fold_limit"),
        ok.alias("fold_ok"),
    )


def apply_fold(rows: DataFrame) -> DataFrame:
    """Recompute each decision with the figures as they stood when the row was judged."""
    customer = F.col("fold_side") == "customer"
    exposure = F.when(customer, X.total(F.col("exposure") + F.col("added"))).otherwise(F.col("exposure"))

    def history(base: str, added: str, has: str) -> Column:
        return F.when(F.col(base).isNull() & ~F.col(has), F.lit(None).cast(TOTAL)).otherwise(
            X.total(F.coalesce(F.col(base), X.zero_total()) + F.col(added))
        )

    return rows.withColumns(
        {
            "exposure": exposure,
            "order_total": F.when(customer, F.col("order_total")).otherwise(history("order_total", "added", "has_orders")),
            "direct_billing": F.when(customer, F.col("direct_billing")).otherwise(history("direct_billing", "billed", "has_billing")),
        }
    )


def line_weights(items: DataFrame) -> DataFrame:
    """``(doc_id, line_weight)`` of purchase invoices with lines; those without count once."""
    return E.direct_lines(items).select("doc_id", F.col("direct_lines").alias("line_weight"))


def from_opening(rows: DataFrame, opening: DataFrame) -> DataFrame:
    """Rows with their party's figures raised by ``opening(fold_lane, party_id, opened)``."""
    lane, opened = F.col("fold_lane"), F.col("opened")

    def raised(figure: str, of: str) -> Column:
        more = (lane == of) & opened.isNotNull()
        return F.when(more, X.total(F.coalesce(F.col(figure), X.zero_total()) + opened)).otherwise(F.col(figure))

    figures = {"exposure": raised("exposure", "c"), "order_total": raised("order_total", "po"), "direct_billing": raised("direct_billing", "pi")}
    return rows.join(opening, ["fold_lane", "party_id"], "left").withColumns(figures).drop("opened")


def judge_in_order(
    subs: DataFrame,
    lookups: tuple[DataFrame, DataFrame],
    weights: DataFrame,
    gates: tuple[str, ...],
    order: tuple[str, ...],
    opening: DataFrame | None = None,
) -> DataFrame:
    """Each submission with its decision, where allowed ones count for later ones of the party.

    ``lookups`` is the snapshot of :func:`tradecredit.operators.gates.snapshot`
    and ``weights`` comes from :func:`line_weights`. ``opening`` holds what
    earlier runs added to it, by party and lane. ``counted`` is what the
    document adds itself, null if nothing.
    """
    doc = F.col("doc_type")
    lane = (
        F.when(doc.isin(*G.CUSTOMER_SIDE), F.lit("c"))
        .when(doc == G.PURCHASE_ORDER, F.lit("po"))
        .when(doc == G.PURCHASE_INVOICE, F.lit("pi"))
    )
    weight = F.when(doc == G.PURCHASE_INVOICE, F.coalesce("line_weight", F.lit(1))).otherwise(F.lit(1)).cast("bigint")

    def inputs(subs: DataFrame, facts: tuple[DataFrame, DataFrame], opening: DataFrame | None) -> DataFrame:
        rows = G.reduce_limits(G.with_facts(subs, None, None, facts, split_blank=False)).withColumn("fold_lane", lane)
        return fold_inputs(from_opening(rows, opening) if opening is not None else rows, gates)

    # Rows without a party or a gate are decided without figures, so their
    # branch of the plan reads no ledger.
    moves = F.coalesce(doc.isin(*gates) & ~X.blank(F.col("party_id")), F.lit(False))
    weighed = subs.filter(moves).join(weights, "doc_id", "left").withColumn("line_weight", weight)
    moving = inputs(weighed, lookups, opening)
    empty = tuple(df.filter("false") for df in lookups)
    still = inputs(subs.filter(~moves).withColumn("line_weight", F.lit(1).cast("bigint")), empty, None).withColumns(
        {"added": X.zero_total(), "billed": X.zero_total(), "has_orders": F.lit(False), "has_billing": F.lit(False)}
    )
    chunks = int(subs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lane_col = F.col("fold_lane")
    folded = SC.parallel_fold(moving, order, chunks).withColumns(
        {
            "added": F.when(lane_col.isin("c", "po"), F.col("fold_s")).otherwise(X.zero_total()),
            "billed": F.when(lane_col == "pi", F.col("fold_s")).otherwise(X.zero_total()),
            "has_orders": (lane_col == "po") & F.col("fold_h"),
            "has_billing": (lane_col == "pi") & F.col("fold_h"),
        }
    ).drop("fold_s", "fold_h")
    out = G.decide(apply_fold(folded.unionByName(still)), gates)
    adds = F.col("fold_side").isNotNull() & F.col("allowed") & (F.col("fold_mode") != STATIC) & ((F.col("fold_mode") != INVOICE) | (F.col("fold_amount") > 0))
    return out.withColumns({"available_before": G.available_credit_col(), "counted": F.when(adds, F.col("fold_amount"))})


def replay_rows(
    ledger: Ledger,
    as_of: date,
    gates: tuple[str, ...] = G.ALL_GATES,
    order: tuple[str, ...] = ORDER_BY_TIME,
) -> DataFrame:
    """Every submission with its snapshot decision (``snap_*``) and its replay decision.

    Also carries ``available_before``: the available credit of the row's
    party and company when it was judged (sales documents).
    """
    weights = line_weights(ledger.raw("purchase_invoice_items"))
    return judge_in_order(ledger.submissions, G.snapshot(ledger, as_of, gates), weights, gates, order)


def replay(ledger: Ledger, as_of: date, gates: tuple[str, ...] = G.ALL_GATES) -> DataFrame:
    """One replay decision per submission event."""
    return replay_rows(ledger, as_of, gates).select(*G.DECISION_COLUMNS)


def replay_vs_snapshot(ledger: Ledger, as_of: date) -> DataFrame:
    """Events whose reason changes when earlier allowed documents count."""
    r = replay_rows(ledger, as_of)
    return r.filter(F.col("reason") != F.col("snap_reason")).select(
        "event_id",
        "doc_type",
        "party_id",
        F.col("snap_reason").alias("snapshot_reason"),
        F.col("reason").alias("replay_reason"),
        F.col("snap_allowed").alias("snapshot_allowed"),
        F.col("allowed").alias("replay_allowed"),
    )


def replay_exposure_trace(ledger: Ledger, as_of: date) -> DataFrame:
    """Available credit of each replayed sales order or delivery just before it was judged."""
    r = replay_rows(ledger, as_of)
    return r.filter(F.col("doc_type").isin(G.SALES_ORDER, G.DELIVERY_NOTE) & ~X.blank(F.col("party_id"))).select(
        "event_id", "party_id", "company", "amount", "available_before", "allowed"
    )


def first_block_per_party(ledger: Ledger, as_of: date) -> DataFrame:
    """When each party was first blocked in the replay, and how many documents passed before.

    Two grouped passes, both with partial aggregation: the first finds each
    party's first blocked row, the second counts allowed rows before it.
    """
    r = replay_rows(ledger, as_of).filter(~X.blank(F.col("party_id")))
    # Stored, because both passes read it.
    r = r.select("party_id", "allowed", "reason", "event_id", "submitted_at", F.struct(*ORDER_BY_TIME).alias("pos")).checkpoint()
    first = r.filter(~F.col("allowed")).groupBy("party_id").agg(
        F.min(F.struct("pos", "event_id", "submitted_at", "reason")).alias("first")
    )
    # Inner join, so adaptive execution may split a busy party's allowed rows;
    # parties with none allowed before their first block get 0 from the outer join.
    counted = (
        r.filter(F.col("allowed"))
        .select("party_id", "pos")
        .join(first.select("party_id", F.col("first.pos").alias("first_pos")), "party_id")
        .filter(F.col("pos") < F.col("first_pos"))
        .groupBy("party_id")
        .agg(F.count(F.lit(1)).alias("allowed_before"))
    )
    before = first.join(counted, "party_id", "left").withColumn(
        "allowed_before", F.coalesce(F.col("allowed_before"), F.lit(0)).cast("bigint")
    )
    return before.select(
        "party_id",
        F.col("first.event_id").alias("first_blocked_event"),
        F.col("first.submitted_at").alias("first_blocked_at"),
        F.col("first.reason").alias("reason"),
        "allowed_before",
    )


def replay_supplier_trace(ledger: Ledger, as_of: date) -> DataFrame:
    """For each replayed purchase order or invoice, the supplier figure it was judged against.

    ``total_before`` is the order total (purchase orders) or the direct billing
    (purchase invoices) at the moment the row was judged: the snapshot figure
    plus earlier allowed documents of that supplier in the replay. It is null
    while the supplier has no history, and for a party missing from the
    supplier master (such a document is blocked without looking at figures).
    """
    r = replay_rows(ledger, as_of).filter(F.col("doc_type").isin(*G.SUPPLIER_SIDE) & ~X.blank(F.col("party_id")))
    total = F.when(F.col("doc_type") == G.PURCHASE_ORDER, F.col("order_total")).otherwise(F.col("direct_billing"))
    return r.select("event_id", "doc_type", "party_id", "amount", total.alias("total_before"), "allowed")
