"""Documents that wait for a decision, seen together: the limits that let them all pass, and orders that look split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G
from tradecredit.operators import limits as L
from tradecredit.operators import ranks as RK
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import MONEY

HOUR = 3_600_000_000
# Orders further apart than this are not parts of one; a weekend fits in.
SPLIT_GAP_HOURS = 72


def _limits(ledger: Ledger) -> DataFrame:
    return L.customer_credit_limit(ledger.customers).select(F.col("customer_id").alias("party_id"), "company", F.col("credit_limit").alias("current_limit"))


def _exposure(ledger: Ledger) -> DataFrame:
    return E.customer_figures(ledger).select(F.col("customer_id").alias("party_id"), "net_exposure")


def queue_credit_limits(ledger: Ledger) -> DataFrame:
    """Per customer and company, the least limit with which all waiting documents pass one after another.

    If all pass, exposure before a document is a running sum, and a company's
    limit must cover the greatest sum after any of its orders and deliveries.
    Sums run over range chunks, so a busy customer spans many tasks.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    waiting = ledger.submissions.filter(F.col("doc_type").isin(*G.CUSTOMER_SIDE) & ~X.blank(F.col("party_id"))).select(
        "party_id", "company", "submitted_at", "doc_type", "doc_id", "event_id",
        F.when(F.col("doc_type") == G.SALES_INVOICE, F.greatest(amount, F.lit(0).cast(MONEY))).otherwise(amount).alias("needed"),
    )
    chunks = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    after = RK.running_sums(waiting, "party_id", ("submitted_at", "doc_type", "doc_id", "event_id"), ("needed",), chunks)
    judged = after.filter((F.col("doc_type") != G.SALES_INVOICE) & F.col("company").isNotNull())
    greatest = judged.groupBy("party_id", "company").agg(F.max("needed").alias("needed"))
    return (
        greatest.join(_exposure(ledger), "party_id", "left")
        .join(_limits(ledger), ["party_id", "company"], "left")
        .select(
            "party_id",
            "company",
            X.total(F.col("needed") + F.coalesce("net_exposure", F.lit(0))).alias("needed_limit"),
            F.coalesce("current_limit", F.lit(0)).cast(MONEY).alias("current_limit"),
        )
    )


def split_orders(ledger: Ledger, gap_hours: int = SPLIT_GAP_HOURS) -> DataFrame:
    """Runs of orders that each fit a customer's available credit with a company, but not together.

    A run goes on while the next order comes less than ``gap_hours`` (24 or
    more) after the one before. All orders of one day therefore belong to one run, so days are
    summed up first and only days are put in order.
    """
    asked = ledger.submissions.filter(
        (F.col("doc_type") == G.SALES_ORDER) & ~X.blank(F.col("party_id")) & F.col("company").isNotNull() & (F.col("amount") > 0)
    )
    first = F.min_by(F.struct("party_id", "company", "amount", "user_id", "submitted_at"), F.struct("submitted_at", "event_id"))
    orders = asked.groupBy("doc_id").agg(first.alias("first")).select("first.*")
    pair = ("party_id", "company")

    def summed(rows: DataFrame, keys: tuple, orders: Column, total: str, largest: str, start: str, end: str, users: Column) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.min(start).alias("started_at"), F.max(end).alias("ended_at"), orders.alias("orders"),
            X.total(F.sum(total)).alias("total"), F.max(largest).alias("largest"), users.alias("users"),
        )

    days = summed(
        orders.withColumn("day", X.utc_date(F.col("submitted_at"))), (*pair, "day"),
        F.count("*"), "amount", "amount", "submitted_at", "submitted_at", F.collect_set("user_id"),
    )
    by_day = Window.partitionBy(*pair).orderBy("day")
    waited = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_day))
    starts = days.withColumn("starts", F.when(waited < gap_hours * HOUR, 0).otherwise(1))
    numbered = starts.withColumn("run", F.sum("starts").over(by_day))
    users = F.array_sort(F.array_distinct(F.flatten(F.collect_list("users"))))
    runs = summed(numbered, (*pair, "run"), F.sum("orders"), "total", "largest", "started_at", "ended_at", users)
    available = X.total(F.coalesce("current_limit", F.lit(0)) - F.coalesce("net_exposure", F.lit(0)))
    return (
        runs.filter("orders > 1")
        .join(_exposure(ledger), "party_id", "left")
        .join(_limits(ledger), list(pair), "left")
        .withColumn("available_credit", available)
        .filter("largest <= available_credit and total > available_credit")
        .select(*pair, "started_at", "ended_at", "orders", "total", "available_credit", "users")
    )
