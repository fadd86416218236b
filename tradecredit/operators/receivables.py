"""How customers pay: advances matched to invoices, days late at settlement, unpaid shares over time, forecasts and statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import ranks as RK
from tradecredit.sources.ledger import Ledger
from tradecredit.sources.schemas import MONEY


def allocate_advances(ledger: Ledger) -> DataFrame:
    """Spend each customer's unallocated receipts on its unpaid invoices, oldest due first.

    Running sums lay a customer's receipts end to end on one line and its
    invoices on another. Between two neighbouring ends one receipt pays one
    invoice: the nearest of each that ends at or after that stretch. Both steps
    run over range chunks, so a busy customer spans many tasks.
    """
    chunks = int(ledger.customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    receipts = ledger.current("payment_entries").filter(X.submitted() & X.customer_advance())
    invoices = ledger.current("sales_invoices").filter(X.submitted() & X.unpaid())

    def laid_out(df: DataFrame, party: str, day: str, worth: str, name: str) -> DataFrame:
        rows = df.filter(~X.blank(F.col(party))).select(
            F.col(party).alias("customer_id"), F.col(day).alias("day"), F.col("doc_id").alias(name), F.col(worth).alias("end")
        )
        return RK.running_sums(rows, "customer_id", (F.col("day").asc_nulls_last(), name), ("end",), chunks).drop("day")

    ends = laid_out(receipts, "party_id", "posting_date", "unallocated_amount", "payment_id").unionByName(
        laid_out(invoices, "customer_id", "due_date", "outstanding_amount", "invoice_id"), allowMissingColumns=True
    )
    ends = RK.range_chunks(ends, chunks, "customer_id", "end")
    names = ("payment_id", "invoice_id")
    # What the rows of a chunk need from its neighbours: the last end below it
    # and the first receipt and invoice above it.
    edges = ends.groupBy("customer_id", "_chunk").agg(
        F.max("end").alias("top"), *[F.min_by(n, F.when(F.col(n).isNotNull(), F.col("end"))).alias(n) for n in names]
    )
    down = Window.partitionBy("customer_id").orderBy(F.desc("_chunk"))
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(
        "customer_id", "_chunk", F.lead("top", 1).over(down).alias("below"), *[F.last(n, ignorenulls=True).over(above).alias(f"next_{n}") for n in names]
    )
    # Downwards, the last name seen is the nearest one ending at or after a row.
    down = Window.partitionBy("customer_id", "_chunk").orderBy(F.desc("end"))
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = ends.select("customer_id", "_chunk", "end", F.lead("end").over(down).alias("start"), *[F.last(n, ignorenulls=True).over(seen).alias(n) for n in names])
    return (
        near.join(edges, ["customer_id", "_chunk"])
        .select(
            "customer_id",
            *[F.coalesce(n, f"next_{n}").alias(n) for n in names],
            (F.col("end") - F.coalesce("start", "below", F.lit(0))).cast(MONEY).alias("allocated"),
        )
        .filter("payment_id IS NOT NULL AND invoice_id IS NOT NULL AND allocated > 0")
    )


def customer_payment_record(ledger: Ledger) -> DataFrame:
    """Days between due date and settlement of each customer's paid invoices.

    An invoice was settled by the first version of the unbroken run of settled
    versions that ends with its current one, so one reopened and paid again
    counts from its last settlement.
    """
    settled = X.submitted() & (F.col("outstanding_amount") <= 0)
    last_open = F.max(F.when(~settled, F.col("modified"))).over(Window.partitionBy("doc_id"))
    versions = ledger.raw("sales_invoices").withColumn("last_open", last_open)
    run = versions.filter(F.col("last_open").isNull() | (F.col("modified") > F.col("last_open")))
    paid = run.groupBy("doc_id").agg(
        F.min("modified").alias("paid_at"), F.max_by(F.struct("customer_id", "due_date", "is_return"), "modified").alias("now")
    )
    paid = paid.select("now.*", F.datediff(X.utc_date(F.col("paid_at")), "now.due_date").alias("days_late"))
    return paid.filter("is_return = 0 AND due_date IS NOT NULL AND customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("paid_invoices"),
        F.count_if(F.col("days_late") > 0).alias("late_invoices"),
        F.avg("days_late").alias("average_days_late"),
        F.max("days_late").alias("most_days_late"),
    )


def invoice_outcomes(ledger: Ledger) -> DataFrame:
    """The current version of each submitted sales invoice that is no return, with ``paid_at`` if it is settled.

    ``paid_at`` is the start of the unbroken run of settled versions that ends
    with the current one.
    """
    settled = X.submitted() & (F.col("outstanding_amount") <= 0)
    last_open = F.max(F.when(~settled, F.col("modified"))).over(Window.partitionBy("doc_id"))
    since = F.when(F.col("last_open").isNull() | (F.col("modified") > F.col("last_open")), F.col("modified"))
    now = F.max_by(F.struct("customer_id", "company", "posting_date", "due_date", "is_return", "docstatus", "outstanding_amount"), "modified")
    outcomes = ledger.raw("sales_invoices").withColumn("last_open", last_open).groupBy("doc_id").agg(F.min(since).alias("paid_at"), now.alias("now"))
    return outcomes.select("doc_id", "now.*", "paid_at").filter("docstatus = 1 and is_return = 0")


def _grouped(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Rows with the group of their customer, null if the customer is not registered."""
    return rows.join(ledger.customers.select("customer_id", "customer_group"), "customer_id", "left")


def payment_survival(ledger: Ledger, as_of: date) -> DataFrame:
    """The share of each customer group's invoices that is still unpaid after a number of days.

    An open invoice counts as unpaid for as long as it has been watched and then
    leaves the count. Invoices are counted per customer and day before any join, so what
    is put in order has one row per group and day.
    """
    end = F.when(F.col("outstanding_amount") > 0, F.lit(as_of)).otherwise(X.utc_date(F.col("paid_at")))
    timed = invoice_outcomes(ledger).select("customer_id", F.greatest(F.datediff(end, "posting_date"), F.lit(0)).alias("days"), (F.col("outstanding_amount") <= 0).alias("was_paid"))
    counted = timed.groupBy("customer_id", "days").agg(F.count("*").alias("left"), F.count_if("was_paid").alias("paid"))
    daily = _grouped(counted, ledger).groupBy("customer_group", "days").agg(F.sum("left").alias("left"), F.sum("paid").alias("paid"))
    group = Window.partitionBy("customer_group")
    at_risk = daily.withColumn("at_risk", F.sum("left").over(group.orderBy(F.desc("days")))).filter("paid > 0")
    share = F.product(1 - F.col("paid") / F.col("at_risk")).over(group.orderBy("days"))
    return at_risk.select("customer_group", "days", "at_risk", "paid", share.alias("unpaid_share"))


def cash_forecast(ledger: Ledger, as_of: date, weeks: int = 13) -> DataFrame:
    """What each company's unpaid invoices should bring in each of the next ``weeks``, and what falls due.

    An invoice is expected to be paid as fast as others of its customer group
    that stayed unpaid as long as it has.
    """
    curve = payment_survival(ledger, as_of)
    # The share on every day up to the last one with a payment, by its number.
    until = F.lead("days").over(Window.partitionBy("customer_group").orderBy("days"))
    filled = curve.withColumn("until", F.coalesce(until, F.col("days") + 1)).groupBy("customer_group").agg(
        F.array_sort(F.collect_list(F.struct("days", "until", "unpaid_share"))).alias("steps")
    )
    before = F.array_repeat(F.lit(1.0), F.get("steps", F.lit(0))["days"])
    shares = F.concat(before, F.flatten(F.transform("steps", lambda s: F.array_repeat(s["unpaid_share"], s["until"] - s["days"]))))
    filled = filled.select(F.col("customer_group").alias("_group"), shares.alias("shares"))

    owed = invoice_outcomes(ledger).filter("outstanding_amount > 0").groupBy(
        "customer_id", "company", F.greatest(F.datediff(F.lit(as_of), "posting_date"), F.lit(0)).alias("age"),
        F.floor(F.datediff("due_date", F.lit(as_of)) / 7).alias("due_week"),
    ).agg(F.sum("outstanding_amount").alias("amount"))
    owed = _grouped(owed, ledger).groupBy("customer_group", "company", "age", "due_week").agg(X.total(F.sum("amount")).alias("amount"))
    rows = owed.join(F.broadcast(filled), F.col("customer_group").eqNullSafe(F.col("_group")), "left")  # one row for each group

    def unpaid(days: Column) -> Column:
        return F.coalesce(F.get("shares", F.least(days, F.size("shares") - 1)), F.lit(1.0))

    rows = rows.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    start, now = F.col("age") + 7 * F.col("week"), unpaid(F.col("age"))
    paid = F.when(now > 0, (unpaid(start) - unpaid(start + 7)) / now).otherwise(0.0)
    return rows.groupBy("company", "week").agg(
        F.sum(F.col("amount").cast("double") * paid).alias("expected"),
        X.total(F.coalesce(F.sum(F.when(F.col("due_week") == F.col("week"), F.col("amount"))), F.lit(0))).alias("due"),
    ).select("company", F.date_add(F.lit(as_of), 7 * F.col("week")).alias("week_start"), "expected", "due")


def customer_statements(ledger: Ledger) -> DataFrame:
    """Every submitted invoice and payment of each customer with each company, in order, with the balance after it."""
    paid = F.when(F.col("payment_type") == "Receive", -F.col("paid_amount")).when(F.col("payment_type") == "Pay", F.col("paid_amount"))
    payments = ledger.current("payment_entries").filter(X.submitted() & (F.col("party_type") == "Customer") & F.col("payment_type").isin("Receive", "Pay"))
    parts = [
        (ledger.current("sales_invoices").filter(X.submitted()), "sales_invoices", "customer_id", F.col("grand_total")),
        (payments, "payment_entries", "party_id", paid),
    ]
    rows = [
        df.filter(~X.blank(F.col(party))).select(
            F.struct(F.col(party).alias("customer_id"), "company").alias("account"), F.lit(table).alias("doc_table"), "doc_id", "posting_date",
            F.lit(i).alias("kind"), amount.cast(MONEY).alias("amount"), amount.alias("balance"), F.lit(1).alias("entry"),
        )
        for i, (df, table, party, amount) in enumerate(parts)
    ]
    chunks = int(ledger.raw("sales_invoices").sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = RK.running_sums(rows[0].unionByName(rows[1]), "account", ("posting_date", "kind", "doc_id"), ("balance", "entry"), chunks)
    return summed.select("doc_table", "doc_id", "account.*", F.col("entry").cast("bigint").alias("entry"), "posting_date", "amount", "balance")
