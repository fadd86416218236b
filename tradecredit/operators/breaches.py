"""When customers came to be blocked for overdue invoices, and until when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import limits as L
from tradecredit.operators import ranks as RK


def start_of_day(day: Column) -> Column:
    """The first instant of a date in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * F.lit(86_400).cast("long"))


def overdue_steps(versions: DataFrame, until: datetime) -> DataFrame:
    """``customer_id, at, change``: how each customer's overdue amount moves over time, up to ``until``.

    A version of an invoice holds until the next one is saved, and counts from
    the day after its due date. So a due date that passes is a step of its own,
    known as soon as the version is. Versions without a customer, a due date or
    a time, and those after ``until``, make no step.
    """
    saved = versions.filter("modified is not null and doc_id is not null").dropDuplicates(["doc_id", "modified"])
    replaced = F.coalesce(F.lead("modified").over(Window.partitionBy("doc_id").orderBy("modified")), F.lit(until))
    due = start_of_day(F.date_add("due_date", 1))
    held = saved.withColumns({"start": F.greatest("modified", due), "end": F.least(replaced, F.lit(until))})
    held = held.filter(X.submitted() & X.unpaid() & F.col("customer_id").isNotNull() & F.col("due_date").isNotNull() & (F.col("start") < F.col("end")))
    amount = X.total(F.col("outstanding_amount"))
    both = F.array(F.struct(F.col("start").alias("at"), amount.alias("change")), F.struct(F.col("end").alias("at"), (-amount).alias("change")))
    return held.select("customer_id", F.inline(both)).filter(F.col("at") < F.lit(until))


def overdue_breaches(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Every unbroken time in which a customer's overdue amount was at or above a company's lowest overdue limit.

    ``ended_at`` is null for a breach that lasts. Companies whose lowest limit
    is 0 block everything and are left out. Both running sums go over range
    chunks, so a customer with most of the invoices spans many tasks.
    """
    chunks = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = steps.groupBy("customer_id", "at").agg(X.total(F.sum("change")).alias("change")).filter("change <> 0")
    overdue = RK.running_sums(moved.withColumn("overdue", F.col("change")), "customer_id", ("at",), ("overdue",), chunks)
    least = L.customer_overdue_limits(customers).filter("has_limits").groupBy("customer_id", "company").agg(F.min(F.coalesce("overdue_limit", F.lit(0))).alias("least"))
    over, was_over = F.col("overdue") >= F.col("least"), F.col("overdue") - F.col("change") >= F.col("least")
    judged = overdue.join(least.filter("least > 0"), "customer_id").filter(over | was_over)
    judged = judged.select(F.struct("customer_id", "company").alias("account"), "at", "overdue", over.alias("over"), (over & ~was_over).cast("long").alias("breach"))
    return RK.running_sums(judged, "account", ("at",), ("breach",), chunks).groupBy("account", "breach").agg(
        F.min("at").alias("started_at"), F.max(F.when(~F.col("over"), F.col("at"))).alias("ended_at"), X.total(F.max("overdue")).alias("highest_overdue")
    ).select("account.*", "started_at", "ended_at", "highest_overdue")
