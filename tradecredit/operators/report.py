"""The overdue report: customers with overdue invoices and their headroom.

One row per customer having an invoice the host marked Overdue, with the
customer's credit and overdue limits, the value of its submitted sales
orders, its overdue total and what is left under each limit.

By definition the report's overdue total is the invoices' grand total
multiplied by the number of credit-limit rows and by the number of
overdue-limit rows, the figure a flat join of the customer to both limit
tables and its overdue invoices produces. That factor is kept by default;
``count_once=True`` drops it. Every input is
reduced to one row per customer (or customer and company) before joining, so
no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.operators import exposure as E
from tradecredit.operators import limits as L
from tradecredit.sources.ledger import Ledger

REPORT_COLUMNS = [
    "customer_id",
    "customer",
    "credit_limit",
    "overdue_limit",
    "grand_total",
    "overdue",
    "credit_balance",
    "overdue_balance",
]


def _factor(rows: Column) -> Column:
    return F.greatest(F.lit(1), L.row_count(rows)).cast("bigint")


def _finish(df: DataFrame, count_once: bool, keys: list[str]) -> DataFrame:
    overdue = F.col("overdue_total")
    if not count_once:
        overdue = overdue * F.col("credit_factor") * F.col("overdue_factor")
    df = df.withColumn("overdue", X.total(overdue))
    return df.select(
        *keys,
        F.col("customer_name").alias("customer"),
        "credit_limit",
        "overdue_limit",
        "grand_total",
        "overdue",
        X.total(F.col("credit_limit") - F.col("grand_total")).alias("credit_balance"),
        X.total(F.col("overdue_limit") - F.col("overdue")).alias("overdue_balance"),
    )


def _name_filter(df: DataFrame, customer_name: str | None) -> DataFrame:
    if customer_name:
        return df.filter(F.col("customer_name") == F.lit(customer_name))
    return df


def overdue_report(
    ledger: Ledger,
    customer_name: str | None = None,
    count_once: bool = False,
    by_company: bool = False,
) -> DataFrame:
    """Build the report.

    ``customer_name`` keeps customers whose display name equals it exactly;
    empty or None keeps all. ``by_company`` splits each customer by the
    company of its overdue invoices and sets that company's limits against
    that company's orders and invoices.
    """
    customers = _name_filter(ledger.customers, customer_name)
    if by_company:
        return _by_company(ledger, customers, count_once)
    overdue = E.overdue_invoice_total(ledger).select("customer_id", "overdue_total")
    orders = E.customer_order_total(ledger).select("customer_id", F.col("order_total").alias("grand_total"))
    base = customers.select(
        "customer_id",
        "customer_name",
        F.array_min("credit_limits")["credit_limit"].alias("credit_limit"),
        F.array_min("overdue_limits")["credit_limit"].alias("overdue_limit"),
        _factor(F.col("credit_limits")).alias("credit_factor"),
        _factor(F.col("overdue_limits")).alias("overdue_factor"),
    )
    joined = base.join(overdue, "customer_id", "inner").join(orders, "customer_id", "left")
    return _finish(joined, count_once, ["customer_id"])


def _by_company(ledger: Ledger, customers: DataFrame, count_once: bool) -> DataFrame:
    inv = ledger.current("sales_invoices").filter(X.marked_overdue() & F.col("company").isNotNull())
    overdue = inv.groupBy("customer_id", "company").agg(X.total(F.sum("grand_total")).alias("overdue_total"))
    so = ledger.current("sales_orders").filter(X.submitted() & F.col("company").isNotNull())
    orders = so.groupBy("customer_id", "company").agg(X.total(F.sum("grand_total")).alias("grand_total"))
    pairs = customers.select("customer_id", "customer_name", "credit_limits", "overdue_limits").join(
        overdue, "customer_id", "inner"
    )

    def of_company(rows: str) -> Column:
        return F.filter(rows, lambda e: e["company"] == F.col("company"))

    base = pairs.select(
        "customer_id",
        "company",
        "customer_name",
        "overdue_total",
        F.array_min(of_company("credit_limits"))["credit_limit"].alias("credit_limit"),
        F.array_min(of_company("overdue_limits"))["credit_limit"].alias("overdue_limit"),
        _factor(of_company("credit_limits")).alias("credit_factor"),
        _factor(of_company("overdue_limits")).alias("overdue_factor"),
    )
    joined = base.join(orders, ["customer_id", "company"], "left")
    return _finish(joined, count_once, ["customer_id", "company"])
