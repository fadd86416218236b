"""Limits and roles: what each party may owe and who may bypass a gate.

Customer limits live on the customer master as ordered child rows
(``credit_limits`` and ``overdue_limits``, each ``idx, company,
credit_limit``). Lookups by company run with higher-order array functions on
the master row itself, so resolving a customer's limits never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.sources.schemas import MONEY


def first_row_for_company(rows: Column, company: Column, null_safe: bool = False) -> Column:
    """The lowest-``idx`` child row whose company equals ``company``.

    With ``null_safe`` two null companies match; otherwise a null company
    matches nothing. Returns a null struct when no row matches.
    """
    def match(e: Column) -> Column:
        return e["company"].eqNullSafe(company) if null_safe else e["company"] == company

    return F.array_min(F.filter(rows, match))


def credit_limit_for(rows: Column, company: Column) -> Column:
    """The credit limit for one company: first matching row; none or blank is 0."""
    return F.coalesce(first_row_for_company(rows, company)["credit_limit"], F.lit(0).cast(MONEY))


def row_count(rows: Column) -> Column:
    """Number of child rows; a null list counts 0."""
    return F.when(rows.isNull(), 0).otherwise(F.size(rows))


def customer_credit_limit(customers: DataFrame) -> DataFrame:
    """One row per customer and company named in its credit-limit rows.

    ``credit_limit`` is the lowest-idx row's limit for that exact company text,
    0 when blank; ``limit_rows`` counts the rows for that company. Rows with a
    null company form no pair. Customers without rows have no pair, and their
    limit is 0 everywhere.
    """
    companies = F.array_distinct(
        F.transform(F.filter("credit_limits", lambda e: e["company"].isNotNull()), lambda e: e["company"])
    )
    pairs = customers.select("customer_id", "credit_limits", F.explode(companies).alias("company"))
    return pairs.select(
        "customer_id",
        "company",
        credit_limit_for(F.col("credit_limits"), F.col("company")).alias("credit_limit"),
        F.size(F.filter("credit_limits", lambda e: e["company"] == F.col("company"))).cast("bigint").alias("limit_rows"),
    )


def customer_overdue_limits(customers: DataFrame) -> DataFrame:
    """Overdue-limit child rows, one per row, in stored order.

    A customer without rows keeps one row with null fields and
    ``has_limits`` false, so it can still be joined.
    """
    exploded = customers.select(
        "customer_id",
        (row_count(F.col("overdue_limits")) > 0).alias("has_limits"),
        F.explode_outer("overdue_limits").alias("row"),
    )
    return exploded.select(
        "customer_id",
        F.col("row.idx").alias("idx"),
        F.col("row.company").alias("company"),
        F.col("row.credit_limit").alias("overdue_limit"),
        "has_limits",
    )


def supplier_limits(suppliers: DataFrame) -> DataFrame:
    """A supplier's order and billing caps; 0 means no cap and becomes null."""
    zero = F.lit(0).cast(MONEY)
    return suppliers.select(
        "supplier_id",
        F.nullif(F.col("credit_limit"), zero).alias("credit_limit"),
        F.nullif(F.col("billing_limit"), zero).alias("billing_limit"),
    )


def controller_roles(settings: DataFrame) -> DataFrame:
    """The two bypass roles named in the settings, as ``(kind, role)`` rows.

    ``kind`` is ``credit`` or ``overdue``. An unset role names nobody.
    """
    return settings.select(
        F.inline(
            F.array(
                F.struct(F.lit("credit").alias("kind"), F.col("credit_controller").alias("role")),
                F.struct(F.lit("overdue").alias("kind"), F.col("overdue_controller").alias("role")),
            )
        )
    ).filter(F.col("role").isNotNull())


def controller_users(user_roles: DataFrame, settings: DataFrame) -> DataFrame:
    """For each user with roles, whether they hold either bypass role.

    Role text must match exactly. The settings table is a singleton, so the
    role list has at most two rows and is broadcast.
    """
    roles = F.broadcast(controller_roles(settings))
    joined = user_roles.join(roles, "role", "left")
    return joined.groupBy("user_id").agg(
        F.coalesce(F.max(F.col("kind") == "credit"), F.lit(False)).alias("is_credit_controller"),
        F.coalesce(F.max(F.col("kind") == "overdue"), F.lit(False)).alias("is_overdue_controller"),
    )
