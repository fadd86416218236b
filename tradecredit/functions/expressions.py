"""Column expressions shared by the exposure sums, the gates and the report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradecredit.sources.schemas import TOTAL

SUBMITTED = 1


def submitted() -> Column:
    """A document in the submitted state (docstatus 1)."""
    return F.col("docstatus") == SUBMITTED


def unpaid() -> Column:
    """An invoice with a positive outstanding balance."""
    return F.col("outstanding_amount") > 0


def not_fully_delivered() -> Column:
    return F.coalesce(F.col("per_delivered"), F.lit(0.0)) < 100


def not_fully_billed() -> Column:
    return F.coalesce(F.col("per_billed"), F.lit(0.0)) < 100


def customer_advance() -> Column:
    """Money received from a customer that is not yet matched to an invoice."""
    return (
        (F.col("party_type") == "Customer")
        & (F.col("payment_type") == "Receive")
        & (F.col("unallocated_amount") > 0)
    )


def past_due(as_of) -> Column:
    """Due strictly before ``as_of``; a null due date is never past due."""
    return F.col("due_date") < F.lit(as_of)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def marked_overdue() -> Column:
    """The host's status text says the invoice is overdue."""
    return F.col("status") == "Overdue"


def blank(c: Column) -> Column:
    """Null or empty text."""
    return c.isNull() | (c == "")


def total(c: Column) -> Column:
    """Widen a money expression to the type of totals."""
    return c.cast(TOTAL)


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)


def money_text(c: Column) -> Column:
    """Money as text: two decimals, thousands separators, no symbol.

    The amount is first converted to the nearest double and that double is
    rounded, so 2.675 prints as 2.67. A null prints as 0.00.
    """
    return F.format_number(F.coalesce(c.cast("double"), F.lit(0.0)), 2)
