"""Declared schemas of the ledger tables.

Every table is read with one of these schemas, so a file whose column types
drift fails the scan instead of silently changing arithmetic. Money is
``decimal(18,4)`` in a single currency; timestamps are instants (UTC).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LIMIT_ROW = _s(("idx", IntegerType()), ("company", StringType()), ("credit_limit", MONEY))

CUSTOMERS = _s(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("customer_group", StringType()),
    ("territory", StringType()),
    ("disabled", IntegerType()),
    ("credit_limits", ArrayType(LIMIT_ROW)),
    ("overdue_limits", ArrayType(LIMIT_ROW)),
    ("modified", TimestampType()),
)

SUPPLIERS = _s(
    ("supplier_id", StringType()),
    ("supplier_name", StringType()),
    ("supplier_group", StringType()),
    ("credit_limit", MONEY),
    ("billing_limit", MONEY),
    ("modified", TimestampType()),
)

SALES_ORDERS = _s(
    ("doc_id", StringType()),
    ("customer_id", StringType()),
    ("company", StringType()),
    ("docstatus", IntegerType()),
    ("transaction_date", DateType()),
    ("delivery_date", DateType()),
    ("grand_total", MONEY),
    ("per_delivered", DoubleType()),
    ("status", StringType()),
    ("owner", StringType()),
    ("modified", TimestampType()),
)

DELIVERY_NOTES = _s(
    ("doc_id", StringType()),
    ("customer_id", StringType()),
    ("company", StringType()),
    ("docstatus", IntegerType()),
    ("posting_date", DateType()),
    ("is_return", IntegerType()),
    ("grand_total", MONEY),
    ("per_billed", DoubleType()),
    ("status", StringType()),
    ("modified", TimestampType()),
)

SALES_INVOICES = _s(
    ("doc_id", StringType()),
    ("customer_id", StringType()),
    ("company", StringType()),
    ("docstatus", IntegerType()),
    ("posting_date", DateType()),
    ("due_date", DateType()),
    ("is_return", IntegerType()),
    ("grand_total", MONEY),
    ("outstanding_amount", MONEY),
    ("status", StringType()),
    ("remarks", StringType()),
    ("modified", TimestampType()),
)

PAYMENT_ENTRIES = _s(
    ("doc_id", StringType()),
    ("party_type", StringType()),
    ("party_id", StringType()),
    ("payment_type", StringType()),
    ("company", StringType()),
    ("docstatus", IntegerType()),
    ("posting_date", DateType()),
    ("paid_amount", MONEY),
    ("unallocated_amount", MONEY),
    ("modified", TimestampType()),
)

PURCHASE_ORDERS = _s(
    ("doc_id", StringType()),
    ("supplier_id", StringType()),
    ("company", StringType()),
    ("docstatus", IntegerType()),
    ("transaction_date", DateType()),
    ("grand_total", MONEY),
    ("per_received", DoubleType()),
    ("status", StringType()),
    ("modified", TimestampType()),
)

PURCHASE_INVOICES = _s(
    ("doc_id", StringType()),
    ("supplier_id", StringType()),
    ("company", StringType()),
    ("docstatus", IntegerType()),
    ("posting_date", DateType()),
    ("due_date", DateType()),
    ("bill_no", StringType()),
    ("is_return", IntegerType()),
    ("grand_total", MONEY),
    ("outstanding_amount", MONEY),
    ("status", StringType()),
    ("modified", TimestampType()),
)

PURCHASE_INVOICE_ITEMS = _s(
    ("doc_id", StringType()),
    ("idx", IntegerType()),
    ("item_code", StringType()),
    ("qty", DoubleType()),
    ("amount", MONEY),
    ("purchase_order", StringType()),
)

USER_ROLES = _s(("user_id", StringType()), ("role", StringType()))

ACCOUNT_SETTINGS = _s(
    ("name", StringType()),
    ("credit_controller", StringType()),
    ("overdue_controller", StringType()),
    ("over_billing_allowance", DoubleType()),
    ("modified", TimestampType()),
)

SUBMISSIONS = _s(
    ("event_id", LongType()),
    ("doc_type", StringType()),
    ("doc_id", StringType()),
    ("party_id", StringType()),
    ("company", StringType()),
    ("amount", MONEY),
    ("user_id", StringType()),
    ("submitted_at", TimestampType()),
    ("received_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "sales_orders": SALES_ORDERS,
    "delivery_notes": DELIVERY_NOTES,
    "sales_invoices": SALES_INVOICES,
    "payment_entries": PAYMENT_ENTRIES,
    "purchase_orders": PURCHASE_ORDERS,
    "purchase_invoices": PURCHASE_INVOICES,
    "purchase_invoice_items": PURCHASE_INVOICE_ITEMS,
    "user_roles": USER_ROLES,
    "account_settings": ACCOUNT_SETTINGS,
    "submissions": SUBMISSIONS,
}

# The six document extracts: one row per stored version of a document.
DOCUMENT_TABLES = (
    "sales_orders",
    "delivery_notes",
    "sales_invoices",
    "payment_entries",
    "purchase_orders",
    "purchase_invoices",
)

# Column that links each document table to its party, and the column that
# carries the document's value.
PARTY_COLUMN = {
    "sales_orders": "customer_id",
    "delivery_notes": "customer_id",
    "sales_invoices": "customer_id",
    "payment_entries": "party_id",
    "purchase_orders": "supplier_id",
    "purchase_invoices": "supplier_id",
}
AMOUNT_COLUMN = {
    "sales_orders": "grand_total",
    "delivery_notes": "grand_total",
    "sales_invoices": "grand_total",
    "payment_entries": "paid_amount",
    "purchase_orders": "grand_total",
    "purchase_invoices": "grand_total",
}

DECISION = _s(
    ("event_id", LongType()),
    ("doc_type", StringType()),
    ("doc_id", StringType()),
    ("party_id", StringType()),
    ("allowed", BooleanType()),
    ("reason", StringType()),
    ("measured", TOTAL),
    ("threshold", TOTAL),
    ("message", StringType()),
)
