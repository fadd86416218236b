"""Small ledgers built from Python rows, with defaults for unspecified columns."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from tradecredit.sources import schemas
from tradecredit.sources.ledger import Ledger

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
AS_OF = date(2026, 7, 1)

DEFAULTS = {
    "docstatus": 1,
    "company": "A",
    "modified": T0,
    "is_return": 0,
    "disabled": 0,
    "status": "Unpaid",
}


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v))


def limit_rows(*rows) -> list[tuple]:
    """Child limit rows from (company, limit) pairs, numbered from 1."""
    return [(i + 1, c, money(v)) for i, (c, v) in enumerate(rows)]


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = schemas.TABLES[name]
    out = []
    for i, r in enumerate(rows):
        d = dict(DEFAULTS)
        d["doc_id"] = f"{name}-{i}"
        if name == "submissions":
            d["event_id"] = i + 1
            d["submitted_at"] = T0 + timedelta(seconds=i)
            d["received_at"] = T0 + timedelta(seconds=i)
        d.update(r)
        vals = []
        for f in schema.fields:
            v = d.get(f.name)
            if isinstance(f.dataType, type(schemas.MONEY)) and v is not None:
                v = money(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def ledger(spark: SparkSession, **rows: list[dict]) -> Ledger:
    """A ledger whose tables hold the given rows (every other table empty).

    ``account_settings`` defaults to one row naming the roles
    ``Credit Lead`` and ``Collections Lead``.
    """
    rows.setdefault("account_settings", [{"name": "Accounts Settings", "credit_controller": "Credit Lead", "overdue_controller": "Collections Lead"}])
    return Ledger({n: table(spark, n, rows.get(n, [])) for n in schemas.TABLES})
