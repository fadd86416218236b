"""Overdue breaches from a stream of invoice versions: hand-worked, and the same whatever the batches."""

import tempfile
from datetime import date, datetime, timezone

import pytest

from builders import limit_rows, table
from tradecredit.streaming import jobs as streams


def at(month, day, hour=0):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="breaches-")
    customers = [{"customer_id": "C", "overdue_limits": limit_rows(("A", 100), ("A", 150), (None, 60), ("Z", 0))}, {"customer_id": "D", "overdue_limits": limit_rows(("A", 50))}]
    table(spark, "customers", customers).write.parquet(f"{out}/customers.parquet")
    return out


def invoice(name, amount, due, saved, customer="C", **more):
    return {"doc_id": name, "customer_id": customer, "outstanding_amount": amount, "due_date": due, "modified": saved, **more}


FIRST = [invoice("1", 70, date(2026, 2, 1), at(1, 5)), invoice("2", 40, date(2026, 3, 1), at(1, 6)), invoice("2", 40, date(2026, 3, 1), at(1, 6)), invoice("3", 90, None, at(1, 7))]
PAID = [invoice("1", 0, date(2026, 2, 1), at(4, 1, 9))]
# The first invoice had been handed to another customer before it was paid.
LATE = [invoice("1", 70, date(2026, 2, 1), at(3, 10), "D")]


def found(rows):
    return sorted(((r.customer_id, r.company or "", r.started_at.astimezone(timezone.utc), r.ended_at and r.ended_at.astimezone(timezone.utc), int(r.highest_overdue)) for r in rows.collect()), key=str)


def test_due_dates_open_breaches_and_late_versions_correct_them(spark, folder):
    source, out = tempfile.mkdtemp(prefix="invoices-"), tempfile.mkdtemp(prefix="stream-")

    def arrive(rows):
        table(spark, "sales_invoices", rows).write.mode("append").parquet(source)
        return found(streams.stream_overdue_breaches(spark, folder, out=out, source=source, max_files=1))

    assert arrive(FIRST) == [("C", "", at(2, 2), None, 110), ("C", "A", at(3, 2), None, 110)]
    assert arrive(PAID) == [("C", "", at(2, 2), at(4, 1, 9), 110), ("C", "A", at(3, 2), at(4, 1, 9), 110)]
    corrected = [("C", "", at(2, 2), at(3, 10), 110), ("C", "A", at(3, 2), at(3, 10), 110), ("D", "A", at(3, 10), at(4, 1, 9), 70)]
    assert arrive(LATE) == corrected
    assert found(streams.stream_overdue_breaches(spark, folder, source=source)) == corrected
