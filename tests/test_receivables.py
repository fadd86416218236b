"""Hand-worked ledgers for advances, payment records, duplicates, unbacked lines and the backtest."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from builders import ledger, limit_rows

from tradecredit.operators import analytics as A
from tradecredit.operators import queues as Q
from tradecredit.operators import receivables as V
from tradecredit.operators.backtest import backtest_sales_gates
from tradecredit.operators.receivables import allocate_advances, customer_payment_record

JAN = datetime(2026, 1, 1, tzinfo=timezone.utc)


def day(n, **more):
    return JAN + timedelta(days=n, **more)


def receipt(doc, amount, posted, party="C"):
    return {"doc_id": doc, "party_type": "Customer", "party_id": party, "payment_type": "Receive", "posting_date": posted, "unallocated_amount": amount}


def invoice(doc, amount, due, party="C", **more):
    return {"doc_id": doc, "customer_id": party, "outstanding_amount": amount, "grand_total": 100, "due_date": due, **more}


def test_receipts_pay_the_oldest_invoices_first(spark):
    led = ledger(
        spark,
        payment_entries=[receipt("P2", 50, date(2026, 2, 1)), receipt("P1", 70, date(2026, 1, 1)), receipt("P3", 9, date(2026, 1, 1), "D"), receipt("P4", 9, date(2026, 1, 1), "")],
        sales_invoices=[invoice("I3", 40, None), invoice("I1", 30, date(2026, 1, 5)), invoice("I2", 40, date(2026, 1, 6)), invoice("I4", 40, None), invoice("I5", 9, None, "")],
    )
    got = {(r.customer_id, r.payment_id, r.invoice_id): int(r.allocated) for r in allocate_advances(led).collect()}
    # P1 ends exactly where I2 does; D has no invoice.
    assert got == {("C", "P1", "I1"): 30, ("C", "P1", "I2"): 40, ("C", "P2", "I3"): 40, ("C", "P2", "I4"): 10}


def test_a_reopened_invoice_counts_from_its_last_settlement(spark):
    due = date(2026, 1, 11)
    led = ledger(
        spark,
        sales_invoices=[
            invoice("I1", 10, due, modified=day(0)),
            invoice("I1", 0, due, modified=day(5)),
            invoice("I1", 10, due, modified=day(6)),
            invoice("I1", 0, due, modified=day(13)),
            invoice("I1", 0, due, modified=day(13)),
            invoice("I1", 0, due, modified=day(20)),
            invoice("I2", 0, due, modified=day(9)),
            invoice("I3", 5, due, modified=day(9)),
            invoice("I4", 0, None, modified=day(9)),
        ],
    )
    (r,) = customer_payment_record(led).collect()
    assert tuple(r) == ("C", 2, 1, 1.0, 3)


def test_duplicate_customers_share_exposure_and_limits(spark):
    led = ledger(
        spark,
        customers=[
            {"customer_id": "C2", "customer_name": " ACME  Ltd\n", "credit_limits": limit_rows(("A", 10), ("A", 99), ("B", 5))},
            {"customer_id": "C1", "customer_name": "Acme Ltd", "disabled": 1},
            {"customer_id": "C3", "customer_name": "Acme Ltd."},
            {"customer_id": "C4", "customer_name": " "},
            {"customer_id": "C5", "customer_name": ""},
        ],
        sales_invoices=[invoice("I1", 30, None, "C1"), invoice("I2", 4, None, "C2")],
    )
    (r,) = A.duplicate_customers(led).collect()
    assert tuple(r) == ("acme ltd", ["C1", "C2"], Decimal(15), Decimal(34))


def test_lines_have_the_first_fault_that_applies(spark):
    def line(i, order, doc="I"):
        return {"doc_id": doc, "idx": i, "item_code": "x", "qty": 1.0, "amount": 2, "purchase_order": order}

    led = ledger(
        spark,
        purchase_invoices=[{"doc_id": "I", "supplier_id": "S", "outstanding_amount": 7}, {"doc_id": "J", "outstanding_amount": 7}],
        purchase_orders=[{"doc_id": "good", "supplier_id": "S"}, {"doc_id": "draft", "supplier_id": "T", "docstatus": 0}, {"doc_id": "other", "supplier_id": "T"}, {"doc_id": "none"}],
        purchase_invoice_items=[line(i, o) for i, o in enumerate([None, "", " \t", "Good", "good", "draft", "other", "other"])] + [line(1, "none", "J")],
    )
    got = {(r.doc_id, r.fault): (r.lines, int(r.line_amount)) for r in A.unbacked_invoice_lines(led).collect()}
    assert got == {("I", "empty"): (2, 4), ("I", "unknown_order"): (1, 2), ("I", "not_submitted"): (1, 2), ("I", "other_supplier"): (2, 4), ("J", "other_supplier"): (1, 2)}


def test_backtest_sees_the_ledger_just_before_each_submission(spark):
    def order(doc, amount, at, **more):
        return {"doc_id": doc, "customer_id": "C", "grand_total": amount, "modified": at, **more}

    led = ledger(
        spark,
        customers=[{"customer_id": "C", "credit_limits": limit_rows(("A", 100)), "overdue_limits": limit_rows(("A", 20))}],
        sales_orders=[
            order("first", 60, day(0)),
            order("same instant", 100, day(1)),
            order("twin", 40, day(1)),
            order("delivered", 10, day(2)),
            order("first", 60, day(2), per_delivered=100.0),
            order("same instant", 100, day(2), docstatus=2),
            order("twin", 40, day(2), docstatus=2),
            order("on due date", 1, day(4)),
            order("day after", 1, day(5)),
        ],
        sales_invoices=[invoice("I", 20, date(2026, 1, 5), modified=day(3)), invoice("I", 20, date(2026, 1, 5), modified=day(6), status="Overdue"), invoice("K", 1, None, modified=day(7))],
    )
    got = {r.doc_id: (r.reason, r.measured, r.threshold) for r in backtest_sales_gates(led).collect()}
    assert got == {
        "first": ("within_limit", None, None),
        "same instant": ("credit_limit", 100, 40),
        "twin": ("within_limit", None, None),
        "delivered": ("credit_limit", 10, -100),
        "on due date": ("within_limit", None, None),
        "day after": ("overdue_limit", 20, 20),
        "I": ("no_history", None, None),
        "K": ("overdue_limit", 20, 20),
    }


def one_character_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    return any(short[:i] + short[i + (len(a) == len(b)) :] == long[:i] + long[i + 1 :] for i in range(len(long)))


def test_customers_under_nearly_equal_names(spark):
    """Against a comparison of all pairs; the names are made up."""
    names = ["Nordal Foods", " nordahl  FOODS", "nordahl food", "Nordal foods", "x", "y", "xy", "abcd", "abdc", "Žito d.o.o.", "zito d.o.o.", "alone", "", "aab", "ab"]
    led = ledger(spark, customers=[{"customer_id": f"C{i:02}", "customer_name": n, "credit_limits": limit_rows(("A", 10 + i))} for i, n in enumerate(names)])
    clean = [" ".join(n.lower().split()) for n in names]
    groups = {n: {n} for n in clean if n}
    for a in list(groups):
        for b in list(groups):
            if one_character_apart(a, b) and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for n in groups[a]:
                    groups[n] = groups[a]
    want = {tuple(sorted(g)): sorted(f"C{i:02}" for i, n in enumerate(clean) if n in g) for g in groups.values() if len(g) > 1}
    found = A.near_duplicate_customers(led).collect()
    assert {tuple(r.names): r.customer_ids for r in found} == want
    assert all(r.first_id == r.customer_ids[0] and r.credit_limit == sum(10 + int(i[1:]) for i in r.customer_ids) for r in found)


def test_unpaid_share_of_a_hand_worked_group(spark):
    """Paid after 1 day, open since 2 days, paid after 3 days: two thirds are unpaid after 1 day, none after 3."""
    day = date(2026, 1, 1)
    bills = [
        {"doc_id": "A", "posting_date": day, "outstanding_amount": 0, "modified": datetime(2026, 1, 2, tzinfo=timezone.utc)},
        {"doc_id": "B", "posting_date": date(2026, 1, 8), "outstanding_amount": 5},
        {"doc_id": "C", "posting_date": day, "outstanding_amount": 0, "modified": datetime(2026, 1, 4, tzinfo=timezone.utc)},
    ]
    found = V.payment_survival(ledger(spark, sales_invoices=[{"customer_id": "X", **b} for b in bills]), date(2026, 1, 10)).collect()
    assert [(r.days, r.at_risk, r.paid, round(r.unpaid_share, 9)) for r in sorted(found)] == [(1, 3, 1, round(2 / 3, 9)), (3, 1, 1, 0)]


def test_least_limits_of_a_queue(spark):
    orders = [{"doc_type": "Sales Order", "party_id": "X", "amount": a} for a in (60, -20, 50)] + [{"doc_type": "Sales Invoice", "party_id": "X", "amount": 999}]
    row, = Q.queue_credit_limits(ledger(spark, submissions=orders)).collect()
    assert (row.party_id, row.company, row.needed_limit, row.current_limit) == ("X", "A", 90, 0)


def test_orders_that_fit_only_one_by_one(spark):
    """70 hours apart is one run, 72 hours start the next; a retry of one document isn't a split."""
    def order(doc, hours, amount, party="X", user="u"):
        return {"doc_type": "Sales Order", "doc_id": doc, "party_id": party, "amount": amount, "user_id": user, "submitted_at": day(0, hours=hours)}

    submissions = [
        order("A", 0, 60, user="b"), order("B", 70, 50, user="a"), order("C", 142, 90), order("D", 143, 5),
        order("E", 0, 60, "Y"), order("E", 1, 60, "Y"), order("F", 0, 60, "Z"), order("G", 1, 101, "Z"),
    ]
    customers = [{"customer_id": c, "customer_name": c, "credit_limits": limit_rows(("A", 100))} for c in "XYZ"]
    found = Q.split_orders(ledger(spark, customers=customers, submissions=submissions)).collect()
    assert [(r.party_id, r.orders, r.total, r.available_credit, r.users) for r in found] == [("X", 2, 110, 100, ["a", "b"])]


def test_bills_entered_twice(spark):
    numbers = ["INV/24/17", "inv-24-17 ", "INV/2/417", None, "--", "--", "Über 7", "ÜBER—7"]
    bills = [{"doc_id": f"P{i}", "supplier_id": "S", "bill_no": n, "grand_total": 5 + (i == 7), "outstanding_amount": 1} for i, n in enumerate(numbers)]
    found = A.duplicate_supplier_bills(ledger(spark, purchase_invoices=bills + [{"doc_id": "Q", "supplier_id": "T", "bill_no": "INV 24 17", "grand_total": 5, "outstanding_amount": 1}])).collect()
    assert sorted((r.bill, r.doc_ids, r.same_total, r.grand_total) for r in found) == [("inv 24 17", ["P0", "P1"], True, 10), ("über 7", ["P6", "P7"], False, 11)]
