"""Boundary behaviour of exposure, gates, report, money text and replay on hand-built ledgers."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, ledger, limit_rows
from tradecredit.functions.expressions import money_text
from tradecredit.operators import analytics as A
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G
from tradecredit.operators import replay as RP
from tradecredit.operators import report as R
from tradecredit.plans import jobs


def base_rows(limit=1000):
    """Limit 1000 for company A; invoice 200 unpaid; order 300 99% delivered;
    delivery 100 not billed; advance 50: available credit 450."""
    return dict(
        customers=[{"customer_id": "C1", "customer_name": "One", "credit_limits": limit_rows(("A", limit))}],
        sales_invoices=[{"customer_id": "C1", "grand_total": 200, "outstanding_amount": 200}],
        sales_orders=[{"customer_id": "C1", "grand_total": 300, "per_delivered": 99.0}],
        delivery_notes=[{"customer_id": "C1", "grand_total": 100, "per_billed": None}],
        payment_entries=[{"party_id": "C1", "party_type": "Customer", "payment_type": "Receive", "unallocated_amount": 50, "paid_amount": 50}],
    )


def credit(spark, rows):
    out = E.available_credit(ledger(spark, **rows), AS_OF).collect()
    return {(r.customer_id, r.company): r.available_credit for r in out}


def decisions(spark, rows, subs, gates=G.ALL_GATES):
    led = ledger(spark, submissions=subs, **rows)
    return [(r.reason, r.measured, r.threshold) for r in G.screen(led, AS_OF, gates).orderBy("event_id").collect()]


def reasons(spark, rows, subs, gates=G.ALL_GATES):
    return [r[0] for r in decisions(spark, rows, subs, gates)]


def test_available_credit_counts_partly_done_documents_in_full(spark):
    assert credit(spark, base_rows()) == {("C1", "A"): Decimal("450")}


def test_drafts_settled_documents_and_payments_out_do_not_count(spark):
    rows = base_rows()
    rows["sales_orders"] += [{"customer_id": "C1", "grand_total": 999, "docstatus": 0}, {"customer_id": "C1", "grand_total": 999, "per_delivered": 100.0}]
    rows["sales_invoices"] += [{"customer_id": "C1", "grand_total": -70, "outstanding_amount": -70}]
    rows["payment_entries"] += [{"party_id": "C1", "party_type": "Customer", "payment_type": "Pay", "unallocated_amount": 500, "paid_amount": 500}]
    assert credit(spark, rows) == {("C1", "A"): Decimal("450")}


def test_negative_unbilled_delivery_raises_credit(spark):
    rows = base_rows()
    rows["delivery_notes"] += [{"customer_id": "C1", "grand_total": -40, "per_billed": 0.0}]
    assert credit(spark, rows) == {("C1", "A"): Decimal("490")}


def test_exposure_spans_companies_but_limits_do_not(spark):
    rows = dict(
        customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", 1000))}],
        sales_orders=[{"customer_id": "C1", "company": "B", "grand_total": 300}],
    )
    assert credit(spark, rows) == {("C1", "A"): Decimal("700")}
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "company": "B", "amount": 1}]
    assert decisions(spark, rows, subs)[0] == ("credit_limit", Decimal("1"), Decimal("-300"))


def test_first_limit_row_of_a_company_wins_and_blank_is_zero(spark):
    rows = dict(customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", None), ("A", 500))}])
    assert credit(spark, rows) == {("C1", "A"): Decimal("0")}


def test_credit_test_is_strict_and_exact(spark):
    subs = [{"doc_type": t, "party_id": "C1", "amount": a} for t in ("Sales Order", "Delivery Note") for a in ("450", "450.01")]
    assert reasons(spark, base_rows(), subs) == ["within_limit", "credit_limit"] * 2
    rows = dict(
        customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", "0.30"))}],
        sales_invoices=[{"customer_id": "C1", "grand_total": "0.10", "outstanding_amount": "0.10"}],
    )
    assert reasons(spark, rows, [{"doc_type": "Sales Order", "party_id": "C1", "amount": "0.20"}]) == ["within_limit"]


def test_no_credit_limit_means_zero(spark):
    rows = dict(customers=[{"customer_id": "C1"}])
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "amount": a} for a in (0, None, 1)]
    assert reasons(spark, rows, subs) == ["within_limit", "within_limit", "credit_limit"]


def test_blank_party_skips_the_sales_gates(spark):
    subs = [{"doc_type": "Sales Order", "party_id": None, "amount": 10**9}, {"doc_type": "Delivery Note", "party_id": "", "amount": 10**9}]
    assert reasons(spark, base_rows(), subs) == ["no_party", "no_party"]


def test_credit_block_comes_first_and_roles_do_not_bypass_sales_orders(spark):
    rows = base_rows()
    rows["customers"][0]["overdue_limits"] = limit_rows(("A", 0))
    rows["user_roles"] = [{"user_id": "u", "role": "Credit Lead"}, {"user_id": "u", "role": "Collections Lead"}]
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "amount": 10**6, "user_id": "u"}, {"doc_type": "Sales Order", "party_id": "C1", "amount": 1, "user_id": "u"}]
    assert reasons(spark, rows, subs) == ["credit_limit", "overdue_limit"]


def test_past_due_needs_a_due_date_before_the_snapshot(spark):
    rows = dict(
        sales_invoices=[
            {"customer_id": "C1", "grand_total": 10, "outstanding_amount": 10, "due_date": date(2026, 6, 30)},
            {"customer_id": "C1", "grand_total": 20, "outstanding_amount": 20, "due_date": AS_OF},
            {"customer_id": "C1", "grand_total": 40, "outstanding_amount": 40, "due_date": None},
        ]
    )
    out = E.overdue_by_due_date(ledger(spark, **rows), AS_OF).collect()
    assert [(r.customer_id, r.overdue_amount) for r in out] == [("C1", Decimal("10"))]


def test_zero_overdue_limit_blocks_orders_but_not_invoices_without_history(spark):
    rows = dict(customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", 1000)), "overdue_limits": limit_rows(("A", 0))}])
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "amount": 1}, {"doc_type": "Sales Invoice", "party_id": "C1", "amount": 1}]
    assert reasons(spark, rows, subs) == ["overdue_limit", "no_history"]


def test_first_reached_overdue_row_is_reported(spark):
    rows = dict(
        customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", 1000)), "overdue_limits": limit_rows(("A", 500), ("A", 100), ("A", 50))}],
        sales_invoices=[{"customer_id": "C1", "grand_total": 100, "outstanding_amount": 100, "due_date": date(2026, 1, 1)}],
    )
    assert decisions(spark, rows, [{"doc_type": "Sales Order", "party_id": "C1", "amount": 1}]) == [("overdue_limit", Decimal("100"), Decimal("100"))]


def test_order_gate_checks_its_company_and_invoice_gate_every_company(spark):
    rows = dict(
        customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", 10**6)), "overdue_limits": limit_rows(("A", 500), ("B", 50))}],
        sales_invoices=[{"customer_id": "C1", "grand_total": 100, "outstanding_amount": 100, "due_date": date(2026, 1, 1), "status": "Overdue"}],
    )
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "amount": 1}, {"doc_type": "Sales Invoice", "party_id": "C1", "amount": 1}]
    assert reasons(spark, rows, subs) == ["within_limit", "overdue_limit"]


def test_null_companies_match_for_overdue_rows_only(spark):
    rows = dict(customers=[{"customer_id": "C1", "credit_limits": limit_rows((None, 500)), "overdue_limits": limit_rows((None, 0))}])
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "company": None, "amount": 0}]
    assert reasons(spark, rows, subs) == ["overdue_limit"]
    assert credit(spark, rows) == {}


def test_three_meanings_of_overdue(spark):
    rows = dict(sales_invoices=[{"customer_id": "C1", "docstatus": 2, "status": "Overdue", "grand_total": 100, "outstanding_amount": 30, "due_date": date(2026, 1, 1)}])
    led = ledger(spark, **rows)
    assert E.overdue_by_due_date(led, AS_OF).count() == 0
    assert [r.overdue_amount for r in E.overdue_by_status(led).collect()] == [Decimal("30")]
    assert [r.overdue_total for r in E.overdue_invoice_total(led).collect()] == [Decimal("100")]


def test_blank_overdue_limit_counts_as_zero_for_invoices(spark):
    rows = dict(
        customers=[{"customer_id": "C1", "overdue_limits": limit_rows(("A", None))}],
        sales_invoices=[{"customer_id": "C1", "grand_total": 10, "outstanding_amount": 10, "status": "Overdue"}],
    )
    assert reasons(spark, rows, [{"doc_type": "Sales Invoice", "party_id": "C1", "amount": 5}]) == ["overdue_limit"]


def test_purchase_order_gate_ignores_its_own_amount(spark):
    sup = [{"supplier_id": "S1", "credit_limit": 1000}]
    assert reasons(spark, dict(suppliers=sup, purchase_orders=[{"supplier_id": "S1", "grand_total": 999}]),
                   [{"doc_type": "Purchase Order", "party_id": "S1", "amount": 10**6}]) == ["within_limit"]
    assert decisions(spark, dict(suppliers=sup, purchase_orders=[{"supplier_id": "S1", "grand_total": 1000}]),
                     [{"doc_type": "Purchase Order", "party_id": "S1", "amount": 1}]) == [("credit_limit", Decimal("1000"), Decimal("1000"))]


def test_zero_supplier_limit_is_none_and_missing_history_passes(spark):
    subs = [{"doc_type": "Purchase Order", "party_id": "S1", "amount": 1}]
    assert reasons(spark, dict(suppliers=[{"supplier_id": "S1", "credit_limit": 0}], purchase_orders=[{"supplier_id": "S1", "grand_total": 5000}]), subs) == ["no_limit"]
    assert reasons(spark, dict(suppliers=[{"supplier_id": "S1", "credit_limit": -1}]), subs) == ["no_history"]


def test_each_purchase_gate_has_its_own_bypass_role(spark):
    rows = dict(
        suppliers=[{"supplier_id": "S1", "credit_limit": 10, "billing_limit": 10}],
        purchase_orders=[{"supplier_id": "S1", "grand_total": 100}],
        purchase_invoices=[{"doc_id": "PI1", "supplier_id": "S1", "grand_total": 100, "outstanding_amount": 100}],
        user_roles=[{"user_id": "u", "role": "Credit Lead"}],
    )
    subs = [{"doc_type": "Purchase Order", "party_id": "S1", "user_id": "u"}, {"doc_type": "Purchase Invoice", "party_id": "S1", "user_id": "u"}]
    assert reasons(spark, rows, subs) == ["bypass", "billing_limit"]
    rows["account_settings"] = [{"name": "Accounts Settings", "credit_controller": None, "overdue_controller": None}]
    assert reasons(spark, rows, subs) == ["credit_limit", "billing_limit"]


def test_direct_billing_weights_by_lines_without_an_order(spark):
    rows = dict(
        purchase_invoices=[
            {"doc_id": "P100", "supplier_id": "S1", "grand_total": 100, "outstanding_amount": 100},
            {"doc_id": "P50", "supplier_id": "S1", "grand_total": 50, "outstanding_amount": 50},
            {"doc_id": "P70", "supplier_id": "S1", "grand_total": 70, "outstanding_amount": 70},
            {"doc_id": "P9", "supplier_id": "S1", "grand_total": 9, "outstanding_amount": 9},
        ],
        purchase_invoice_items=[{"doc_id": "P100", "idx": i, "purchase_order": None} for i in (1, 2, 3)]
        + [{"doc_id": "P100", "idx": 4, "purchase_order": "PO1"}, {"doc_id": "P70", "idx": 1, "purchase_order": "PO2"}, {"doc_id": "P9", "idx": 1, "purchase_order": ""}],
    )
    led = ledger(spark, **rows)
    assert [r.direct_billing for r in E.supplier_direct_billing(led).collect()] == [Decimal("350")]
    assert [r.direct_billing for r in E.supplier_direct_billing(led, count_once=True).collect()] == [Decimal("150")]
    only_ordered = dict(suppliers=[{"supplier_id": "S1", "billing_limit": 10}], purchase_invoices=[rows["purchase_invoices"][2]],
                        purchase_invoice_items=[rows["purchase_invoice_items"][4]])
    assert reasons(spark, only_ordered, [{"doc_type": "Purchase Invoice", "party_id": "S1"}]) == ["no_history"]


def test_unknown_parties_are_blocked(spark):
    subs = [{"doc_type": t, "party_id": "X"} for t in ("Sales Invoice", "Purchase Order", "Purchase Invoice")]
    assert reasons(spark, dict(customers=[{"customer_id": "C1"}], suppliers=[{"supplier_id": "S1"}]), subs) == ["unknown_party"] * 3


def report_rows(**kw):
    return dict(
        customers=[{"customer_id": "C1", "customer_name": "O'Neil", "credit_limits": limit_rows(("A", 1000), ("B", 2000)),
                    "overdue_limits": limit_rows(("A", 300), ("B", 400))}],
        sales_invoices=[{"customer_id": "C1", "status": "Overdue", "grand_total": 100, "outstanding_amount": 100},
                        {"customer_id": "C1", "company": "B", "status": "Overdue", "grand_total": 50, "outstanding_amount": 50}],
        sales_orders=[{"customer_id": "C1", "grand_total": 600}],
        **kw,
    )


def test_report_multiplies_overdue_by_limit_rows(spark):
    r = R.overdue_report(ledger(spark, **report_rows())).collect()
    assert [(x.overdue, x.overdue_balance, x.credit_balance) for x in r] == [(Decimal("600"), Decimal("-300"), Decimal("400"))]
    r = R.overdue_report(ledger(spark, **report_rows()), count_once=True).collect()
    assert [(x.overdue, x.overdue_balance, x.credit_balance) for x in r] == [(Decimal("150"), Decimal("150"), Decimal("400"))]


def test_report_by_company_sets_each_company_against_its_own_limits(spark):
    r = R.overdue_report(ledger(spark, **report_rows()), by_company=True).orderBy("company").collect()
    assert [(x.company, x.overdue, x.grand_total, x.credit_balance) for x in r] == [
        ("A", Decimal("100"), Decimal("600"), Decimal("400")),
        ("B", Decimal("50"), None, None),
    ]


def test_report_nulls_and_missing_rows(spark):
    rows = dict(customers=[{"customer_id": "C1"}, {"customer_id": "C2", "credit_limits": limit_rows(("A", 5))}],
                sales_invoices=[{"customer_id": "C1", "status": "Overdue", "grand_total": 100, "outstanding_amount": 1}],
                sales_orders=[{"customer_id": "C2", "grand_total": 1}])
    r = R.overdue_report(ledger(spark, **rows)).collect()
    assert [(x.customer_id, x.overdue, x.credit_limit, x.grand_total, x.credit_balance, x.overdue_balance) for x in r] == [
        ("C1", Decimal("100"), None, None, None, None)
    ]


def test_report_name_filter_is_exact(spark):
    rows = report_rows()
    rows["customers"].append(dict(rows["customers"][0], customer_id="C2"))
    rows["sales_invoices"].append({"customer_id": "C2", "status": "Overdue", "grand_total": 1, "outstanding_amount": 1})
    led = ledger(spark, **rows)
    assert R.overdue_report(led, customer_name="O'Neil").count() == 2
    assert R.overdue_report(led, customer_name="o'neil").count() == 0
    assert R.overdue_report(led, customer_name="C1").count() == 0


@pytest.mark.parametrize(
    "value,text", [("1234567.5", "1,234,567.50"), ("-1234.5", "-1,234.50"), (None, "0.00"), ("2.675", "2.67")]
)
def test_money_text(spark, value, text):
    df = spark.createDataFrame([(None if value is None else Decimal(value),)], "v decimal(18,4)")
    assert df.select(money_text(F.col("v")).alias("t")).first().t == text


def test_shipped_registration_gates_only_purchases(spark):
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "amount": 10**9}]
    assert reasons(spark, base_rows(), subs, G.SHIPPED_GATES) == ["not_gated"]


def test_replay_is_a_fold_not_a_running_sum(spark):
    rows = dict(customers=[{"customer_id": "C1", "credit_limits": limit_rows(("A", 100))}])
    subs = [{"doc_type": "Sales Order", "party_id": "C1", "amount": a} for a in (60, 50, 40)]
    led = ledger(spark, submissions=subs, **rows)
    assert [r.reason for r in G.screen(led, AS_OF).orderBy("event_id").collect()] == ["within_limit"] * 3
    assert [r.allowed for r in RP.replay(led, AS_OF).orderBy("event_id").collect()] == [True, False, True]


def test_replay_gives_suppliers_history(spark):
    rows = dict(suppliers=[{"supplier_id": "S1", "credit_limit": 100}])
    subs = [{"doc_type": "Purchase Order", "party_id": "S1", "amount": a} for a in (80, 80, 1)]
    led = ledger(spark, submissions=subs, **rows)
    assert [r.reason for r in RP.replay(led, AS_OF).orderBy("event_id").collect()] == ["no_history", "within_limit", "credit_limit"]


def test_overdue_risk_score_by_hand(spark):
    from tradecredit.operators.analytics import customer_overdue_risk

    rows = dict(
        sales_invoices=[
            {"customer_id": "C1", "grand_total": 100, "outstanding_amount": 100, "due_date": date(2026, 5, 2)},
            {"customer_id": "C1", "grand_total": 100, "outstanding_amount": 100, "due_date": date(2026, 8, 1)},
            {"customer_id": "C2", "grand_total": 100, "outstanding_amount": 0, "due_date": date(2026, 1, 1)},
        ],
        payment_entries=[{"party_id": "C1", "party_type": "Customer", "payment_type": "Receive", "unallocated_amount": 50, "paid_amount": 50}],
    )
    got = {r.customer_id: r for r in customer_overdue_risk(ledger(spark, **rows), AS_OF).collect()}
    prior = 1 / 3
    c1 = (0.5 * (1 + 5 * prior) / 7 + 0.3 * 0.5 + 0.2 * 60 / 180) * (1 - 0.5 * 0.5)
    c2 = 0.5 * (5 * prior) / 6
    assert got["C1"].risk_score == pytest.approx(c1) and got["C2"].risk_score == pytest.approx(c2)
    assert (got["C1"].risk_band, got["C2"].risk_band) == ("medium", "low")


def test_purchase_gates_read_no_customer_documents(spark, data_dir):
    files = jobs.purchase_order_gate(spark, f"{data_dir}/sf0.001").inputFiles()
    read = {f.rsplit("/", 1)[1].split(".")[0] for f in files}
    assert "purchase_orders" in read and not read & {"sales_orders", "delivery_notes", "sales_invoices", "payment_entries", "customers"}


def test_late_means_more_than_an_hour_to_the_microsecond(spark):
    made = datetime(2026, 7, 1, 8, 0, 0)
    rows = [(i, "S", made, made + timedelta(seconds=3600, microseconds=us)) for i, us in enumerate((0, 1, 500_000))]
    subs = spark.createDataFrame(rows, "event_id long, party_id string, submitted_at timestamp, received_at timestamp")
    assert sorted((r.event_id, r.delay_seconds) for r in A.late_submissions(subs).collect()) == [(1, 3600), (2, 3600)]


def test_supplier_billing_aging_sums_to_direct_billing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    aged = jobs.supplier_billing_aging(spark, folder).groupBy("supplier_id").agg(F.sum("direct_billing").alias("aged"))
    whole = jobs.supplier_direct_billing(spark, folder).join(aged, "supplier_id", "left")
    assert whole.filter("direct_billing <> coalesce(aged, 0)").count() == 0 < whole.count()
