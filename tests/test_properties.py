"""Properties of screening on generated ledgers: one decision per event, no dependence
on input order or partitioning, and advances never lower available credit."""

from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import AS_OF, T0, ledger, limit_rows
from tradecredit.operators import exposure as E
from tradecredit.operators import gates as G

CUSTOMERS = ["C1", "C2", "C3"]
SUPPLIERS = ["S1", "S2"]
DOC_TYPES = list(G.ALL_GATES) + ["Quotation", "sales order"]

amounts = st.decimals(min_value=-500, max_value=5000, places=2, allow_nan=False, allow_infinity=False)
parties = st.sampled_from(CUSTOMERS + SUPPLIERS + ["X", "", None])


@st.composite
def ledgers(draw):
    limits = {c: limit_rows(*[(co, draw(st.one_of(st.none(), amounts))) for co in draw(st.lists(st.sampled_from(["A", "B", None]), max_size=3))]) for c in CUSTOMERS}
    overdue = {c: limit_rows(*[(co, draw(st.one_of(st.none(), amounts))) for co in draw(st.lists(st.sampled_from(["A", "B", None]), max_size=2))]) for c in CUSTOMERS}
    rows = dict(
        customers=[{"customer_id": c, "credit_limits": limits[c], "overdue_limits": overdue[c]} for c in CUSTOMERS],
        suppliers=[{"supplier_id": s, "credit_limit": draw(st.one_of(st.none(), amounts)), "billing_limit": draw(st.one_of(st.none(), amounts))} for s in SUPPLIERS],
        sales_orders=[{"customer_id": draw(st.sampled_from(CUSTOMERS)), "grand_total": draw(amounts), "per_delivered": draw(st.sampled_from([None, 0.0, 50.0, 100.0])),
                       "docstatus": draw(st.sampled_from([0, 1, 2]))} for _ in range(draw(st.integers(0, 4)))],
        sales_invoices=[{"customer_id": draw(st.sampled_from(CUSTOMERS)), "grand_total": draw(amounts), "outstanding_amount": draw(amounts),
                         "status": draw(st.sampled_from(["Unpaid", "Overdue", "Paid"])), "due_date": AS_OF - timedelta(days=draw(st.integers(-10, 40)))}
                        for _ in range(draw(st.integers(0, 4)))],
        purchase_orders=[{"supplier_id": draw(st.sampled_from(SUPPLIERS)), "grand_total": draw(amounts)} for _ in range(draw(st.integers(0, 3)))],
        user_roles=[{"user_id": "u1", "role": draw(st.sampled_from(["Credit Lead", "Collections Lead", "Buyer"]))}],
        submissions=[
            {"event_id": i + 1, "doc_id": f"D{i}", "doc_type": draw(st.sampled_from(DOC_TYPES)), "party_id": draw(parties), "company": draw(st.sampled_from(["A", "B", None])),
             "amount": draw(st.one_of(st.none(), amounts)), "user_id": draw(st.sampled_from(["u1", "u2", None])),
             "submitted_at": T0 + timedelta(minutes=i), "received_at": T0 + timedelta(minutes=i)}
            for i in range(draw(st.integers(1, 8)))
        ],
    )
    return rows


def decisions(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers())
def test_one_decision_per_event_whatever_the_order_or_partitioning(spark, rows):
    led = ledger(spark, **rows)
    out = G.screen(led, AS_OF)
    got = decisions(out)
    assert len(got) == len(rows["submissions"])
    assert sorted(r[0] for r in got) == sorted(s["event_id"] for s in rows["submissions"])
    shuffled = dict(rows, submissions=list(reversed(rows["submissions"])) * 2)
    led2 = ledger(spark, **shuffled)
    led2.tables["submissions"] = led2.tables["submissions"].repartition(3)
    assert decisions(G.screen(led2, AS_OF)) == got
    for r in out.collect():
        assert (r.message is None) == r.allowed


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers(), st.decimals(min_value=0, max_value=1000, places=2))
def test_an_advance_never_lowers_available_credit(spark, rows, advance):
    before = {(r.customer_id, r.company): r.available_credit for r in E.available_credit(ledger(spark, **rows), AS_OF).collect()}
    with_adv = dict(rows, payment_entries=[{"party_id": "C1", "party_type": "Customer", "payment_type": "Receive",
                                            "unallocated_amount": advance, "paid_amount": advance}])
    after = {(r.customer_id, r.company): r.available_credit for r in E.available_credit(ledger(spark, **with_adv), AS_OF).collect()}
    assert before.keys() == after.keys()
    for k in before:
        assert after[k] >= before[k]
        if k[0] == "C1":
            assert after[k] - before[k] == (advance if advance > 0 else Decimal(0))
