"""The chunked parallel fold equals a plain sequential walk, with and without the overflow path."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tradecredit.operators import scan

SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("fold_side", StringType()),
        StructField("party_id", StringType()),
        StructField("fold_lane", StringType()),
        StructField("seq", LongType()),
        StructField("fold_mode", IntegerType()),
        StructField("fold_amount", DecimalType(18, 4)),
        StructField("fold_available", DecimalType(38, 4)),
        StructField("fold_base", DecimalType(38, 4)),
        StructField("fold_limit", DecimalType(18, 4)),
        StructField("fold_ok", BooleanType()),
    ]
)


def random_rows(seed, n_hot=600):
    rnd = random.Random(seed)
    rows = []
    eid = 0

    def money():
        return Decimal(rnd.randint(-2000, 20000)) / 100

    # One customer lane that holds most rows, two small ones, and supplier lanes.
    for party, n in (("C-hot", n_hot), ("C2", 30), ("C3", 5)):
        avail = Decimal(rnd.randint(-500, 3000))
        for i in range(n):
            eid += 1
            mode = scan.CREDIT if rnd.random() < 0.8 else scan.INVOICE
            rows.append((eid, "customer", party, "c", i, mode, money(), avail - Decimal(rnd.randint(0, 300)), None, None, rnd.random() < 0.9))
    for party, lane, mode in (("S1", "po", scan.ORDERS), ("S1", "pi", scan.BILLING), ("S2", "po", scan.ORDERS)):
        base = None if party == "S1" else Decimal(500)
        limit = Decimal(rnd.randint(100, 3000))
        for i in range(200):
            eid += 1
            ok = None if rnd.random() < 0.8 else rnd.random() < 0.5
            rows.append((eid, "supplier", party, lane, i, mode, money(), None, base, limit, ok))
    return rows


def sequential(rows):
    out = {}
    state = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[4])):
        key = r[1:4]
        s, h = state.get(key, (0, False))
        out[r[0]] = (Decimal(s).scaleb(-4), h)
        mode, a, avail, base, limit, ok = r[5], scan._int(r[6]), scan._int(r[7]), scan._int(r[8]), scan._int(r[9]), r[10]
        state[key] = scan.effect(mode, a, scan.allowed_at(mode, a, avail, base, limit, ok, s, h), s, h)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("max_pieces", [scan.MAX_PIECES, 2])
def test_parallel_fold_equals_sequential_walk(spark, monkeypatch, seed, max_pieces):
    monkeypatch.setattr(scan, "MAX_PIECES", max_pieces)
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.event_id: (r.fold_s, r.fold_h) for r in scan.parallel_fold(df, ("seq",), chunks=16).collect()}
    want = sequential(rows)
    assert got == {k: (v[0], v[1]) for k, v in want.items()}


def test_piecewise_function_matches_pointwise_walk():
    rnd = random.Random(7)
    rows = [(rnd.choice([scan.CREDIT, scan.INVOICE, scan.ORDERS]), rnd.randint(-50, 400), rnd.randint(-500, 1500),
             rnd.choice([None, 100]), rnd.randint(0, 1200), rnd.choice([True, False, None])) for _ in range(60)]
    for h0 in (False, True):
        pieces = [(-scan.INF, scan.INF, 0, h0)]
        for mode, a, avail, base, limit, ok in rows:
            ok = ok if mode == scan.ORDERS else bool(ok)
            pieces = scan.apply_row(pieces, mode, a, avail, base, limit, ok)
        for s0 in range(-800, 1600, 37):
            s, h = s0, h0
            for mode, a, avail, base, limit, ok in rows:
                ok = ok if mode == scan.ORDERS else bool(ok)
                s, h = scan.effect(mode, a, scan.allowed_at(mode, a, avail, base, limit, ok, s, h), s, h)
            assert scan.evaluate(pieces, s0) == (s, h)


def test_dominance_counts_across_chunks(spark):
    from datetime import datetime, timedelta, timezone

    from tradecredit.operators.dominance import dominance_counts

    rnd = random.Random(11)
    t0 = datetime(2026, 7, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(500):
        party = "P-hot" if rnd.random() < 0.7 else rnd.choice(["P1", "P2", "P3"])
        sub = t0 + timedelta(minutes=rnd.randint(0, 300))
        rec = sub + timedelta(minutes=rnd.choice([0, 0, 5, 90, 600]))
        rows.append((i, party, sub, rec))
    df = spark.createDataFrame(rows, "event_id long, party_id string, submitted_at timestamp, received_at timestamp")
    got = {r.event_id: r.dominated_by for r in dominance_counts(df, chunks=12).collect()}
    want = {e: sum(1 for _, q, s, r in rows if q == p and s <= sub and r >= rec) for e, p, sub, rec in rows}
    assert got == want
