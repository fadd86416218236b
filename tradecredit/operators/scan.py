"""An exact, parallel in-order fold of each party's documents.

Replay carries one running figure per *lane* of a party: customer exposure
(lane ``c``), supplier order total (``po``) and supplier direct billing
(``pi``). The state of a lane is ``(s, h)``: the amount added so far by
allowed documents, and whether any document has been allowed yet (which
gives a supplier history). Each document acts on the state as a step
function of ``s``, so a run of documents acts as a piecewise function. Every
piece is an interval of incoming ``s`` that is shifted by a constant and
sets ``h``.

A party that holds a large share of all documents must not be walked by one
task. So:

1. Rows are range-partitioned by (lane key, order) into *chunks*. A busy lane
   spans many chunks. Inside a chunk only the *first* lane segment can
   continue from an earlier chunk; every other segment starts from zero.
   Each chunk therefore computes one transfer function, for its first
   segment, exactly on the 0.0001 grid of the amounts, and one constant, the
   end state of its last segment. The function is limited to the states the
   lane can be in on entry: between the sums of negative and of positive
   additions of its earlier rows. That keeps it at one piece for a party
   whose every document is blocked.
2. Per lane key, the chunk summaries (at most two per chunk) are chained in
   chunk order, which gives each chunk's incoming state.
3. The incoming states, at most two rows per chunk, are broadcast to the
   chunks, and every chunk replays its rows in parallel, in place.

A transfer function can in principle grow one piece per row. This happens
when a busy customer's exposure hovers at its limit, where every decision
depends on all the earlier ones. Past ``MAX_PIECES`` pieces, that chunk's
end state is instead found by walking the chunk once its entry state is
known. Such chunks are resolved in rounds, one chunk per lane per round,
and each round is checkpointed. No task holds more than one chunk, and no
row is dropped.
"""

from __future__ import annotations

import sys
from decimal import Decimal
from typing import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, StringType, StructField, StructType

from tradecredit.session import new_run_dir, work_root

# Runs in Python workers; ship by value so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row modes (same meaning as in :mod:`tradecredit.operators.replay`).
STATIC, CREDIT, INVOICE, ORDERS, BILLING = 0, 1, 2, 3, 4

MAX_PIECES = 64
INF = float("inf")
KEY = ("fold_side", "party_id", "fold_lane")
INPUT = ("fold_mode", "fold_amount", "fold_available", "fold_base", "fold_limit", "fold_ok")


def _int(v) -> int | None:
    """Money on the 0.0001 grid as an integer."""
    return None if v is None else int(Decimal(v).scaleb(4))


def allowed_at(mode, a, avail, base, limit, ok, s, h) -> bool:
    """Whether a row is allowed with lane state ``(s, h)`` (integers on the grid)."""
    if mode == CREDIT:
        return bool(ok) and a <= avail - s
    if mode in (ORDERS, BILLING):
        if ok is not None:
            return bool(ok)
        if base is None and not h:
            return True
        return (base or 0) + s < limit
    return bool(ok)


def effect(mode, a, allowed, s, h):
    """Lane state after a row."""
    if not allowed:
        return s, h
    if mode == CREDIT:
        return s + a, h
    if mode == INVOICE:
        return (s + a if a > 0 else s), h
    if mode in (ORDERS, BILLING):
        return s + a, True
    return s, h


def apply_row(pieces: list, mode, a, avail, base, limit, ok) -> list:
    """Compose one row after a piecewise function ``[(lo, hi, shift, h)]``.

    A piece maps incoming ``s`` in ``[lo, hi)`` to ``(s + shift, h)``;
    pieces are sorted and disjoint.
    """
    out: list = []

    def push(lo, hi, c, h):
        if lo >= hi:
            return
        if out and out[-1][1] == lo and out[-1][2] == c and out[-1][3] == h:
            out[-1] = (out[-1][0], hi, c, h)
        else:
            out.append((lo, hi, c, h))

    sets_history = mode in (ORDERS, BILLING)
    for lo, hi, c, h in pieces:
        if mode == CREDIT:
            if ok:
                # Allowed while s + c <= avail - a, i.e. s < avail - a - c + 1 on the grid.
                x = avail - a - c + 1
                push(lo, min(hi, x), c + a, h)
                push(max(lo, x), hi, c, h)
            else:
                push(lo, hi, c, h)
        elif mode == INVOICE:
            push(lo, hi, c + a if (ok and a > 0) else c, h)
        elif sets_history:
            if ok is not None:
                push(lo, hi, c + a, True) if ok else push(lo, hi, c, h)
            elif base is None and not h:
                push(lo, hi, c + a, True)
            else:
                x = limit - (base or 0) - c
                push(lo, min(hi, x), c + a, True)
                push(max(lo, x), hi, c, h)
        else:
            push(lo, hi, c, h)
    return out


def evaluate(pieces: list, s: int):
    for lo, hi, c, h in pieces:
        if lo <= s < hi:
            return s + c, h
    raise ValueError("state outside the transfer function's domain")


def _rows(batch: pa.RecordBatch, names) -> list:
    return list(zip(*[batch.column(n).to_pylist() for n in names]))


def _text(v) -> str:
    return "inf" if v == INF else "-inf" if v == -INF else str(v)


def _num(t: str):
    return INF if t == "inf" else -INF if t == "-inf" else int(t)


SUMMARY = StructType(
    [StructField(k, StringType()) for k in KEY]
    + [
        StructField("fold_chunk", IntegerType()),
        StructField("kind", StringType()),
        StructField("h_in", BooleanType()),
        StructField("lo", StringType()),
        StructField("hi", StringType()),
        StructField("shift", StringType()),
        StructField("h_out", BooleanType()),
    ]
)
_SUMMARY_TYPES = [pa.string()] * 3 + [pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.bool_()]


def chunk_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stage 1, per chunk: the first segment's transfer function and the last segment's end state.

    Summary rows have ``kind`` ``fn`` (one row per piece and incoming
    ``h``), ``overflow`` (the function grew past ``MAX_PIECES``) or
    ``const`` (end state of a segment that started in this chunk).
    """
    names = (*KEY, "fold_chunk", "dom_lo", "dom_hi", *INPUT)
    out: list = []
    seg = None
    first = True
    chunk = None
    lists: dict = {}
    overflow = False
    s, h = 0, False

    def close(last: bool):
        # Only the first segment can come from an earlier chunk, and only the
        # last can go on into the next one; middle segments need no summary.
        if seg is None:
            return
        if first:
            if overflow:
                out.append((*seg, chunk, "overflow", None, None, None, None, None))
            else:
                for h_in, pieces in lists.items():
                    for lo, hi, c, ho in pieces:
                        out.append((*seg, chunk, "fn", h_in, _text(lo), _text(hi), str(c), ho))
        elif last:
            out.append((*seg, chunk, "const", None, None, None, str(s), h))

    for batch in batches:
        for r in _rows(batch, names):
            k = r[:3]
            if k != seg:
                close(last=False)
                first = seg is None
                seg, chunk, overflow = k, r[3], False
                s, h = 0, False
                if first:
                    lo = _int(r[4]) if r[4] is not None else 0
                    hi = (_int(r[5]) if r[5] is not None else 0) + 1
                    ins = (False, True) if r[2] != "c" else (False,)
                    lists = {h_in: [(lo, hi, 0, h_in)] for h_in in ins}
            mode, a, avail, base, limit, ok = r[6], _int(r[7]), _int(r[8]), _int(r[9]), _int(r[10]), r[11]
            if first:
                if not overflow:
                    for h_in in lists:
                        lists[h_in] = apply_row(lists[h_in], mode, a, avail, base, limit, ok)
                        if len(lists[h_in]) > MAX_PIECES:
                            overflow = True
            else:
                s, h = effect(mode, a, allowed_at(mode, a, avail, base, limit, ok, s, h), s, h)
    close(last=True)
    cols = list(zip(*out)) if out else [[] for _ in _SUMMARY_TYPES]
    yield pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(cols, _SUMMARY_TYPES)], names=SUMMARY.fieldNames())


INCOMING = StructType(
    [StructField(k, StringType()) for k in KEY]
    + [
        StructField("fold_chunk", IntegerType()),
        StructField("in_s", StringType()),
        StructField("in_h", BooleanType()),
        StructField("needs_walk", BooleanType()),
    ]
)


def chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Stage 2, per lane key: the state each of its chunks is entered with.

    The chain stops at a chunk whose function overflowed and whose end state
    is not known yet: that chunk is marked ``needs_walk`` and later chunks
    get no state until a walk of it supplies its end state.
    """
    key = tuple(pdf.iloc[0][k] for k in KEY)
    rows = []
    s, h = 0, False
    known = True
    for ch in sorted(pdf["fold_chunk"].unique()):
        part = pdf[pdf["fold_chunk"] == ch]
        kinds = set(part["kind"])
        if not known:
            rows.append((*key, int(ch), None, None, False))
        elif "const" in kinds:
            rows.append((*key, int(ch), str(s), h, False))
            c = part[part["kind"] == "const"].iloc[0]
            s, h = int(c["shift"]), bool(c["h_out"])
        elif "overflow" in kinds:
            rows.append((*key, int(ch), str(s), h, True))
            known = False
        else:
            rows.append((*key, int(ch), str(s), h, False))
            fn = part[(part["kind"] == "fn") & (part["h_in"] == (h if key[2] != "c" else False))]
            pieces = [(_num(lo), _num(hi), int(c), bool(ho)) for lo, hi, c, ho in zip(fn["lo"], fn["hi"], fn["shift"], fn["h_out"])]
            s, h = evaluate(pieces, s)
    return pd.DataFrame(rows, columns=INCOMING.fieldNames())


def end_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk each (chunk, lane key) run from its known incoming state and emit its end
    state as a ``const`` summary row."""
    names = ("fold_chunk", *KEY, "in_s", "in_h", *INPUT)
    out: list = []
    seg = None
    s, h = 0, False
    for batch in batches:
        for r in _rows(batch, names):
            if r[:4] != seg:
                if seg is not None:
                    out.append((*seg[1:], seg[0], "const", None, None, None, str(s), h))
                seg = r[:4]
                s, h = int(r[4]), bool(r[5])
            mode, a, avail, base, limit, ok = r[6], _int(r[7]), _int(r[8]), _int(r[9]), _int(r[10]), r[11]
            s, h = effect(mode, a, allowed_at(mode, a, avail, base, limit, ok, s, h), s, h)
    if seg is not None:
        out.append((*seg[1:], seg[0], "const", None, None, None, str(s), h))
    cols = list(zip(*out)) if out else [[] for _ in _SUMMARY_TYPES]
    yield pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(cols, _SUMMARY_TYPES)], names=SUMMARY.fieldNames())


def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stage 3: walk each (chunk, lane key) run from its incoming state; emit the state before each row."""
    names = ("fold_chunk", *KEY, "in_s", "in_h", *INPUT)
    seg = None
    s, h = 0, False
    for batch in batches:
        before_s, before_h = [], []
        for r in _rows(batch, names):
            if r[:4] != seg:
                seg = r[:4]
                s, h = (int(r[4]), bool(r[5])) if r[4] is not None else (0, False)
            before_s.append(Decimal(s).scaleb(-4))
            before_h.append(h)
            mode, a, avail, base, limit, ok = r[6], _int(r[7]), _int(r[8]), _int(r[9]), _int(r[10]), r[11]
            s, h = effect(mode, a, allowed_at(mode, a, avail, base, limit, ok, s, h), s, h)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(before_s, pa.decimal128(38, 4)), pa.array(before_h, pa.bool_())],
            names=[*batch.schema.names, "fold_s", "fold_h"],
        )


STATE_FIELDS = [StructField("fold_s", DecimalType(38, 4)), StructField("fold_h", BooleanType())]
HELPER_COLUMNS = ("fold_chunk", "in_s", "in_h", "needs_walk")


def parallel_fold(rows: DataFrame, order: tuple[str, ...], chunks: int) -> DataFrame:
    """``rows`` plus ``fold_s, fold_h``: each row's lane state just before it is judged.

    ``rows`` carries ``event_id``, the lane key, the ``order`` columns and
    the fold inputs; every other column is passed through. The
    range-partitioned rows are checkpointed once, so every stage sees the
    same chunks and the input plan runs once. The tables broadcast here have
    at most two rows per chunk, whatever the data size.
    """
    work_root(rows.sparkSession)
    ranged = (
        rows.repartitionByRange(chunks, *KEY, *order)
        .withColumn("fold_chunk", F.spark_partition_id())
        .sortWithinPartitions(*KEY, *order)
        .checkpoint(eager=True)
    )
    # Entry range of each chunk's first lane: sums of negative and positive
    # additions of that lane's rows in earlier chunks.
    adds = F.when(F.col("fold_mode") == INVOICE, F.greatest(F.col("fold_amount"), F.lit(0))).otherwise(F.col("fold_amount"))
    first = ranged.groupBy("fold_chunk").agg(F.min(F.struct(*KEY)).alias("k")).select(
        "fold_chunk", *[F.col("k")[c].alias(c) for c in KEY]
    )
    first_keys = first.select(*KEY).distinct()
    per_chunk = (
        ranged.join(F.broadcast(first_keys), list(KEY))
        .groupBy(*KEY, "fold_chunk")
        .agg(F.sum(F.least(adds, F.lit(0))).alias("neg"), F.sum(F.greatest(adds, F.lit(0))).alias("pos"))
    )
    before = Window.partitionBy(*KEY).orderBy("fold_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_chunk.select(
        *KEY,
        "fold_chunk",
        F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("dom_lo"),
        F.coalesce(F.sum("pos").over(before), F.lit(0)).alias("dom_hi"),
    ).join(first, [*KEY, "fold_chunk"]).select("fold_chunk", "dom_lo", "dom_hi")
    with_bounds = ranged.select(*KEY, *order, "fold_chunk", *INPUT).join(F.broadcast(bounds), "fold_chunk", "left")
    summaries = with_bounds.mapInArrow(chunk_summaries, SUMMARY).checkpoint(eager=True)
    incoming = summaries.groupBy(*KEY).applyInPandas(chain, INCOMING).checkpoint(eager=True)
    todo = incoming.filter("needs_walk")
    if not todo.isEmpty():
        # Lanes whose functions grew past MAX_PIECES are resolved in rounds: each
        # round walks, from its now known entry state, the first unresolved chunk
        # of every such lane and feeds its end state back into the chain. Only
        # those lanes' rows are kept, partitioned by chunk, so a round reads just
        # its chunks; no task ever holds more than one chunk.
        lanes = summaries.filter(F.col("kind") == "overflow").select(*KEY).distinct()
        path = f"{new_run_dir(rows.sparkSession, 'replay-chunks')}/rows"
        ranged.join(F.broadcast(lanes), list(KEY)).write.partitionBy("fold_chunk").parquet(path)
        stored = rows.sparkSession.read.parquet(path)
        while not todo.isEmpty():
            ends = (
                stored.join(F.broadcast(todo.select(*KEY, "fold_chunk", "in_s", "in_h")), [*KEY, "fold_chunk"])
                .repartition(chunks, "fold_chunk")
                .sortWithinPartitions("fold_chunk", *KEY, *order)
                .mapInArrow(end_states, SUMMARY)
            )
            summaries = summaries.unionByName(ends).checkpoint(eager=True)
            incoming = summaries.groupBy(*KEY).applyInPandas(chain, INCOMING).checkpoint(eager=True)
            todo = incoming.filter("needs_walk")
    joined = ranged.join(F.broadcast(incoming), [*KEY, "fold_chunk"], "left")
    out_schema = StructType(joined.schema.fields + STATE_FIELDS)
    return joined.mapInArrow(walk, out_schema).drop(*HELPER_COLUMNS)
