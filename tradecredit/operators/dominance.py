"""Exact pair counts over range chunks, for :func:`tradecredit.operators.analytics.late_submissions`."""

from __future__ import annotations

import sys
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.operators.ranks import range_chunks

# Runs in Python workers; ship by value so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WALK_COLUMNS = ("chunk", "party_id", "step", "event_id", "put", "upto", "n")


def count_seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per event, the rows of its chunk and party seen so far whose ``put`` is at most its ``upto``.

    Rows come sorted by chunk, party and ``step``, and rows of one step see each
    other. A row without an event stands for ``n`` earlier rows. Counts are
    kept in a binary indexed tree, so a row costs a logarithm of the positions.
    """
    group, step, tree, waiting = None, None, {}, []
    ids: list = []
    counts: list = []

    def answer() -> None:
        for event, upto in waiting:
            found = 0
            while upto > 0:
                found += tree.get(upto, 0)
                upto -= upto & -upto
            ids.append(event)
            counts.append(found)
        waiting.clear()

    def answered() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], names=["event_id", "seen"])
        ids.clear()
        counts.clear()
        return out

    for batch in batches:
        for chunk, party, at, event, put, upto, n in zip(*[batch.column(c).to_pylist() for c in WALK_COLUMNS]):
            if (chunk, party) != group or at != step:
                answer()
                step = at
                if (chunk, party) != group:
                    group, tree = (chunk, party), {}
            # Positions are ranks or partition numbers, which Spark keeps in 32 bits.
            while put < 1 << 32:
                tree[put] = tree.get(put, 0) + n
                put += put & -put
            if event is not None:
                waiting.append((event, upto))
        yield answered()
    answer()
    yield answered()


def dominance_counts(rows: DataFrame, chunks: int) -> DataFrame:
    """``(event_id, dominated_by)``: per row, the rows of the same ``party_id`` with
    ``submitted_at`` at or before its own and ``received_at`` at or after its own
    (itself included), exactly, without gathering a party into one task.

    Rows are split into chunks by (party, submitted_at), and each chunk counts
    its own pairs. Pairs across chunks are counted in blocks by (party,
    received_at, latest first): a block starts from the number of rows that
    the party's earlier blocks hold of each chunk, kept as running sums.
    """
    times = rows.select("event_id", "party_id", F.unix_micros("submitted_at").alias("made"), F.unix_micros("received_at").alias("got"))
    chunked = range_chunks(times, chunks, "party_id", "made").withColumnRenamed("_chunk", "chunk")
    latest_first = Window.partitionBy("chunk", "party_id").orderBy(F.desc("got"))
    one = F.lit(1).cast("bigint")
    within = chunked.withColumn("put", F.rank().over(latest_first).cast("bigint")).select(
        "chunk", "party_id", F.col("made").alias("step"), "event_id", "put", F.col("put").alias("upto"), one.alias("n")
    )
    blocks = range_chunks(chunked, chunks, "party_id", F.desc("got")).withColumnRenamed("_chunk", "block")
    # The running count of a chunk's rows holds from the next block up to the
    # one that adds more of them, or the party's last.
    later = Window.partitionBy("party_id", "chunk").orderBy("block")
    last = blocks.groupBy("party_id").agg(F.max("block").alias("last"))
    held = blocks.groupBy("party_id", "chunk", "block").agg(F.count("*").alias("n")).join(last, "party_id")
    held = held.withColumns({"n": F.sum("n").over(later), "until": F.coalesce(F.lead("block").over(later), "last")}).filter("until > block")
    starts = held.select(F.explode(F.sequence(F.col("block") + 1, "until")).alias("block"), "party_id", "chunk", "n")
    across = blocks.select("block", "party_id", (-F.col("got")).alias("step"), "event_id", "chunk", one.alias("n")).unionByName(
        starts, allowMissingColumns=True
    )
    # Start counts have no step and sort first. Only chunks below a row's own count for it.
    across = across.select(
        F.col("block").alias("chunk"), "party_id", "step", "event_id", (F.col("chunk") + 1).cast("bigint").alias("put"), F.col("chunk").cast("bigint").alias("upto"), "n"
    )

    def walk(part: DataFrame) -> DataFrame:
        part = part.select(*WALK_COLUMNS).repartition(chunks, "chunk").sortWithinPartitions("chunk", "party_id", "step")
        return part.mapInArrow(count_seen, "event_id long, seen long")

    return walk(within).unionByName(walk(across)).groupBy("event_id").agg(F.sum("seen").alias("dominated_by"))
