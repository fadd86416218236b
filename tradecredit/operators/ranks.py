"""Per-party ranks and running sums without a per-party window.

A window partitioned by party puts a party that holds a third of all rows
into one task. Here rows are range-partitioned by (party, value), so a busy
party spans many partitions (*chunks*). The rank is the local rank inside
(party, chunk) plus the count of that party's rows in earlier chunks, taken
from a table with one row per (party, chunk). Rows with equal (party, value)
always land in the same chunk, so ties are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.session import work_root


def range_chunks(df: DataFrame, chunks: int, *order: str | Column) -> DataFrame:
    """Range-partition by ``order`` and number the partitions in ``_chunk``.

    Checkpointed, so that everything derived from the result sees the same chunks.
    """
    work_root(df.sparkSession)
    return df.repartitionByRange(chunks, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)


def running_sums(df: DataFrame, key: str, order: tuple[str | Column, ...], values: tuple[str, ...], chunks: int, before: bool = False) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows of the same ``key`` up to this one.

    ``order`` must tell the rows of a key apart. With ``before`` it is one
    integer column that may have ties, and only rows below this row's count.
    """
    ranged = range_chunks(df, chunks, key, *order)
    here = Window.partitionBy(key, "_chunk").orderBy(*order)
    here = here.rangeBetween(Window.unboundedPreceding, -1) if before else here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = ranged.groupBy(key, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_chunk", *[F.sum(v).over(earlier).alias(f"_before_{v}") for v in values])
    local = ranged.withColumns({v: F.sum(v).over(here) for v in values})
    total = {v: X.total(F.coalesce(F.col(v), F.lit(0)) + F.coalesce(F.col(f"_before_{v}"), F.lit(0))) for v in values}
    return local.join(offsets, [key, "_chunk"]).withColumns(total).drop("_chunk", *[f"_before_{v}" for v in values])


def count_before(df: DataFrame, key: str, value: str, name: str, chunks: int, inclusive: bool) -> DataFrame:
    """Add ``name``: rows of the same ``key`` whose ``value`` is below this row's
    (``inclusive``: at or below, this row included)."""
    ranged = range_chunks(df, chunks, key, value)
    local_w = Window.partitionBy(key, "_chunk").orderBy(value)
    if inclusive:
        local: Column = F.count(F.lit(1)).over(local_w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        local = F.rank().over(local_w) - 1
    sizes = ranged.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = ranged.withColumn("_local", local).join(offsets, [key, "_chunk"])
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop("_chunk", "_local", "_offset")
