"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight. Its documents are taken
whole as often as the share allows, and one more time with a probability that
makes up the rest. Which documents are taken once more is decided by Pareto
order: each draws random odds, divided by the odds of its inclusion, and the
lowest are taken until their words fill the rest of the share. The size of
the sample is fixed that way. All documents of a source have the same
probability, so within a source this is a plain random sample.

The sums behind the cut are taken over narrow ranges of the random number, so
a source that holds a third of all rows is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.session import work_root

RANGES = 4096
# Plans of up to this many sources are sent to every task; larger ones are joined by source.
SENT_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``; the targets share the sum of all sizes by weight.

    Sources by code point, null last, weigh ``weights`` in turn. A target
    stops at ``most_copies`` times its source's size, and the excess is shared
    by weight among the sources below that.
    """
    by_name = F.col("source").asc_nulls_last()
    place = F.row_number().over(Window.orderBy(by_name)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sizes = sizes.withColumns({"_weight": weight, "_most": F.col("source_size") * float(most_copies)})
    # Sources reach their limits in this order. The level is what a weight of 1 gets of the words that the sources
    # before leave. It is settled at the first source that it does not bring to its limit.
    reach = F.col("_most") / F.col("_weight")
    order = Window.orderBy(reach, by_name)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    sizes = sizes.withColumn("_level", left / F.sum("_weight").over(after))
    settled = F.min(F.when(F.col("_level") < reach, F.struct(reach.alias("reach"), F.col("_level").alias("level")))).over(everything)
    target = F.coalesce(F.least(F.col("_most"), settled["level"] * F.col("_weight")), F.col("_most"))
    return sizes.select("source", "source_size", target.alias("target"))


def by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a plan's columns to the rows of its source."""
    few = plan.limit(SENT_SOURCES + 1).count() <= SENT_SOURCES
    plan = plan.withColumnRenamed("source", "_planned")
    return rows.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("_planned")), "left").drop("_planned")


def pareto_place(chance: Column, seed: int) -> Column:
    """A document's place in Pareto order, from 0 to 1: random odds over inclusion odds, as a share."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = draw / (1 - draw) * (1 - chance) / F.greatest(chance, F.lit(1e-300))
    return F.when(chance > 0, odds / (1 + odds)).otherwise(1.0)


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 11) -> DataFrame:
    """How often each document is taken so that sources meet their target weights.

    Keeps the columns of ``documents`` and adds ``size`` (its words: runs of
    characters other than ASCII white space), ``source_size`` and ``target``
    (words of its source in the corpus and in the mix) and ``copies``, from 0
    to ``most_copies``. See :func:`source_targets` for the targets. Equal input
    gives equal output, as the random numbers depend on ``doc_id`` and
    ``seed``; rows that repeat a ``doc_id`` are taken alike.

    A null text has no words. A source without words has target 0, and its
    documents are not taken. A null source is a source of its own. An empty
    table gives an empty result. Input columns with the names of added ones
    are replaced.
    """
    work_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = documents.select("doc_id", "source", size.alias("size")).checkpoint()
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-12)
    plan = plan.withColumns({"_whole": whole, "_chance": F.greatest(F.lit(0.0), ratio - whole)})
    plan = plan.withColumn("_rest", F.col("_chance") * F.col("source_size")).checkpoint()

    placed = by_source(sized, plan.select("source", "_rest", "_chance")).withColumn("_place", pareto_place(F.col("_chance"), seed))
    placed = placed.withColumn("_range", F.floor(F.col("_place") * RANGES))
    ranges = placed.filter("_chance > 0").groupBy("source", "_rest", "_range").agg(F.sum("size").alias("words"))
    below = F.sum("words").over(Window.partitionBy("source").orderBy("_range")) - F.col("words")
    ends = ranges.withColumn("_below", below).filter("_below < _rest and _rest <= _below + words + 1e-6")
    ends = ends.groupBy("source").agg(F.min(F.struct("_range", "_below")).alias("end")).select("source", "end._range", "end._below").checkpoint()

    # Only the range in which the rest of the target ends is put in order.
    last = by_source(placed, ends.withColumnRenamed("_range", "_end")).filter("_range = _end")
    last = last.groupBy("source", "_rest", "_below", "_place").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("_place"))
    # The last document is taken if that brings the sum nearer to the target.
    last = last.filter("words > 0").withColumn("_sum", F.col("_below") + running).filter(F.col("_sum") - F.col("words") / 2 <= F.col("_rest"))
    last = last.groupBy("source").agg(F.max("_place").alias("_cut"))
    plan = plan.join(by_source(ends.select("source", "_range"), last.checkpoint()).withColumnRenamed("source", "_ended"), F.col("source").eqNullSafe(F.col("_ended")), "left").drop("_ended").checkpoint()

    place = pareto_place(F.col("_chance"), seed)
    once_more = (F.floor(place * RANGES) < F.col("_range")) | (place <= F.coalesce("_cut", F.lit(-1.0)))
    copies = (F.col("_whole") + F.coalesce((F.col("_chance") > 0) & once_more, F.lit(False)).cast("long")).cast("int")
    kept = documents.drop("source_size", "target").withColumn("size", size)
    return by_source(kept, plan).withColumn("copies", copies).drop("_whole", "_chance", "_rest", "_range", "_cut")
