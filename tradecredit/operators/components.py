"""Connected components of a graph that lies in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecredit.session import work_root


def component_ids(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes in ``links(a, b)``; a component is named by its smallest node.

    The smallest node of a component has no row of its own.

    Each round links every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of these. Paths
    shorten by a factor each round, until every node links to its component's
    smallest node. Rounds are checkpointed to the shared folder. A hub's many
    links are summed before they are shuffled and its join can be split.
    """
    work_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).filter("node <> component").distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.join(smallest, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        smallest = larger.groupBy("node").agg(F.min("other").alias("low"))
        joined = larger.join(smallest, "node")
        moved = joined.filter("other <> low").select(F.col("other").alias("node"), "low")
        stars = moved.union(smallest).distinct().toDF("node", "component").checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
