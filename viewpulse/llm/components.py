"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tables import stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour instead (both ends given once, a > b)."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    smallest = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low")).withColumnRenamed("node", "of")
    moved = both.join(smallest, both.node == smallest.of)
    if larger_only:
        return moved.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b")).distinct()
    own = smallest.select(F.col("of").alias("a"), F.col("low").alias("b"))
    return moved.where("near != low").select(F.col("near").alias("a"), F.col("low").alias("b")).unionByName(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node that has a link.

    ``links`` has two id columns ``a`` and ``b`` in any order, repeats and self
    links allowed; null ends are ignored.  Alternates linking larger and smaller
    neighbours to the smallest one until every node points at its component; the
    number of steps grows with the logarithm of a component's size.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stage(_to_smallest(_to_smallest(links, larger_only=True), larger_only=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
