"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them.

    ``both_ways`` moves the larger neighbours of every node, else the smaller
    ones and the node itself. Each keeps the components as they are.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
    else:
        moved = moved.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                               F.struct("a", F.col("low").alias("b")))).alias("l")).select("l.*")
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is its smallest node.

    Rounds grow with the logarithm of the longest path. Each round's links are
    checkpointed to the shared folder; nothing is gathered on the driver but
    a count and a checksum that show when the links no longer change.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        links = _stars(_stars(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b")).distinct()
