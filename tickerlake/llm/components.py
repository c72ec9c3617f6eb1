"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpointed


def _least(links: DataFrame) -> DataFrame:
    """Each link with the smallest node that ``a`` is linked with, itself included."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected with, for each node in ``links`` (a, b).

    Links are moved to ever smaller nodes until each node has one link, to the
    smallest of its component. The number of steps grows with the logarithm of
    the longest path; nothing but a count and a checksum reaches the driver.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Every larger neighbour of a node is linked to the node's smallest neighbour ...
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... and every smaller neighbour, and the node, to the smallest one.
        small = _least(large)
        small = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = checkpointed(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
