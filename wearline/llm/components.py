"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.text import written


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Per node, link its larger neighbours to the smallest of itself and its neighbours."""
    both = links.union(links.select("b", "a"))
    root = both.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("of"), F.least("of", "root").alias("root"))
    larger = both.where("b > a")
    return larger.join(root, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Per node, link itself and its smaller neighbours (all ``links`` point to smaller ones) to the smallest."""
    root = links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("of"), "root")
    below = links.join(root, F.col("a") == F.col("of")).where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return below.union(root).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``: long).

    The two steps alternate until every node hangs directly on its smallest
    one, which takes a number of rounds logarithmic in the size of the largest
    component.  Nodes with many links are aggregated map-side, and their joins
    may be split.  Null ends and links of a node to itself are ignored.
    """
    links = written(links.where("a != b").select("a", "b").distinct(), "links")
    digest = lambda t: tuple(t.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = None
    while (now := digest(links)) != before:
        before = now
        links = written(_hang_smaller(_hang_on_smallest(links)), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
