"""Connected components of a table of links, in rounds of Spark joins.

Each round replaces the links of every node by links to the smallest node it
knows (first among larger neighbours, then among smaller ones), until all
nodes of a component point at its smallest.  Links never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepipes.session import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _round(links: DataFrame) -> DataFrame:
    """``links`` go from a larger node ``a`` to a smaller node ``b``, and so do those returned."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("m").alias("b"))
    return smaller.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node ``component`` of each ``node`` that has a link in ``links`` (columns ``a`` and ``b``).

    Null nodes and links of a node to itself are ignored; repeated links count once.
    """
    links = cut_lineage(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == state:
            break
        state, links = now, cut_lineage(_round(links))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
