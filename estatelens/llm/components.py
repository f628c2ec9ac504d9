"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches.

    Returns ``node`` and ``component``. In each round every node links its
    larger neighbours to its smallest one, then its smaller neighbours
    likewise, until only stars are left; the number of rounds grows with the
    logarithm of the graph. Each round is written, so lineage stays short.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links = staged(small)
        ends = links.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("v").alias("u"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        roles = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if roles.where(F.col("up") + F.col("down") > 1).isEmpty():  # no node has two centres or is a centre and a leaf
            return roles.select(F.col("u").alias("node")).join(links.select(F.col("u").alias("node"), "v"), "node", "left").select(
                "node", F.coalesce("v", "node").alias("component"))
