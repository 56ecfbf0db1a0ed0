"""Connected components of links between rows, for near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import kept


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of the links (``a``, ``b``) but those smallest ones.

    Every round hangs each node's larger neighbours, then its smaller ones,
    under the smallest node it knows. The number of links never grows, no group
    is gathered anywhere, and the rounds are logarithmic in practice. Each round
    is kept in the shared checkpoint folder.
    """
    directed = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = kept(links.where("a != b").select(directed("a", "b").alias("e")).select("e.*").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("at"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "at")
        small = large.join(least, F.col("a") == F.col("at")).select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = kept(small.select("e.*").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
