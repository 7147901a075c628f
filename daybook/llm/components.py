"""Connected components of an edge table, as a few joins on small rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour ``low`` of each node ``a``; summed up before the shuffle, so hubs are no burden."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node but the roots.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered. Every pass hangs each node's larger
    neighbours, then its smaller ones, on the smallest neighbour, until only
    stars are left. The edges never grow in number, and each pass is written to the
    shared work folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = stored(edges.distinct(), "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_lowest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        low = _lowest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
