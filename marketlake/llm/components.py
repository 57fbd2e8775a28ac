"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    """Each link from either end, in one scan."""
    ends = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.select(F.explode(ends).alias("e")).select("e.a", "e.b")


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: ``node`` and ``root``, the smallest node of its component.

    ``links`` has the long columns ``a`` and ``b``.  Two steps alternate until
    nothing changes: larger neighbours move to a node's smallest neighbour, then
    smaller neighbours do.  The number of rounds grows with the logarithm of the
    component size.  A hub is a partial aggregate and a join that Spark can
    split, never one task's group.  Each round is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        near = _both_ways(links)
        low = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = near.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.a", "e.b")
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
