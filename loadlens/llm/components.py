"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common import stored


def _smallest(both: DataFrame) -> DataFrame:
    """Every link with the smallest id around its first end, that end included."""
    low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("center"), F.least("a", "low").alias("low"))
    return both.join(low, F.col("a") == F.col("center")).select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id (``id``) can reach, as ``root``.

    ``links`` has the columns ``a`` and ``b``.  Two kinds of steps alternate
    until nothing changes: each id points its larger neighbours, then itself
    and its smaller neighbours, to the smallest id around it.  The number of
    rounds grows with the logarithm of the longest chain, and no step gathers a
    component in one place.  Ids without a link are not in the result.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = _smallest(large)
        small = down.select(F.col("b").alias("a"), F.col("low").alias("b")).union(down.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
