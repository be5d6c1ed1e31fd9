"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.join(least, "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(least, "node")
             .where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.union(least.select("node", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of comparable ids; direction, repeats and self
    links don't matter.  Returns ``node, root`` for every node that is linked
    to a smaller one; all other nodes are their own root.  Each pass writes its
    links to shared storage, so lost executors cost one pass at most, and only
    a count and a checksum reach the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                 .where("node > low").distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if mark == seen or not mark[0]:
            return now.withColumnRenamed("low", "root")
        seen = mark
        now = stored(_small_star(_large_star(now)), "links")
