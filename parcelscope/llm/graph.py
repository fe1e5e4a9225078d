"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a link (a, b) joins to another; the component is its smallest node.

    Every round ties each node's larger neighbours to its smallest one, then its smaller neighbours, until nothing
    changes; the number of rounds grows with the logarithm of the longest path.  Links stay on the executors."""
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    pairs, state = stored(pairs.distinct(), "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = stored(larger.distinct(), "larger")
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        pairs = stored(smaller.union(least).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs
        state = now
