"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then each node links itself and its
    smaller neighbours to the smallest.  The number of rounds grows with the
    logarithm of the longest path.  Links to a node's own self are ignored.
    """
    pairs = (
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    pairs, before = saved(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = saved(both.groupBy("high").agg(F.least("high", F.min("low")).alias("to")), "links")
        up = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
        up = saved(up.where("high != low").distinct(), "links")
        smallest = saved(up.groupBy("high").agg(F.min("low").alias("to")), "links")
        joined = up.join(smallest, "high")
        down = joined.select(F.col("low").alias("high"), F.col("to").alias("low")).where("high != low")
        pairs = saved(smallest.select("high", F.col("to").alias("low")).unionByName(down).distinct(), "links")
    nodes = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return nodes.unionByName(roots)
