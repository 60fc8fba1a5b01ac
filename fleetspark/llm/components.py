"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.storage import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a - b``; the component is its smallest node.

    Each round points every node's larger neighbours at its smallest one, then
    does the same among smaller neighbours, until nothing changes (a number of
    rounds logarithmic in the longest chain).  Minima are combined before the
    shuffle and joined back, so a node with very many links is split like any
    skewed join key.  Links to itself or with a null end are ignored.
    """
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    pairs, state = checkpointed(pairs), None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == state or now[0] == 0:
            return pairs.union(pairs.select("component", "component").distinct())
        state = now
        both = pairs.union(pairs.select("component", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("low"))
        larger = (both.join(lowest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("low").alias("component")))
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = (larger.join(lowest, "node").where("component > low")
                   .select(F.col("component").alias("node"), F.col("low").alias("component")))
        pairs = checkpointed(smaller.union(lowest).distinct())
