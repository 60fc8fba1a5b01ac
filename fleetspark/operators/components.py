"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links(a, b)``; the component is its smallest node.

    Every node takes the smallest name among its neighbours, then the name that
    this node has itself, until no name changes.  Taking over names in this way
    doubles their reach each time.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = stored(both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
    while True:
        heard = (both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        nearer = names.join(heard, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "heard").alias("via"))
        onward = names.select(F.col("node").alias("via"), F.col("component").alias("further"))
        new = stored(nearer.join(onward, "via").select("node", "old", F.least("via", "further").alias("component")))
        names = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return names
