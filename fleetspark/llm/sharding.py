"""Placing rows on a storage hierarchy by weighted hash draws.

A topology is a nested mapping: regions hold racks, racks hold shards, and
each shard has a weight.  A key descends level by level; at each level every
child draws ``-ln(uniform hash) / weight`` and the smallest draw wins, so a
child gets keys in proportion to its weight.  When the weight of a subtree
grows, rows move only into it; all other draws stay as they were.  Adding a
shard as a subtree of its own therefore moves rows into that shard alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import numbered, utf8_size, with_position
from fleetspark.tables import read_table

TWO_REGIONS = {
    "region-0": {"rack-0": {0: 1.0, 1: 1.0}, "rack-1": {2: 1.0, 3: 1.0}},
    "region-1": {"rack-2": {4: 1.0, 5: 1.0}, "rack-3": {6: 1.0, 7: 1.0}},
}
THREE_REGIONS = TWO_REGIONS | {"region-2": {"rack-4": {8: 1.0}}}


def weight_of(tree: dict | float) -> float:
    """The weight of a shard, or the summed weight of a subtree."""
    return sum(map(weight_of, tree.values())) if isinstance(tree, dict) else float(tree)


def shard_for(key: Column, topology: dict) -> Column:
    """The shard (int) that ``key`` belongs to; equal keys, nulls too, always get the same shard."""
    children = [(name, tree) for name, tree in topology.items() if weight_of(tree) > 0]
    if not children:
        raise ValueError("a topology needs a shard with a positive weight")
    draws = []
    for i, (name, tree) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(str(name)), key), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight_of(tree)).alias("draw"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"] if len(draws) > 1 else F.lit(0)
    chosen = None
    for i, (name, tree) in enumerate(children):
        below = shard_for(key, tree) if isinstance(tree, dict) else F.lit(int(name))
        chosen = F.when(winner == i, below) if chosen is None else chosen.when(winner == i, below)
    return chosen


def assign_shards(rows: DataFrame, key: str, topology: dict) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless place in its shard from 0.

    The shard depends on the key and the topology alone.  Existing columns
    named ``shard`` or ``slot`` are replaced.  An empty table gives no rows.
    """
    placed = with_position(rows.withColumn("shard", shard_for(F.col(key), topology)))
    return numbered(placed.drop("slot"), "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document on one of eight shards, and say where it would lie with a ninth."""
    docs = read_table(spark, folder, "documents")
    digest = docs.select(
        "doc_id", (utf8_size(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_for(F.col("doc_id"), THREE_REGIONS).alias("grown_shard"))
    return (assign_shards(digest, "doc_id", TWO_REGIONS)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
