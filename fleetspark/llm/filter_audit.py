"""How quality filters overlap: what each removes alone, after the others, and in every order.

A document's failures are one bit per filter.  Documents with the same bits
behave alike whatever the order of the filters, so all orders are worked out
from the counts per combination of bits, not from the documents.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.storage import written
from fleetspark.tables import read_table

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
COPIES_PER_TASK = 1000


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself (A to D), for a text that is not null.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: over
    2 % of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = {"A": F.size(words) < 200, "B": distinct * 100 < F.size(words) * 50,
              "C": capitals * 100 > F.length(text) * 2, "D": text.rlike(r"[#$%&*|]")}
    return sum((F.when(fails, BIT[name]).otherwise(0) for name, fails in failed.items()), F.lit(0))


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose exact text a smaller ``doc_id`` has too (filter E).

    Only texts whose hash occurs twice are moved.  A text with very many copies
    is compared in shares of about ``COPIES_PER_TASK`` documents.
    """
    hashed = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    shares = F.ceil(F.col("copies") / COPIES_PER_TASK).cast("long")
    repeated = written(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    copies = hashed.join(repeated, "hash")
    later = copies.withColumn("share", F.pmod("doc_id", shares))
    first = (copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("copies").alias("copies"))
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))))
    same = [later[c] == first[c] for c in ("hash", "share", "text")]
    return later.join(first, [*same, later["doc_id"] > first["first_id"]], "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, bits, docs, good, toxic``: documents by source and failed filters."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.select("doc_id", "part", text_failures(F.col("text")).alias("bits"))
    copies = later_copies(texts).withColumn("bits", F.lit(BIT["E"]))
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    known = (judged.unionByName(copies, allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
             .where("doc_id is not null").groupBy("doc_id")
             .agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"), F.max("good").alias("good"),
                  F.max("toxic").alias("toxic")).where("part is not null").drop("doc_id"))
    nameless = judged.where("doc_id is null").drop("doc_id")
    return (known.unionByName(nameless, allowMissingColumns=True).groupBy("part", "bits")
            .agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def filter_steps(spark: SparkSession) -> DataFrame:
    """``filter_order, step, bit, before``: the filter of every step of every order, and the bits of those before it."""
    rows = [("".join(order), i + 1, BIT[name], sum(BIT[b] for b in order[:i]))
            for order in permutations(FILTERS) for i, name in enumerate(order)]
    return spark.createDataFrame(rows, "filter_order string, step int, bit int, before int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the five filters in all 120 orders to ``docs(doc_id, text, source)``; one row per source, order and step.

    Null texts count as empty and null sources as the source ``''``.  Rows that
    share a ``doc_id`` are one document, which fails what any of them fails.
    Documents without ``doc_id`` count one by one; they have no labels and are
    never copies.  Without documents there are no rows.
    """
    stages = [(BIT[name], sum(map(BIT.get, before)), factorial(size) * factorial(len(FILTERS) - 1 - size))
              for name in FILTERS for size in range(len(FILTERS))
              for before in combinations(FILTERS.replace(name, ""), size)]
    stage = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before"), F.lit(orders).alias("orders"))
                                for bit, before, orders in stages]))
    staged = failure_counts(docs, labels).select("*", stage.alias("s")).select("*", "s.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    gone = F.col("bits").bitwiseAND(F.col("before")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    counts = staged.groupBy("part", "bit", "before", "orders").agg(
        total("docs", ~gone & ~fails).alias("kept"), total("docs", ~gone & fails).alias("removed"),
        total("docs", gone & fails).alias("redundant"), total("docs", F.col("bits") == F.col("bit")).alias("unique_fails"),
        total("good", ~gone & fails).alias("good_lost"), total("toxic", ~gone & fails).alias("toxic_lost"))
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    steps = F.broadcast(filter_steps(docs.sparkSession))  # always 600 rows
    return counts.withColumn("shapley", shapley).join(steps, ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from all documents, alone and in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
