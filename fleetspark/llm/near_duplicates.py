"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` of each other always share a bit pattern that
lies at most half that distance from both.  Every distinct fingerprint is
therefore sent to all patterns in its half-radius ball; fingerprints that meet
are neighbours.  A pattern can only be reached by the fingerprints of its own
ball, which bounds every meeting place whatever the data (65 fingerprints for
two bits), and copies of a document share one fingerprint from the start.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.storage import checkpointed
from fleetspark.tables import read_table

SEED = 42
BLOCK = 1 << 16


def simhash_of(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set when
    it is set in over half of the hashes of the word shingles, repeats included.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a (signed) bigint; see :func:`simhash_of`."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``prints.fingerprint`` that connect all within ``max_bits``.

    At each meeting pattern the fingerprints are linked to the smallest one
    there, which keeps their component whole without listing every pair.
    With an odd distance one side's ball is one bit larger than the other's.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    near, far = len(ball(max_bits // 2)), ball(max_bits - max_bits // 2)
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(i < near).alias("near"))
                      for i, m in enumerate(far)])
    sent = (prints.select("fingerprint", F.explode(masks).alias("m"))
            .select("fingerprint", F.col("m.near").alias("near"),
                    F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("pattern")))
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("pattern"))
    return (sent.select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows are
    returned as often as they occur; a null ``doc_id`` never names a group.
    """
    marks = checkpointed(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    prints = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    linked = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(lowest, "component").select("fingerprint", "component_id")
    return (marks.join(groups, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, the lowest ``doc_id``, of each group of near duplicates.

    Of rows that repeat a ``doc_id`` one stays.  Rows without a ``doc_id``
    cannot be told apart from their group and all stay.
    """
    copies = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints are linked at two bits or fewer."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
