"""Hash trees of documents: equal roots mean equal texts, differing branches show where an edit is.

A text is cut into runs of five words that never cross a line; runs make up
paragraphs (lines), paragraphs make up sections of eight, and sections the
document.  Every node's hash is made from its children's.  A fingerprint holds
the root and a short form of the leaves, so two fingerprints are enough to
tell how much of two texts agrees.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.tables import read_table

LEAF_WORDS = 5
SECTION_PARAGRAPHS = 8
BLOCK = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
#: Documents whose numbers agree but for the last 11 bits are read side by side in one task.
NEIGHBOUR_BITS = 11
BROADCAST_ROWS = 1_000_000


def combined(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each group of ``values``; groups begin at ``starts`` and their order counts."""
    place = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    powers = np.cumprod(np.full(int(place.max()) + 1, FACTOR, np.uint64), dtype=np.uint64)
    total = np.add.reduceat((values + np.uint64(1)) * powers[place], starts)
    total = (total ^ (total >> np.uint64(32))) * MIXER
    return total ^ (total >> np.uint64(29))


def hash_tree(text: str) -> list[np.ndarray]:
    """The hashes of leaves, paragraphs, sections and root (in this order) of a text.

    Every byte belongs to one leaf.  An empty text has a single empty leaf.
    Texts of over a megabyte are cut into blocks of that size first.
    """
    raw = np.frombuffer(text.encode() or b"\0", np.uint8)
    leaves, lines, done = [], [], 0
    for at in range(0, len(raw), BLOCK):
        part = raw[at:at + BLOCK]
        blank = (part == 32) | ((part >= 9) & (part <= 13))
        words = np.flatnonzero(~blank & np.append(True, blank[:-1]))
        line_starts = np.append(0, np.flatnonzero(part[:-1] == 10) + 1)
        before = np.searchsorted(words, line_starts)
        line = np.searchsorted(line_starts, words, side="right") - 1
        starts = np.union1d(line_starts, words[(np.arange(len(words)) - before[line]) % LEAF_WORDS == 0])
        leaves.append(combined(part.astype(np.uint64), starts))
        lines.append(np.searchsorted(starts, line_starts) + done)
        done += len(starts)
    levels = [np.concatenate(leaves)]
    levels.append(combined(levels[0], np.concatenate(lines)))
    levels.append(combined(levels[1], np.arange(0, len(levels[1]), SECTION_PARAGRAPHS)))
    return levels + [combined(levels[2], np.array([0]))]


def fingerprint_of(text: str | None) -> str:
    """Root (16 hex digits), a colon, and three bytes of each leaf in base 64; null counts as empty."""
    tree = hash_tree(text or "")
    short = np.ascontiguousarray(tree[0].astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :3]
    return f"{int(tree[3][0]):016x}:{b64encode(short.tobytes()).decode()}"


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, repeats included: 1 for equal texts."""
    if a[:16] == b[:16]:
        return 1.0

    def leaves(fingerprint: str) -> np.ndarray:
        short = np.frombuffer(b64decode(fingerprint[17:]), np.uint8).reshape(-1, 3).astype(np.int32)
        return short[:, 0] | short[:, 1] << 8 | short[:, 2] << 16

    (x, n), (y, m) = (np.unique(leaves(f), return_counts=True) for f in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return float(2 * np.minimum(n[i], m[j]).sum() / (n.sum() + m.sum()))


def edited_paragraphs(before: str, after: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``after`` that differ from ``before``, found by descending both trees."""
    old, new = hash_tree(before), hash_tree(after)
    if old[3][0] == new[3][0]:
        return []
    found = []
    for section, value in enumerate(new[2]):
        if section >= len(old[2]) or old[2][section] != value:
            for p in range(section * SECTION_PARAGRAPHS, min((section + 1) * SECTION_PARAGRAPHS, len(new[1]))):
                if p >= len(old[1]) or old[1][p] != new[1][p]:
                    found.append(p)
    return found


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; see :func:`fingerprint_of`."""
    @F.pandas_udf("string")
    def mapped(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_of)

    return mapped(text)


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row that follows by ``key``; the first row follows the last.

    Rows with neighbouring keys share a task.  The first row of each such
    group is also sent, once, to the group before it, so the wide columns are
    shuffled once and no task holds more than a few thousand keys.  Null keys
    come first; rows with equal keys follow each other in no fixed order.
    """
    spot = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    heads = rows.select(spot.alias("__spot")).groupBy(F.shiftright("__spot", NEIGHBOUR_BITS).alias("__group")).agg(
        F.min("__spot").alias("__spot"))
    order = Window.orderBy("__group")
    last = F.last("__group").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("__spot", F.coalesce(F.lag("__group").over(order), last).alias("__before"))
    if heads.count() <= BROADCAST_ROWS:
        heads = F.broadcast(heads)
    sent = rows.withColumn("__spot", spot).join(heads, "__spot", "left").withColumn(
        "__to", F.explode(F.array_compact(F.array(
            F.struct(F.lit(False).alias("guest"), F.shiftright("__spot", NEIGHBOUR_BITS).alias("group")),
            F.when(F.col("__before").isNotNull(), F.struct(F.lit(True).alias("guest"),
                                                           F.col("__before").alias("group")))))))
    order = Window.partitionBy("__to.group").orderBy("__to.guest", "__spot")
    return (sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not __to.guest").drop("__spot", "__before", "__to"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs(doc_id, text, ...)`` and an edited form of it.

    In the edited form the last quarter of the characters is replaced by the
    beginning of the next document.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.  A null text
    counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(length(text) div 4))"),
                      F.expr("substring(next_text, 1, int(length(text) div 4))"))
    rows = marked.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
                         "fingerprint", "next_fingerprint")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["edited_fingerprint"] = batch.pop("edited").map(fingerprint_of)
            batch["near_edited"] = [*map(likeness, batch["fingerprint"], batch["edited_fingerprint"])]
            batch["near_next"] = [*map(likeness, batch["fingerprint"], batch.pop("next_fingerprint"))]
            yield batch

    id_type = dict(docs.dtypes)["doc_id"]
    return rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "next_fingerprint", "edited").mapInPandas(
        compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its edited text, and tell how alike they are."""
    return compare_edits(read_table(spark, folder, "documents"))
