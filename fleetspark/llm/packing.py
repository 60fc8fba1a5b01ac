"""Packing tokenised documents into training sequences of fixed length.

Long documents are cut into full sequences and a rest.  The lengths of all
pieces form a histogram of bounded size, and how to combine them is a cutting
stock problem: a linear program over patterns (how many pieces of each length
class share a sequence), whose patterns are generated on demand by a knapsack
dynamic program.  Whole numbers of sequences are made of each pattern, the
remaining pieces are combined greedily, and the pieces of each class, numbered
across the table, are dealt to the places their class has in the plan.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.storage import numbered, with_position
from fleetspark.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
CLASS_TOKENS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
#: Words of Latin letters without combining marks, and the marks that may follow them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?%#*&$|)]*)")


def token_encoder(tokenizer_json: str):
    """A function from text to its token ids as little-endian unsigned 32-bit bytes.

    The tokenizer never joins characters across a space or line feed, nor
    letters with the marks after them, so a text's ids are those of its words
    one after another.  The ids of words seen before are kept, for up to
    ``CACHED_WORDS`` words; plain Latin words skip the tokenizer's general
    text clean-up, which changes nothing but their case.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    letters = {ord(c): as_bytes(c)[0][0] for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)}
    split_word = tokenizer.model.tokenize

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            plain = PLAIN_WORD.fullmatch(word)
            if plain is None:
                ids = array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            elif plain[2]:
                ids = self[plain[1]] + self[plain[2]]
            elif (low := word.lower()) != word:
                ids = self[low]
            else:
                ids = array("I", [t.id for t in split_word(word.translate(letters))]).tobytes()
            self[word] = ids
            return ids

    known = Known()

    def encode(text: str | None) -> bytes:
        if len(known) > CACHED_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" ")))

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """Cut each document's tokens, closed by ``end_id``, into pieces of at most ``length``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and, with
    ``with_ids``, the piece's ``ids``.  A null or empty text has ``end_id`` only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + last
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, at // 4, len(part) // 4, crc32(part), len(ids) // 4)
                                + ((np.frombuffer(part, "<u4").astype(np.int32),) if with_ids else ()))
            yield pd.DataFrame(rows, columns=names)

    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids array<int>" if with_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern (count per size) that fits ``capacity``; ``sizes`` ascend."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        gains = values[:fitting[room]] + best[room - sizes[:fitting[room]]]
        top = int(np.argmax(gains))
        best[room], choice[room] = (gains[top], top) if gains[top] > best[room - 1] else (best[room - 1], -1)
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(best[capacity]), pattern


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                  gap: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering ``demand`` pieces of each size exactly.

    Solves the linear program by column generation: each round prices a new
    pattern with the current dual values and lets it replace one in the basis,
    until the number of sequences is within ``gap`` of the least possible.
    Fractions are rounded down; what is left is filled largest size first.
    """
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ demand
    least = sizes @ demand / capacity
    for _ in range(50 * len(sizes)):
        if used.sum() <= least * (1 + gap) + 0.5:
            break
        worth, pattern = best_pattern(inverse.sum(0), sizes, capacity)
        if worth <= 1 + gap:
            break
        change = inverse @ pattern
        rates = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        leaves = int(np.argmin(rates))
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        used = np.maximum(inverse @ demand, 0)
    plan, left = [], demand.copy()
    for pattern, times in zip(patterns.T, np.floor(used + 1e-6).astype(np.int64)):
        times = min(int(times), int((left // np.maximum(pattern, 1))[pattern > 0].min()))
        if times > 0:
            plan.append((pattern.copy(), times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= int(pattern[i] * sizes[i])
        times = int((left // np.maximum(pattern, 1))[pattern > 0].min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, class_tokens: int = CLASS_TOKENS) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens; offsets
    leave no gap.  Lengths are planned in classes of ``class_tokens``.  Only the
    histogram of classes reaches the driver.
    """
    size = F.ceil(F.col("length") / class_tokens).cast("int")
    placed = with_position(pieces.drop("sequence_id", "offset").withColumn("__class", size))
    histogram = sorted(tuple(r) for r in placed.groupBy("__class").count().collect())
    if not histogram:
        return pieces.drop("sequence_id", "offset").withColumns(
            {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    sizes, demand = np.array(histogram, np.int64).T
    wide = 1 << 40
    places, sequence, dealt = [], 0, np.zeros(len(sizes), np.int64)
    for pattern, times in cutting_stock(sizes, demand, capacity // class_tokens):
        for i in np.flatnonzero(pattern):
            places.append((sizes[i] * wide + dealt[i], sequence, pattern[i]))
            dealt[i] += pattern[i] * times
        sequence += times
    first, sequences, copies = np.array(sorted(places), np.int64).T

    @F.pandas_udf("long")
    def sequence_of(length_class: pd.Series, rank: pd.Series) -> pd.Series:
        key = length_class.to_numpy(np.int64) * wide + rank.to_numpy(np.int64)
        at = np.searchsorted(first, key, side="right") - 1
        return pd.Series(sequences[at] + (key - first[at]) // copies[at])

    dealt_out = numbered(placed, "__class", "__rank").withColumn("sequence_id", sequence_of("__class", "__rank"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("__class"), "__rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt_out.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .drop("__class", "__rank"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training rows of packed pieces that carry ``ids``: ``sequence_id, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition, read once where the job is started."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs(doc_id, text, ...)``: one row per piece and its place."""
    return pack(token_pieces(docs, read_tokenizer(tokenizer_dir), with_ids=with_ids))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens with little padding."""
    return pack_documents(read_table(spark, folder, "documents"))
