"""Finding benchmark items in training documents, edited copies included.

A copy counts if its alignment with the whole item (Smith-Waterman) scores high
enough.  Such an alignment has few edits, so it must hold many of the item's
word pairs close together.  Only places where a text does are aligned; this
passes over no copy, however its edits are spread.

Items are few and documents many: the items go to the documents in blocks of
bounded size, and no document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.words import ngram_hashes, word_hasher
from fleetspark.tables import read_table

MIN_SCORE = 0.5
ITEMS_PER_PASS = 20_000
#: Word pairs of a text that are looked up at once.
BLOCK = 1 << 12


@dataclass(frozen=True)
class ItemIndex:
    """Items as word hashes, the score each must reach, and which items (``item_of``) hold each of the sorted ``pairs``."""

    tokens: list[np.ndarray]
    goals: np.ndarray
    pairs: np.ndarray
    item_of: np.ndarray


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the text position after its last word.

    A match counts 1; a changed, missing or added word costs 1.
    """
    row, best, end = np.zeros(len(text) + 1, np.int32), 0, 0
    steps = np.arange(len(text) + 1, dtype=np.int32)
    for word in item:
        fresh = np.maximum(row - 1, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(fresh + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def windows(places: np.ndarray, width: int, length: int) -> list[tuple[int, int]]:
    """Word ranges that reach ``width`` to both sides of the places, merged where they overlap."""
    places = np.unique(places)
    breaks = np.flatnonzero(np.diff(places) > 2 * width)
    return [(max(0, int(a) - width), min(length, int(b) + width))
            for a, b in zip(places[np.r_[0, breaks + 1]], places[np.r_[breaks, len(places) - 1]])]


def index_items(tokens: list[np.ndarray], min_score: float) -> ItemIndex:
    """Index items by all their word pairs, and those of one word by that word.

    Items of one or two words must be matched whole; in longer ones a single word is never enough.
    """
    pairs = [np.unique(ngram_hashes(t, min(2, len(t)))) for t in tokens]
    item_of = np.repeat(np.arange(len(tokens)), [len(p) for p in pairs])
    pairs = np.concatenate(pairs)
    order = np.argsort(pairs, kind="stable")
    goals = np.array([len(t) if len(t) <= 2 else max(2, math.ceil(min_score * len(t))) for t in tokens])
    return ItemIndex(tokens, goals, pairs[order], item_of[order])


def likely_places(words: np.ndarray, index: ItemIndex) -> dict[int, np.ndarray]:
    """For each item that the text may hold, the places where enough of its word pairs begin to follow.

    An alignment of score ``s`` with ``e`` edits matches ``s + e`` words in at
    most ``e + 1`` runs, so it holds at least ``s - 1`` pairs, within no more
    than ``2 * len(item) - s`` words of the text.
    """
    sizes = np.array([len(t) for t in index.tokens])
    needed, reach = np.maximum(index.goals - 1, 1), np.maximum(2 * sizes - index.goals - 2, 0)
    results: dict[int, list[np.ndarray]] = {}
    for size in {min(2, n) for n in sizes}:
        _look_up(ngram_hashes(words, size), index, needed, reach, results)
    return {number: np.concatenate(places) for number, places in results.items()}


def _look_up(found: np.ndarray, index: ItemIndex, needed: np.ndarray, reach: np.ndarray, results: dict) -> None:
    """Add the places among ``found`` from where ``needed`` hashes of an item follow within ``reach``."""
    for at in range(0, len(found), BLOCK):
        part = found[at:at + BLOCK + int(reach.max())]
        low, high = np.searchsorted(index.pairs, part), np.searchsorted(index.pairs, part, side="right")
        count = high - low
        place = np.repeat(np.arange(len(part)), count)
        item = index.item_of[np.arange(len(place)) + np.repeat(low - np.cumsum(count) + count, count)]
        order = np.argsort(item, kind="stable")
        place, item = place[order], item[order]
        last = np.arange(len(item)) + needed[item] - 1
        inside = np.minimum(last, len(item) - 1)
        likely = (last < len(item)) & (item[inside] == item) & (place[inside] - place <= reach[item])
        for number in np.unique(item[likely]):
            results.setdefault(int(number), []).append(place[likely & (item == number)] + at)


def items_in(text: str | None, hashed, index: ItemIndex) -> list[tuple[int, float, int]]:
    """Number, score and end word of each item found in one text."""
    words, results = hashed(text), []
    for item, places in likely_places(words, index).items():
        goal, best = index.tokens[item], (0, 0)
        for start, end in windows(places, 2 * len(goal), len(words)):
            score, last = alignment(goal, words[start:end])
            best = max(best, (score, start + last))
        if best[0] >= index.goals[item]:
            results.append((item, best[0] / len(goal), best[1]))
    return results


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
                   items_per_pass: int = ITEMS_PER_PASS) -> Column:
    """A column over ``docs`` with the benchmark items in each text: an array of ``item_id, score, end_word``.

    ``score`` is the alignment score over the item's words (1: a whole exact
    copy) and ``end_word`` the number of text words up to the end of the best
    match.  Repeated items are searched once.  Items of one or two words
    are found as exact copies only, items without words and null texts never.
    """
    kind = f"array<struct<item_id:{dict(benchmark.dtypes)['item_id']},score:double,end_word:bigint>>"
    wanted = benchmark.select("item_id", "text").where("text is not null").distinct()
    passes, hashes, columns = max(1, math.ceil(wanted.count() / items_per_pass)), word_hasher(), []
    for number in range(passes):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        items = [(item_id, tokens) for item_id, text in block if len(tokens := hashes(text))]
        if items:
            shared = docs.sparkSession.sparkContext.broadcast(index_items([t for _, t in items], min_score))
            columns.append(_search(shared, [i for i, _ in items], kind)(F.col("text")))
    return F.concat(F.array().cast(kind), *columns)


def _search(shared, names: list, kind: str):
    @F.pandas_udf(kind)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashed = word_hasher()
        for batch in texts:
            yield pd.Series([[{"item_id": names[i], "score": score, "end_word": end}
                              for i, score, end in items_in(text, hashed, shared.value)] for text in batch])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, end_word`` for each document row and each item in it; see :func:`benchmark_hits`."""
    return docs.select("doc_id", F.explode(benchmark_hits(docs, benchmark, min_score)).alias("hit")).select(
        "doc_id", "hit.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item or an edited copy of one."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
