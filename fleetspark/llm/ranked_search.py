"""Ranked lexical search of many queries over all documents, skipping by bounds on pairs of terms.

One pass over the documents writes an index in blocks: for each block the
lists of the documents that hold a term.  Each query's terms are then paired.
For every pair and every span of a block the index keeps the highest joint
score of one document; few documents are best for both terms, so these maxima
add up to less than those of the single terms do.  A span, or a document found
by the strongest pairs only, is left out once its bound is below the lowest
score that still counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.storage import written
from fleetspark.tables import read_table

SPAN = 256  # documents that share one bound
PIECE = 1 << 20  # bytes of a text that are taken apart at once
QUERY_BYTES = 16 << 20  # queries searched in one pass, which every worker holds
PILOT = 64  # one block in so many is searched first, to learn which scores can count
#: ASCII letters and digits, A-Z lower-cased, and all other characters make terms; the rest separates them.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
INDEX = ("doc_ids binary, lengths binary, filled long, total long, "
         "terms array<int>, holders array<int>, places binary, repeats binary")


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text as UTF-8, piece by piece."""
    raw, at = (text or "").encode().translate(TERM_BYTES), 0
    while at < len(raw):
        end = raw.find(b" ", at + PIECE)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


def indexed(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """The documents that hold each term of ``vocabulary``, one row per block of documents."""
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, entries = [], []
            for place, text in enumerate(batch["text"]):
                counts, length = Counter(), 0
                for terms in terms_of(text):
                    length += len(terms)
                    counts.update(terms)
                lengths.append(length)
                entries += [(numbers[t], place, counts[t]) for t in counts.keys() & numbers.keys()]
            term, place, repeats = np.array(sorted(entries), np.int64).reshape(-1, 3).T
            terms, holders = np.unique(term, return_counts=True)
            yield pd.DataFrame([(batch["doc_id"].to_numpy("<i8").tobytes(), np.array(lengths, "<i8").tobytes(),
                                 np.count_nonzero(lengths), sum(lengths), terms.tolist(), holders.tolist(),
                                 place.astype("<i4").tobytes(), repeats.astype("<i8").tobytes())],
                               columns=[part.split()[0] for part in INDEX.split(", ")])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(blocks, INDEX)


class Query(NamedTuple):
    """A query's term pairs: their numbers, how often the query has either term, and the higher of the two."""

    pairs: np.ndarray
    first: np.ndarray
    second: np.ndarray
    most: np.ndarray


def paired(queries: list[Counter], held: dict[int, int]) -> tuple[list[tuple[int, int]], list[Query]]:
    """Pair each query's terms, neighbours in frequency together; a term left over is paired with none (-1)."""
    numbers, plans = {}, []
    for counts in queries:
        terms = sorted((t for t in counts if t in held), key=lambda t: (-held[t], t)) + [-1]
        pairs = list(zip(terms[::2], terms[1::2]))
        times = np.array([(counts[a], counts[b]) for a, b in pairs], np.int64).reshape(-1, 2)
        plans.append(Query(np.array([numbers.setdefault(p, len(numbers)) for p in pairs], int), *times.T, times.max(1, initial=0)))
    return list(numbers), plans


def searcher(pairs: list[tuple[int, int]], queries: list[Query], weights: np.ndarray, filled: int, total: int,
             best: int, floors: np.ndarray):
    """A function from index blocks to ``query, doc_id, score``: the ``best`` of each query among these blocks."""
    nothing = np.zeros(0, np.int64)

    def best_of(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = np.lexsort((ids, -scores))[:best]
        return ids[kept], scores[kept]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest = floors.copy()
        found = [(nothing, nothing)] * len(queries)
        for block in (row for batch in batches for row in batch.itertuples()):
            ids, lengths = np.frombuffer(block.doc_ids, "<i8"), np.frombuffer(block.lengths, "<i8")
            lists = term_lists(block, lengths)
            starts = np.arange(0, len(ids), SPAN)
            joint, tops = np.zeros(len(ids), np.int64), np.zeros((len(pairs), len(starts)), np.int64)
            for number, pair in enumerate(pairs):
                held = [lists[t] for t in pair if t in lists]
                for places, gains in held:
                    joint[places] += gains
                if held:
                    tops[number] = np.maximum.reduceat(joint, starts)
                for places, _ in held:
                    joint[places] = 0
            for number, query in enumerate(queries):
                bounds = tops[query.pairs] * query.most[:, None]
                live = bounds.sum(0) >= lowest[number]
                if live.any():
                    places, scores = scored(query, bounds.max(1), lists, live, lowest[number], joint)
                    ids_now, scores_now = found[number]
                    found[number] = best_of(np.append(ids_now, ids[places]), np.append(scores_now, scores))
                    if len(found[number][1]) == best:
                        lowest[number] = max(lowest[number], found[number][1][-1])
        yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in found]),
                            "doc_id": np.concatenate([nothing, *(ids for ids, _ in found)]),
                            "score": np.concatenate([nothing, *(scores for _, scores in found)])})

    def term_lists(block, lengths: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Each term's documents in the block and what the term adds to their scores."""
        places, repeats = np.frombuffer(block.places, "<i4"), np.frombuffer(block.repeats, "<i8")
        spread = np.array([75 + 25 * n * filled // max(total, 1) for n in lengths.tolist()], np.int64)
        gains = (10**9 * repeats) // (1000 * repeats + 12 * spread[places]) * weights[np.repeat(block.terms, block.holders)]
        ends = np.cumsum(block.holders)
        return {t: (places[end - n:end], gains[end - n:end]) for t, n, end in zip(block.terms, block.holders, ends)}

    def scored(query: Query, bounds: np.ndarray, lists: dict, live: np.ndarray, lowest: int,
               score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the live spans that score at least ``lowest``; ``score`` is all zeros before and after."""
        order = np.argsort(-bounds)
        rest = bounds.sum() - np.cumsum(bounds[order])  # what the pairs after each one can add at most
        touched, chosen = [], None
        for at, left in zip(order, rest):
            for term, times in zip(pairs[query.pairs[at]], (query.first[at], query.second[at])):
                places, gains = lists.get(term, (nothing, nothing))
                if chosen is not None:  # only documents that the stronger pairs brought close enough
                    here = np.searchsorted(places, chosen)
                    here[here == len(places)] = 0
                    same = places[here] == chosen if len(places) else np.zeros(len(chosen), bool)
                    places, gains = chosen[same], gains[here[same]]
                score[places] += times * gains
                touched.append(places)
            if chosen is not None:
                chosen = chosen[score[chosen] + left >= lowest]
            elif left < lowest:
                chosen = np.flatnonzero(score + left >= lowest)
                chosen = chosen[live[chosen // SPAN]]
        scores = score[chosen]
        for places in touched:
            score[places] = 0
        return chosen, scores

    return search


def search_pass(docs: DataFrame, texts: list[str], best: int) -> DataFrame:
    """``text, doc_id, score`` of the ``best`` documents for each of ``texts``."""
    spark = docs.sparkSession
    counts = [Counter(t for terms in terms_of(text) for t in terms) for text in texts]
    vocabulary = sorted(set().union(*counts))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    index = written(indexed(docs, vocabulary))
    filled, total = index.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders"))
    held = {term: n for term, n in holders.collect()}
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in held.items():
        weights[term] = floor(1000 * log((2 * filled + 2) / (2 * n + 1)))
    pairs, queries = paired([Counter({numbers[t]: n for t, n in c.items()}) for c in counts], held)

    def run(blocks: DataFrame, floors: np.ndarray) -> DataFrame:
        hits = blocks.mapInPandas(searcher(pairs, queries, weights, filled, total, best, floors),
                                  "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    floors = np.ones(len(texts), np.int64)
    pilot = run(index.where(F.pmod(F.xxhash64("doc_ids"), F.lit(PILOT)) == 0), floors)
    for query, score in pilot.where(F.col("rank") == best).select("query", "score").collect():
        floors[query] = score
    names = spark.createDataFrame(list(enumerate(texts)), "query int, text string")
    return run(index, floors).join(names, "query").select("text", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``, highest score first.

    Returns ``item_id, rank, doc_id, score``.  A term is a run of letters and
    digits, A-Z lower-cased; all characters beyond ASCII belong to terms.  A
    document's score sums, over the query's terms with repeats, the weight of
    the term times its saturated count, all in whole numbers; equal scores rank
    by ``doc_id`` and documents that share no term are not returned.  Null
    texts have no terms.  Documents without ``doc_id`` are left out; repeated
    rows rank as often as they occur.  Items that share an ``item_id`` but not
    the text are answered one by one.  Queries are searched in passes of about
    ``QUERY_BYTES``, so that a worker holds one pass at a time.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    texts = items.select("text").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    found = []
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        found.append(written(search_pass(docs, [row.text for row in part.collect()], best)))
    return items.join(reduce(DataFrame.unionByName, found), "text").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
