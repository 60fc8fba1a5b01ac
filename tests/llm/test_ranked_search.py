"""Ranked search against scoring every document for every query."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from fleetspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def all_scores(docs, query):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    weight = {t: floor(1000 * log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in set(terms(query))}
    scores = []
    for i, c in counts:
        m = 75 + 25 * c.total() * n_docs // total
        scores.append((sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(query)), i))
    return sorted(((s, i) for s, i in scores if s > 0), key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("batch, span, pilot", [(1000, 256, 64), (9, 4, 2)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, batch, span, pilot):
    """Texts made up for this test; small blocks and spans make the search skip."""
    for name, value in {"SPAN": span, "PILOT": pilot, "PIECE": 20, "QUERY_BYTES": 300}.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(batch)
    vocabulary = ["".join(rng.choice("abcdEé9") for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    text = lambda n: rng.choice((" ", ", ", "\n")).join(vocabulary[min(int(rng.expovariate(0.08)), 59)] for _ in range(n))
    docs = [(i * 2, text(rng.choice((1, 5, 30, 200)))) for i in range(120)]
    docs += [(500 + i, docs[i][1]) for i in range(30)] + [(700, None), (701, ""), (702, "-- ..")]
    items = [(i, text(rng.choice((1, 2, 8, 25)))) for i in range(15)] + [(50, "zzz zzz"), (51, None), (None, "a b"), (3, "a b")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(3)
        found = ranked_search.search_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {(item, rank, doc, score) for item, query in items
                for rank, (score, doc) in enumerate(all_scores(docs, query)[:7], 1)}
    assert {tuple(r) for r in found} == expected


def test_search_without_documents_or_queries(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
