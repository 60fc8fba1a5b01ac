"""Removal of repeated passages against comparing all strings of 50 bytes."""

import random

import pytest

from fleetspark.llm import repeated_passages


def expected(rows):
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first[raw[i:i + 50]] = min(doc_id, first.get(raw[i:i + 50], doc_id))
    result = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        result[doc_id] = (len(raw), sum(gone[i] > (gone[i - 1] if i else 0) for i in range(len(raw))),
                          bytes(b for b, g in zip(raw, gone) if not g))
    return result


@pytest.mark.parametrize("batch, block, crowd", [(1000, 1 << 20, 256), (7, 100, 256), (50, 64, 1)])
def test_equals_comparing_all_strings(spark, monkeypatch, batch, block, crowd):
    """Texts made up for this test from shared passages of many lengths; small blocks cut texts and runs."""
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(batch)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(n) for n in (20, 45, 49, 50, 51, 60, 90, 200, 400)] + ["a" * 300, "ab" * 80]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 500]
    texts += ["".join(rng.choice(passages) if rng.random() < 0.4 else noise(rng.randrange(40)) for _ in range(rng.randrange(1, 12)))
              for _ in range(90)]
    texts += rng.choices(texts, k=10)
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, at long").repartition(3)
        found = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept))
                 for r in repeated_passages.without_repeated_passages(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected(rows)


def test_rows_without_or_with_repeated_ids(spark):
    text, other = "x" * 60, "y" * 60
    rows = [(None, text), (None, text), (2, text), (2, text), (3, text), (4, other), (4, text), (5, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.kept)) for r in repeated_passages.without_repeated_passages(docs).collect())
    assert found == [(0, 60), (0, 60), (2, 60), (2, 60), (3, 0), (4, 60), (4, 60), (5, 60)]
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0
