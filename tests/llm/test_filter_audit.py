"""The overlap of quality filters against applying them one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from fleetspark.llm import filter_audit


def failures(rows):
    """Letters of the filters that each document fails."""
    failed = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": len(set(words)) * 100 < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((other or "") == text and i < doc_id for i, other, _ in rows)}
        failed.append({name for name, fail in fails.items() if fail})
    return failed


@pytest.fixture(scope="module")
def rows():
    """Texts made up for this test: long and short, shouting, repetitive, with signs, copied, null and empty."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randrange(1, 6)))
    texts = [None, "", "  \t", "ÄÖ x", "A" * 30]
    for _ in range(40):
        vocabulary = [word() for _ in range(rng.choice((5, 400)))]
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.choice((10, 199, 200, 300))))
        texts.append(text + rng.choice(("", " |", " $5\n", " " + "BIG" * rng.randrange(9))))
    texts += rng.choices(texts, k=30)
    return [(i * 3, text, rng.choice(("web", "news", None))) for i, text in enumerate(texts)]


def test_all_orders_equal_filtering_step_by_step(spark, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 2)
    rng = random.Random(4)
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i, _, _ in rows if rng.random() < 0.7}
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, source string, bits string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(999, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    expected, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("web", "news", ""):
            left = [(row, fails) for row, fails in zip(rows, failures(rows)) if (row[2] or "") == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [row for row, fails in left if name in fails]
                left = [(row, fails) for row, fails in left if name not in fails]
                failing = sum(name in fails for _, fails in everything)
                removals[part, name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(fails == {name} for _, fails in everything),
                    sum(labels.get(row[0], (0, 0))[0] for row in gone), sum(labels.get(row[0], (0, 0))[1] for row in gone)]
    assert found == {(part, order, step): (*counts, removals[part, order[step - 1]])
                     for (part, order, step), counts in expected.items()}


def test_repeated_rows_are_one_document_and_nameless_rows_count_singly(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, "a", "s")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step < 3").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in first] == [(3, 0), (0, 3)]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
