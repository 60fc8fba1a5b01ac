"""Word codes and scores against plain loops."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fleetspark.llm import scoring
from fleetspark.llm.words import FACTOR, MIXER, word_hasher


def hashes(text):
    return [int(h) for h in word_hasher()(text)]


@pytest.mark.parametrize("counts", [[1], [5, 1, 1], [1] * 600, [10 ** 12, 7, 7, 3, 10 ** 6], list(range(1, 3000))])
def test_no_code_begins_another(counts):
    codes, sizes = scoring.frequency_codes(np.array(counts))
    texts = sorted(format(c, f"0{s}b") if s else "" for c, s in zip(codes.tolist(), sizes.tolist()))
    assert not any(b.startswith(a) for a, b in zip(texts, texts[1:]))
    assert all(s < math.log2(sum(counts) / n) + 1 for n, s in zip(counts, sizes))


def test_scores_equal_a_loop_over_words_and_bits(spark, monkeypatch):
    # Invented texts; with three known words, most words are coded by their hash.
    monkeypatch.setattr(scoring, "KNOWN", 3)
    monkeypatch.setattr(scoring, "BATCH", 7)
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.randrange(1, 3) for _ in range(rng.randrange(40))) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts + ["", "é", None])], "doc_id long, text string")
    codes = scoring.fit_codes(docs)
    n = Counter(h for t in texts + ["é"] for h in hashes(t))
    assert set(codes.words.tolist()) == set(sorted(n, key=lambda h: (-n[h], h - (h >> 63 << 64)))[:3])
    weights = scoring.fit_network(docs, codes)
    assert np.count_nonzero(weights) > 100

    def log_chance(word, before, after):
        code, size = (int(x[0]) for x in codes.of(np.array([word], np.uint64)))
        total, node, mask = 0.0, 1, (1 << 64) - 1
        for left in reversed(range(size)):
            base, bit = node * FACTOR & mask, code >> left & 1
            logit = float(weights[base >> 64 - scoring.NODE_BITS])
            for beside, factor in ((before, int(MIXER)), (after, FACTOR)):
                logit += float(weights[(1 << scoring.NODE_BITS) + (((base ^ beside) * factor & mask) >> 64 - scoring.PAIR_BITS)])
            total -= math.log1p(math.exp(-logit if bit else logit))
            node = node * 2 + bit
        return total

    got = {r.doc_id: r for r in scoring.score_documents(docs).collect()}
    for i, text in enumerate(texts):
        own = [0, *hashes(text), 0]
        expected = sum(log_chance(own[j], own[j - 1], own[j + 1]) for j in range(1, len(own) - 1))
        assert got[i].words == len(own) - 2 and got[i].log_likelihood == pytest.approx(expected, rel=1e-4, abs=1e-4)
    assert (got[20].log_likelihood, got[20].per_word, got[22].words) == (0, None, 0) and got[21].words == 1


def test_long_texts_are_cut_without_losing_neighbours(monkeypatch):
    monkeypatch.setattr(scoring, "BATCH", 5)
    text = " ".join(f"w{i}" for i in range(23))
    own = [0, *hashes(text), 0]
    parts = [np.concatenate(p).tolist() for p in zip(*scoring.gaps(pd.Series([text, None, "one"])))]
    one = hashes("one")
    assert parts == [[0] * 23 + [2], own[1:-1] + one, own[:-2] + [0], own[2:] + [0]]
