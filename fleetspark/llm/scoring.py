"""Scoring documents by how well each word follows from the words on both sides of it.

Every word has a binary code: short for frequent words, longer for rare ones.
A one-layer network in numpy sees the words beside a gap and predicts the code
of the missing word bit by bit, so the chances of all words add up to 1.  The
summed log-probabilities are a document's pseudo-likelihood: low values mark
garbled or foreign text.

Codes come from a count of every word of the corpus, and the network is trained
on all documents.  Every task trains a copy on its own rows; the copies are
merged weight by weight.  The network has a fixed number of weights, which
features share by hash, so no task holds the vocabulary and no row depends on
how often a word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import checkpointed
from fleetspark.llm.words import FACTOR, MIXER, word_hasher
from fleetspark.tables import read_table

#: Words with a code by their own frequency.  The others share a first part and go on with bits of their hash.
KNOWN = 1 << 15
#: Binary logarithms of the number of weights for places in the code, and for such places next to a word.
NODE_BITS, PAIR_BITS = 18, 20
BLOCK = 1 << 16
ROUNDS = 2
BATCH = 4096
#: Curvature that every weight starts with, against large first steps.
START = np.float32(0.05)


@dataclass(frozen=True)
class WordCodes:
    """Sorted hashes of the known ``words``, with their ``codes`` of ``sizes`` bits.

    The last code and size belong to all other words, whose code goes on with ``more`` bits of their hash.
    """

    words: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    more: int

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code and size for each word hash."""
        at = np.searchsorted(self.words, words)
        at[np.append(self.words, np.uint64(0))[at] != words] = len(self.words)
        other, more = at == len(self.words), np.uint64(self.more)
        longer = (self.codes[-1] << more) | (words >> (np.uint64(64) - more))
        return np.where(other, longer, self.codes[at]), np.where(other, self.sizes[-1] + self.more, self.sizes[at])


def frequency_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shannon's prefix codes: a share p of all words takes the bits of ``-log2(p)``, rounded up."""
    order = np.argsort(-counts, kind="stable")
    total, sizes, codes = counts.sum(), np.zeros(len(counts), np.int64), np.zeros(len(counts), np.uint64)
    sizes[order] = np.ceil(np.log2(total / counts[order]))
    before = np.cumsum(counts[order]) - counts[order]
    codes[order] = np.floor(before / total * 2.0 ** sizes[order])
    return codes, sizes


def fit_codes(docs: DataFrame) -> WordCodes:
    """Count every word of ``docs(text, ...)`` and code it."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hasher()
        for frame in frames:
            found, n = np.unique(np.concatenate([hashes(t) for t in frame["text"]]), return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "n": n})

    counted = docs.select("text").mapInPandas(count, "word long, n long")
    counts = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n")))
    different, total = counts.agg(F.count("word"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toPandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(words)
    codes, sizes = frequency_codes(np.append(n[order], max(total - n.sum(), 1)))
    return WordCodes(words[order], codes, sizes, max(different, 1).bit_length())


def gaps(texts: pd.Series) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, words, and the words before and after them (0 beyond the ends), about ``BATCH`` words at once."""
    hashes, held, size = word_hasher(), [], 0
    for row, text in enumerate(texts):
        words = np.pad(hashes(text), 1)
        for at in range(1, len(words) - 1, BATCH):
            end = min(at + BATCH, len(words) - 1)
            held.append((np.full(end - at, row), words[at:end], words[at - 1:end - 1], words[at + 1:end + 1]))
            size += end - at
            if size >= BATCH:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def inputs(codes: WordCodes, words: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every bit of every word's code: the word's place, the bit as -1 or 1, and the weights that predict it."""
    code, size = codes.of(words)
    word = np.repeat(np.arange(len(words)), size)
    level = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    left, code = (size[word] - level).astype(np.uint64), code[word]
    node = ((code >> left) | (np.uint64(1) << level.astype(np.uint64))) * np.uint64(FACTOR)
    pairs = [((node ^ beside[word]) * factor >> np.uint64(64 - PAIR_BITS)) + np.uint64(1 << NODE_BITS)
             for beside, factor in ((before, MIXER), (after, np.uint64(FACTOR)))]
    weights = np.stack([node >> np.uint64(64 - NODE_BITS), *pairs]).astype(np.int64)
    return word, ((code >> (left - np.uint64(1))) & np.uint64(1)).astype(np.float32) * 2 - 1, weights


def train_step(weights: np.ndarray, known: np.ndarray, bit: np.ndarray, at: np.ndarray) -> None:
    """One step of gradient descent, in place.  A weight moves less the more was ``known`` about it (its curvature)."""
    error = 1 / (1 + np.exp(np.clip(bit * weights[at].sum(0), -30, 30)))
    curvature, slope = error * (1 - error), bit * error / np.float32(len(at))
    for places in at:
        np.add.at(known, places, curvature)
        np.add.at(weights, places, slope / (known[places] + START))


def merged(copies: DataFrame, size: int) -> np.ndarray:
    """The mean of the copies of each weight, by how much each copy learned about it."""
    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, block = np.zeros((2, BLOCK)), None
        for frame in rows:
            for block, values in zip(frame["block"], frame["values"]):
                total += np.frombuffer(values, np.float32).reshape(2, BLOCK)
        mean = total[0] / np.where(total[1] > 0, total[1], 1)
        yield pd.DataFrame({"block": [block], "values": [mean.astype(np.float32).tobytes()]})

    weights = np.zeros(size, np.float32)
    for block, values in copies.groupBy("block").applyInPandas(add, copies.schema).collect():
        weights[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(values, np.float32)
    return weights


def fit_network(docs: DataFrame, codes: WordCodes) -> np.ndarray:
    """Train on all texts of ``docs(text, ...)``, each once, in ``ROUNDS`` rounds.

    There are two copies of the network for each core, however many files the texts lie in.
    """
    context = docs.sparkSession.sparkContext
    weights = np.zeros((1 << NODE_BITS) + (1 << PAIR_BITS), np.float32)
    for number in range(ROUNDS):
        shared = context.broadcast((codes, weights))

        def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            codes, last = shared.value
            # Arrays that arrive pickled carry a type object of their own, with which ``np.add.at`` is ten times slower.
            own, known = np.zeros((2, len(last)), np.float32)
            own[:] = last
            for frame in frames:
                for _, *around in gaps(frame["text"]):
                    train_step(own, known, *inputs(codes, *around)[1:])
            for block in np.unique(np.flatnonzero(known) // BLOCK):
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                values = np.stack([own[part] * known[part], known[part]]).tobytes()
                yield pd.DataFrame({"block": [block], "values": [values]})

        rows = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text")
        copies = rows.coalesce(2 * context.defaultParallelism).mapInPandas(train, "block int, values binary")
        learned = merged(copies, len(weights))
        weights = np.where(learned != 0, learned, weights)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, words, log_likelihood, per_word`` for each row of ``docs(doc_id, text, ...)``, trained on all of them.

    A text without words, or a null one, has a likelihood of 0 and no ``per_word`` value.
    """
    codes = fit_codes(docs)
    shared = docs.sparkSession.sparkContext.broadcast((codes, fit_network(docs, codes)))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, weights = shared.value
        for frame in frames:
            sizes, totals = np.zeros(len(frame), np.int64), np.zeros(len(frame))
            for row, *around in gaps(frame["text"]):
                word, bit, at = inputs(codes, *around)
                sizes += np.bincount(row, minlength=len(frame))
                totals -= np.bincount(row[word], np.log1p(np.exp(-bit * weights[at].sum(0))), len(frame))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "words": sizes, "log_likelihood": totals})

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, words long, log_likelihood double"
    return (docs.select("doc_id", "text").mapInPandas(score, schema)
            .withColumn("per_word", F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words"))))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable the words of every document are, given the words around them."""
    return score_documents(read_table(spark, folder, "documents"))
