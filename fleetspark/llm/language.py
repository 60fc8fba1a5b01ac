"""Which languages a text is written in, and in what shares.

Each language is a distribution over hashed three-byte runs, counted over all
labelled texts.  A text is a mixture of languages: expectation-maximisation
estimates the shares, and a language stays in the set only if it raises the
likelihood by more than a penalty for one more share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.tables import read_table

SLOTS = 1 << 14
BLOCK = 1 << 20
UNKNOWN = "und"
ROUNDS = 20
#: Likelihood that one more language must gain, per doubling of the text's length.  Neighbouring runs
#: share two of three bytes, so the usual half a unit counts three times.
PENALTY = 1.5


@dataclass(frozen=True)
class LanguageModel:
    """``names`` of languages and ``logs[slot, language]``, the log-probability of each slot."""

    names: list[str]
    logs: np.ndarray


def slot_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's three-byte runs and how often each occurs; other than letters count as blanks."""
    total = np.zeros(SLOTS, np.int64)
    letters = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)]
                       + list(range(128, 256)), np.uint32)
    raw = letters[np.frombuffer(text.lower().encode(), np.uint8)]
    for at in range(0, len(raw), BLOCK):
        part = np.concatenate([[32] * (at == 0), raw[max(0, at - 2):at + BLOCK], [32] * (at + BLOCK >= len(raw))])
        part = part.astype(np.uint32)
        runs = (part[:-2] << 16 | part[1:-1] << 8 | part[2:])[(part[1:-1] != 32)]
        total += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(18), minlength=SLOTS)
    slots = np.flatnonzero(total)
    return slots, total[slots]


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count the runs of every labelled text (``text, lang``, nulls ignored) into one distribution per language.

    Counts are summed per task before the shuffle; what reaches the driver is
    at most ``SLOTS`` numbers for each language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                slots, counts = slot_counts(text)
                total.setdefault(lang, np.zeros(SLOTS, np.int64))[slots] += counts
        for lang, counts in total.items():
            slots = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": counts[slots]})

    texts = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = (texts.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("counts")).orderBy("lang").collect())
    table = np.full((SLOTS, len(counts)), 0.5)
    for column, row in enumerate(counts):
        slots, numbers = np.array(row.counts, np.int64).T
        table[slots, column] += numbers
    return LanguageModel([r.lang for r in counts], np.log(table / table.sum(0)) if counts else table)


def mixture(logs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Language shares of one text and its log-likelihood, by expectation-maximisation."""
    top = logs.max(1)
    likely, share = np.exp(logs - top[:, None]), np.full(logs.shape[1], 1 / logs.shape[1])
    for _ in range(ROUNDS):
        share = share * (likely.T @ (counts / (likely @ share))) / counts.sum()
    return share, float(counts @ (np.log(likely @ share) + top))


def languages_of(text: str | None, model: LanguageModel) -> tuple[str, float, dict[str, float]]:
    """The main language, its score and all shares of one text.

    The main language has the largest share; the score is that share, lowered
    when another language explains the text nearly as well.  A null text, or
    one without any letter, is ``und`` with score 0 and no shares.
    """
    if text is None or not model.names or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, {}
    slots, counts = slot_counts(text)
    logs = model.logs[slots]
    single = counts @ logs
    best, penalty = [int(single.argmax())], PENALTY * np.log2(counts.sum() + 1)
    share, value = np.ones(1), float(single.max())
    if len(model.names) > 1:
        full, reach = mixture(logs, counts)
        order = np.argsort(-full)
        for size in range(2, len(order) + 1):
            if reach - value <= penalty or full[order[size - 1]] < 0.01:
                break
            now, gained = mixture(logs[:, order[:size]], counts)
            if gained - value <= penalty:
                break
            best, share, value = list(order[:size]), now, gained
    main = int(share.argmax())
    doubt = np.exp(np.clip((single - single[best[main]]) / 3, -50, 0))
    doubt[best] = 0
    return (model.names[best[main]], float(share[main] / (1 + doubt.sum())),
            {model.names[i]: float(s) for i, s in zip(best, share)})


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score, shares`` of a text column; see :func:`languages_of`."""
    names, logs = model.names, model.logs

    @F.pandas_udf("lang_pred string, score double, shares map<string,double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = LanguageModel(names, logs)
        return pd.DataFrame([languages_of(t, own) for t in texts], columns=["lang_pred", "score", "shares"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, shares`` for every row of ``docs(doc_id, text, ...)``."""
    return docs.select("doc_id", language(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def held_out() -> Column:
    """Whether a document is kept from training: a fifth, chosen by a checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")
