"""Removal of passages that an earlier document holds too, found by sorting sampled suffixes.

Every string of ``LENGTH`` bytes chooses the position within it whose short
prefix has the lowest hash, so equal strings choose alike.  Neighbouring
strings mostly choose the same position and form a run.  As in induced suffix
sorting, only these sampled positions are sorted first: Spark's external sort
brings runs of the same prefix together, which settles all runs that are equal
as a whole and all prefixes that occur once.  Short codes of the bytes on
either side of the prefix then tell most chance meetings apart.  Of what is
left, mostly the edges of passages, the text itself is brought together in the
same way, taken apart into its single strings and sorted once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.storage import written
from fleetspark.tables import read_table

LENGTH = 50  # bytes that must repeat
PREFIX = 12  # bytes that choose a position
SIDE = (LENGTH - PREFIX + 1) // 2  # every string that holds the prefix also holds so many bytes before or after it
BLOCK = 1 << 20  # bytes of a text that are hashed at once
CROWD = 256  # different runs with one prefix in a batch of documents, beyond which they skip the first sort
FACTOR = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
BYTE_HASHES = np.random.default_rng(42).integers(0, 1 << 64, (2, 256), np.uint64)
SETTLED, OPEN, LOOSE, TOKEN = range(4)  # covered in the batch; to be sorted; for the second sort; sign of a crowd
ROWS = "part long, run long, doc_id long, place long"
BROADCAST_BELOW = 48 << 20  # bytes of the stored lists of places by document
#: What ``place`` holds, from the lowest bit: names and numbers of bits.
FIELDS = {"state": 2, "strings": 6, "vague": 1, "before": 12, "after": 12, "at": 31}


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * MIXER
    return value ^ (value >> np.uint64(29))


def packed(**fields: np.ndarray) -> np.ndarray:
    """The named ``FIELDS`` in one number per row; fields that are not given are 0."""
    shift, total = 0, np.uint64(0)
    for name, bits in FIELDS.items():
        if name in fields:
            total = total + (np.asarray(fields[name]).astype(np.uint64) << np.uint64(shift))
        shift += bits
    return total.view(np.int64)


def field(name: str) -> Column:
    """The field ``name`` of the column ``place``."""
    shift = sum(bits for other, bits in list(FIELDS.items())[:list(FIELDS).index(name)])
    return F.shiftrightunsigned("place", shift).bitwiseAND(F.lit((1 << FIELDS[name]) - 1))


def string_hashes(raw: np.ndarray, table: int, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hashes of all strings of so many bytes, built up from halves."""
    part, size, parts = BYTE_HASHES[table][raw], 1, {}
    while size <= max(lengths):
        parts[size] = part
        if 2 * size <= max(lengths):
            part = part[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[size:]
        size *= 2
    hashes = []
    for length in lengths:
        count, at = len(raw) - length + 1, 0
        whole = np.zeros(count, np.uint64)
        for size in sorted(parts, reverse=True):
            if at + size <= length:
                whole = whole * np.uint64(pow(FACTOR, size, 1 << 64)) + parts[size][at:at + count]
                at += size
        hashes.append(mixed(whole))
    return hashes


def runs_of(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """``prefix, run, at, place``: neighbouring strings that choose the same prefix, at most ``LENGTH`` in a run.

    ``run`` stands for the bytes from the start of the first string to the end
    of the last, which these two strings cover.  ``place`` holds the number of
    strings and codes of the bytes beside the prefix; it is ``vague`` if the
    prefix occurs more than once in a string.
    """
    prefixes, sides, whole = string_hashes(raw, 0, (PREFIX, PREFIX + SIDE, LENGTH))
    reach, size, lowest = LENGTH - PREFIX + 1, 1, prefixes
    while size < reach:
        step = min(size, reach - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    starts = np.append(0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1)
    lengths = np.diff(np.append(starts, len(lowest)))
    if lengths.max() > LENGTH:
        pieces = -(-lengths // LENGTH)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + (np.arange(len(first)) - first) * LENGTH
        lengths = np.diff(np.append(starts, len(lowest)))
    ends, prefix = starts + lengths - 1, lowest[starts]
    run = mixed(whole[starts] * np.uint64(3) + whole[ends] + lengths.astype(np.uint64))
    chosen = [np.lib.stride_tricks.sliding_window_view(prefixes, reach)[edge] == prefix[:, None] for edge in (starts, ends)]
    at = starts + chosen[0].argmax(1)
    vague = (chosen[0].sum(1) > 1) | (chosen[1].sum(1) > 1) | (ends + chosen[1].argmax(1) != at)
    codes = sides % np.uint64((1 << 12) - 1) + np.uint64(1)  # 0: the text ends before
    padded = np.concatenate([np.zeros(SIDE, np.uint64), codes, np.zeros(SIDE, np.uint64)])
    return prefix, run, starts, packed(strings=lengths, vague=vague, before=padded[at], after=padded[at + SIDE])


def pieces_of(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """A text's bytes in blocks that overlap, so that every string lies in exactly one; with their places."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(raw) - LENGTH + 1, BLOCK):
        yield at, raw[at:at + BLOCK + LENGTH - 1]


def presorted(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Rows for the shuffle from one batch's ``part, run, doc_id, place``.

    What a smaller ``doc_id`` of the batch covers is settled here, so a passage
    in very many documents is shuffled once per batch and not once per document.
    """
    names = [name.split()[0] for name in ROWS.split(", ")]
    if not parts:
        return pd.DataFrame({name: [] for name in names})
    part, run, doc, place = map(np.concatenate, zip(*parts))
    order = np.lexsort((doc, run, part))
    part, run, doc, place = (x[order] for x in (part, run, doc, place))
    new_run = np.append(True, (part[1:] != part[:-1]) | (run[1:] != run[:-1]))
    state = np.where(doc > doc[new_run][np.cumsum(new_run) - 1], SETTLED, OPEN)
    new_part = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    crowd = np.add.reduceat(new_run.astype(np.int64), new_part) > CROWD
    crowded = np.repeat(crowd, np.diff(np.append(new_part, len(part))))
    state[crowded & (state == OPEN)] = LOOSE
    spread = np.where(state == OPEN, part, mixed(run + doc.astype(np.uint64)))
    tokens = part[new_part[crowd]]
    none = np.zeros(len(tokens), np.int64)
    columns = ((spread.view(np.int64), tokens.view(np.int64)), (run.view(np.int64), none), (doc, none),
               (place + packed(state=state), packed(state=none + TOKEN)))
    return pd.DataFrame(dict(zip(names, map(np.concatenate, columns))))


def sampled_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            for start, raw in pieces_of(text):
                prefix, run, at, place = runs_of(raw)
                parts.append((prefix, run, np.full(len(at), doc_id), place + packed(at=at + start)))
        yield presorted(parts)


def unclear_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of the runs listed in ``places``, by prefix; runs of a crowd string by string, as two hashes."""
    for batch in batches:
        singles, runs = [], []
        for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
            places = np.sort(places)
            ats, counts, loose = places >> 7, places >> 1 & 63, places & 1 == 1
            for start, raw in pieces_of(text):
                here = (ats >= start) & (ats < start + BLOCK)
                if not here.any():
                    continue
                one, whole = string_hashes(raw, 0, (PREFIX, LENGTH))
                at, count = ats[here & ~loose], counts[here & ~loose]
                prefix = np.lib.stride_tricks.sliding_window_view(one, LENGTH - PREFIX + 1)[at - start].min(1)
                pieces = [raw[a:a + n + LENGTH - 1].tobytes() for a, n in zip((at - start).tolist(), count.tolist())]
                runs.append(pd.DataFrame({"part": prefix.view(np.int64), "run": 0, "doc_id": doc_id, "piece": pieces,
                                          "place": packed(state=np.full(len(at), OPEN), at=at)}))
                at, count = ats[here & loose], counts[here & loose]
                if len(at):
                    at = np.repeat(at, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    other, = string_hashes(raw, 1, (LENGTH,))
                    singles.append((whole[at - start], other[at - start], np.full(len(at), doc_id), packed(at=at)))
        yield pd.concat([presorted(singles).assign(piece=None), *runs])


def over(*names: str) -> Window:
    return Window.partitionBy("part", *names)


def place_of(at: Column, strings: Column, loose: Column) -> Column:
    """A run in one number: where it starts, its strings (6 bits) and whether it belongs to a crowd (1 bit)."""
    return (at * 128 + strings * 2 + loose.cast("int")).alias("place")


def sorted_runs(rows: DataFrame) -> DataFrame:
    """``doc_id, place, covered``: runs that a smaller ``doc_id`` has too, and runs that may share a part."""
    def differ(*names: str) -> Column:
        return F.min("run").over(over(*names)) != F.max("run").over(over(*names))

    # the widest groups first: one shuffle by ``part`` then serves all
    rows = rows.withColumn("state", field("state"))
    rows = rows.withColumns({"shared": differ(), "any_vague": F.max(field("vague")).over(over()) == 1,
                             "loose": F.max(F.col("state")).over(over()) >= LOOSE})
    rows = rows.withColumn("covered", (F.col("state") == SETTLED) | (
        (F.col("state") == OPEN) & (F.min("doc_id").over(over("run")) < F.col("doc_id"))))
    rows = rows.where("covered or shared or loose")
    for side in ("before", "after"):
        rows = rows.withColumn(side, field(side)).withColumn(f"same_{side}", (F.col(side) > 0) & differ(side))
    unclear = (F.col("state") != TOKEN) & F.expr("loose or any_vague or same_before or same_after")
    return rows.where(F.col("covered") | unclear).select(
        "doc_id", place_of(field("at"), field("strings"), F.col("loose")), "covered")


def sorted_strings(rows: DataFrame) -> DataFrame:
    """``doc_id, place`` of the single strings that a smaller ``doc_id`` has too."""
    pieces = F.transform(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH), lambda i: F.struct(
        F.xxhash64(F.substring("piece", i + 1, F.lit(LENGTH))).alias("run"), (field("at") + i).alias("at")))
    whole = F.array(F.struct("run", field("at").alias("at")))
    strings = rows.repartition("part").select("part", "doc_id", field("state").alias("state"), F.explode(
        F.when(F.col("piece").isNull(), whole).otherwise(pieces)).alias("s")).select("*", "s.*")
    earlier = F.min("doc_id").over(over("run")) < F.col("doc_id")
    return (strings.withColumn("covered", (F.col("state") == SETTLED) | ((F.col("state") == OPEN) & earlier))
            .where("covered").select("doc_id", place_of(F.col("at"), F.lit(1), F.lit(0))))


def joined_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge each document's covered strings into spans of bytes that neither overlap nor touch."""
    for batch in batches:
        spans = []
        for places in map(np.sort, batch["places"]):
            starts, ends = places >> 7, np.maximum.accumulate((places >> 7) + (places >> 1 & 63) + LENGTH - 1)
            new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
            spans.append((starts[new], ends[np.append(new[1:], len(ends)) - 1]))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "starts": [s for s, _ in spans], "ends": [e for _, e in spans]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, starts, ends`` of the byte spans that smaller ``doc_id`` values have too; no row without any."""
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    digest = F.coalesce(F.xxhash64("text"), F.lit(0))
    unsure = written(texts.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
                     .where("low != high").select("doc_id"))
    texts = texts.join(unsure, "doc_id", "left_anti")
    runs = written(sorted_runs(texts.mapInPandas(sampled_runs, ROWS)))

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    unclear = written(by_document(runs.where("not covered")), BROADCAST_BELOW)
    strings = sorted_strings(texts.join(unclear, "doc_id").mapInPandas(unclear_strings, f"{ROWS}, piece binary"))
    covered = runs.where("covered").select("doc_id", "place").unionByName(strings)
    return by_document(covered).mapInPandas(joined_spans, "doc_id long, starts array<long>, ends array<long>")


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in batch[["doc_id", "text", "starts", "ends"]].itertuples(index=False):
            raw = (text or "").encode()
            spans = [] if starts is None else list(zip(starts.tolist(), ends.tolist()))
            edges = [0, *(place for span in spans for place in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc_id, len(raw), len(spans), kept))
        frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_spans", "kept"])
        yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept`` for every row of ``docs(doc_id, text)``.

    ``kept`` is the UTF-8 text (binary, as a cut may fall within a character)
    without its repeated passages, ``n_spans`` their number and ``n_bytes`` the
    size of the whole text.  A byte goes if it lies in a string of ``LENGTH``
    bytes that also occurs in a document with a smaller ``doc_id``.  Null texts
    count as empty.  Rows without ``doc_id``, and rows that share one but
    differ in their texts, stay as they are and cover nothing; equal rows are
    treated alike.
    """
    spans = written(repeated_spans(docs), BROADCAST_BELOW)
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier documents hold."""
    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
