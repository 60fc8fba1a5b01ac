"""Operators on text corpora against brute-force versions on small invented texts, odd rows included."""

import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm import (decontamination, fingerprints, language, line_dedup, near_duplicates, packing,
                            personal_data, scoring, sharding, url_lists)

SCHEMA = "doc_id long, text string, lang string, component_id string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, rng.randrange(5, 80)) for _ in range(25)]
    return base + base[:4] + [base[5] + " end", "", " \t", "One", "9\n\n9", words(rng, 6000), None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Invented texts with copies, blanks, a null, a long one, and a column named like a result."""
    return spark.createDataFrame([(i, t, "xx", "extra") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_fingerprints_are_linked_like_by_comparing_all_pairs(spark, bits):
    rng = random.Random(bits)
    prints = [rng.getrandbits(64) for _ in range(12)]
    for p in list(prints):
        for _ in range(6):
            for _ in range(rng.randrange(1, 4)):
                p ^= 1 << rng.randrange(64)
            prints.append(p)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = near_duplicates.fingerprint_links(df, bits).collect()

    def groups(links):
        of = {p: p for p in signed}
        for _ in signed:
            for a, b in links:
                of[a] = of[b] = min(of[a], of[b])
        return of

    mask = (1 << 64) - 1
    assert groups(found) == groups([(a, b) for a in signed for b in signed if ((a ^ b) & mask).bit_count() <= bits])


def test_near_duplicate_groups(spark, docs, no_docs, texts):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert len(got) == len(texts) and [got[i].component_id for i in range(25, 29)] == [0, 1, 2, 3]
    assert {got[i].fingerprint for i, t in enumerate(texts) if not (t or "").split()} == {"0" * 16}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert near_duplicates.without_near_duplicates(docs).where("doc_id between 25 and 28").count() == 0


def test_packing_is_an_exact_round_trip(spark, docs, no_docs, texts):
    packed = packing.pack_documents(docs, with_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [t for r in own for t in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert all(r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in own)
    full = {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()}
    for number, size in full.items():
        parts = sorted((r.offset, r.length) for r in rows if r.sequence_id == number)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and size <= 2048
    assert sorted(full) == list(range(len(full))) and packing.pack_documents(no_docs).count() == 0


def test_cutting_stock_meets_the_demand_exactly():
    rng = np.random.default_rng(0)
    sizes, demand = np.unique(np.minimum(128, rng.lognormal(3, 1, 5000).astype(int) + 1), return_counts=True)
    plan = packing.cutting_stock(sizes, demand, 128)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 128 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (sizes @ demand) / 128 + 1


def test_edited_text_and_fingerprints(docs, no_docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprints.fingerprint_of(text)
        assert got[i].edited_fingerprint == fingerprints.fingerprint_of(edited)
    assert got[0].fingerprint == got[25].fingerprint != got[1].fingerprint
    assert fingerprints.edited_paragraphs("a b\nc d\ne f", "a b\nc x\ne f") == [1]
    assert fingerprints.compare_edits(no_docs).count() == 0


def test_language_of_unseen_and_mixed_texts(spark, no_docs):
    rng = random.Random(1)
    alphabets = {"aa": "abcde", "bb": "fghij"}
    labelled = spark.createDataFrame([(words(rng, 40, a), lang) for lang, a in alphabets.items() for _ in range(30)],
                                     "text string, lang string")
    model = language.fit_languages(labelled)
    for lang, letters in alphabets.items():
        assert all(language.languages_of(words(rng, 5, letters), model)[0] == lang for _ in range(40))
    main, _, shares = language.languages_of(words(rng, 200, "abcde") + " " + words(rng, 100, "fghij"), model)
    assert main == "aa" and shares["bb"] == pytest.approx(1 / 3, abs=0.05)
    assert [language.languages_of(t, model)[0] for t in (None, "", "12 !?")] == ["und"] * 3
    assert language.languages_of("abc", language.fit_languages(no_docs))[0] == "und"


def test_predictable_texts_score_higher(spark, no_docs):
    rng = random.Random(2)
    ring = [words(rng, 1) + str(i) for i in range(12)]
    texts = [" ".join(ring[(s + i) % 12] for i in range(300)) for s in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), 300)) for t in texts[:5]]
    rows = [(i, t, None, None) for i, t in enumerate(texts + shuffled + ["", None])]
    got = {r.doc_id: r for r in scoring.score_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert min(got[i].per_word for i in range(60)) > max(got[i].per_word for i in range(60, 65))
    assert [got[i].per_word for i in (65, 66)] == [None, None] and scoring.score_documents(no_docs).count() == 0


def test_a_word_is_predicted_itself_and_not_only_its_frequency(spark):
    # Invented words, all equally frequent; each has its fixed neighbours except in the last texts.
    rng = random.Random(3)
    ring = [f"{words(rng, 1)}{i}" for i in range(600)]
    texts = [" ".join(ring[(s * 10 + i) % 600] for i in range(200)) for s in range(60)]
    texts += [" ".join(rng.sample(ring, 200)) for _ in range(3)]
    got = {r.doc_id: r.per_word for r in scoring.score_documents(spark.createDataFrame(
        [*enumerate(texts), (0, texts[0])], "doc_id long, text string")).collect()}
    assert min(got[i] for i in range(60)) > max(got[i] for i in range(60, 63)) + 2


def test_growing_by_a_shard_moves_rows_only_into_it(spark, no_docs):
    rows = spark.range(5000).select("id", F.lit("x").alias("slot"), sharding.shard_for(
        F.col("id"), sharding.THREE_REGIONS).alias("grown"))
    got = sharding.assign_shards(rows, "id", sharding.TWO_REGIONS).collect()
    assert all(r.grown in (r.shard, 8) for r in got) and any(r.grown == 8 for r in got)
    for shard in range(8):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own))) and 500 < len(own) < 750
    assert sharding.assign_shards(no_docs, "doc_id", sharding.TWO_REGIONS).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_are_linked_like_by_comparing_all_pairs(spark, edits):
    rng = random.Random(edits)
    lines = {words(rng, rng.randrange(3, 14), "abcé") for _ in range(30)}
    for line in list(lines):
        for _ in range(6):
            for _ in range(rng.randrange(1, 4)):
                at, drop = rng.randrange(len(line)), rng.randrange(2)
                line = line[:at] + rng.choice(["", "x", "é"]) + line[at + drop:]
            lines.add(line)
    df = spark.createDataFrame([(x,) for x in sorted(lines) * 2], "line string")
    text = {tuple(r.id): r.line for r in df.select("line", line_dedup.line_id(F.col("line")).alias("id")).collect()}
    got = {frozenset((text[tuple(r.a)], text[tuple(r.b)])) for r in line_dedup.edit_links(df, edits).collect()}
    assert got == {frozenset((a, b)) for a in lines for b in lines
                   if a < b and min(len(a), len(b)) >= line_dedup.MIN_CHARS and distance(a, b) <= edits}


def test_repeated_lines_go_and_the_first_stays(spark, no_docs):
    line = "this line is long enough to be compared"
    rows = [(0, f"{line}\n\nown words"), (1, f"{line}!\nother words"), (2, f"{line}\nown words"), (3, None), (4, "")]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [rows[0], (1, "other words"), rows[3], rows[4]]
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def test_pages_are_judged_by_the_lists_of_their_time(spark):
    entries = spark.createDataFrame(
        [("Bad.org", "spam", "2024-02-10", True), ("bad.org", "spam", "2024-04-01", False),
         ("bad.org", "spam", "2024-04-01", False), (None, "spam", "2024-01-01", True)],
        "domain string, category string, dated string, listed boolean").withColumn("dated", F.to_timestamp("dated"))
    pages = [(1, "http://www.bad.org/x", "2024-02-09"), (2, "http://www.bad.org/x", "2024-02-10"),
             (3, "http://bad.org", "2024-03-31"), (4, "http://bad.org", "2024-04-01"), (5, "http://notbad.org", "2024-03-01"),
             (6, None, "2024-03-01"), (7, "no url", "2024-03-01"), (8, "http://bad.org", None)]
    captures = spark.createDataFrame(pages, "page_id long, url string, at string").withColumn("fetched_at", F.to_timestamp("at"))
    got = {r.page_id for r in url_lists.judge_captures(captures, entries).collect() if r.blocked}
    assert got == {2, 3} and url_lists.judge_captures(captures, entries).count() == len(pages)
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0


def test_copied_and_edited_benchmark_items_are_found(spark, docs, no_docs):
    rng = random.Random(9)
    items = [(i, words(rng, 40)) for i in range(5)] + [(5, "too short"), (6, None)]
    edited = items[1][1].split()
    for at in (4, 15, 26, 33):
        edited[at] = "changed"
    rows = [(100, f"before {items[0][1].upper()} after"), (101, words(rng, 300) + " " + " ".join(edited)),
            (102, items[2][1][:60]), (103, None)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items * 2, "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_matches(more, benchmark).collect()}
    assert set(got) == {(100, 0), (101, 1)} and got[100, 0] == 1 and got[101, 1] == pytest.approx(32 / 40)
    assert decontamination.benchmark_matches(no_docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(more, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("step", [3, 4, 6])
def test_a_copy_with_edits_all_over_is_found(spark, step):
    # Invented item; one word in ``step`` is changed or added, and common words surround the copies.
    rng = random.Random(step)
    item = words(rng, 40).split()
    changed = ["changed" if i % 6 == 2 else w for i, w in enumerate(item)]
    added = [w for i, v in enumerate(item) for w in ([v, "added"] if i % step == 1 else [v])]
    others = [(i, " ".join(rng.sample(item, 40))) for i in range(10, 30)]
    rows = [(0, f"{words(rng, 90)} {' '.join(changed)}"), (1, f"{' '.join(added)} {words(rng, 40000)}"), *others]
    got = {r.doc_id: r.score for r in decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")).collect()}
    assert got == {0: pytest.approx(26 / 40), 1: pytest.approx((40 - len(range(1, 40, step))) / 40)}


def test_items_without_spaces_and_short_items_are_found(spark):
    # Invented sentences and answers.
    items = [(0, "今天天气很好，我们去公园散步。"), (1, "วันนี้อากาศดีมาก"), (2, "Zebra"), (3, "blue whale"), (4, "“Élan” vital – déjà vu"), (5, "?!")]
    rows = [(0, "他说：今天天气很好！我们去公园散步吧"), (1, "ก วันนี้อากาศดีมาก ข"), (2, "a zebra, a blue-whale"), (3, "élan vital déjà vu"),
            (4, "blue zebras, grey whale?!"), (5, "明天")]
    got = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in got} == {(0, 0, 1), (1, 1, 1), (2, 2, 1), (2, 3, 1), (3, 4, 1)}


def test_personal_data_spans(spark, no_docs):
    # Invented addresses and numbers, made up for this test.
    rows = [(0, "é a.b@mail.example.org, 10.0.0.255 10.0.0.256, 4111 1111 1111 1111"), (1, "+1 (555) 010-9999, 4111111111111112"),
            (2, None), (3, ""), (4, "1 " * 5000)]
    got = {r.doc_id: r for r in personal_data.personal_data_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].spans == "email:2:22,ip:24:34,card:47:66" and got[1].spans == "phone:0:17"
    assert [got[0][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 1, 0]
    assert got[1].base_sha256 == hashlib.sha256(b"phone:0:17").hexdigest()
    assert got[2].spans == got[3].spans == "" and got[4].n_card == 0
    spans = F.array(F.struct(F.lit("email").alias("kind"), F.lit(2).alias("start"), F.lit(5).alias("end")))
    assert spark.range(1).select(personal_data.redacted(F.lit("é a@b c"), spans)).first()[0] == "é [email] c"
    assert personal_data.personal_data_report(no_docs).count() == 0


def test_phone_numbers_without_a_plus_are_added_after_a_cue(spark):
    # Invented numbers, made up for this test.
    rng = random.Random(4)
    local = lambda: f"({rng.randrange(200, 999)}) 010-{rng.randrange(1000, 9999)}"
    forms = [lambda: f"please call +1 {local()} today", lambda: f"please call {local()} today",
             lambda: f"item no {rng.randrange(10**11, 10**12)} in stock"]
    rows = [(i, forms[i % 3]()) for i in range(1500)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i] for i in range(0, 1500, 3)} == {"phone:12:29"}
    assert {got[i] for i in range(1, 1500, 3)} == {"phone:12:26"}
    assert {got[i] for i in range(2, 1500, 3)} == {""}


def test_rare_kinds_get_a_threshold_from_all_rows(spark):
    # Invented addresses and numbers, made up for this test.
    forms = ["call +1 (555) 010-{} now", "call (555) 010-{} now", "mail a{}@mail.example.org now", "mail a{} (at) mail (dot) example.org now"]
    rows = [(i, forms[i % 2 + 2 * (i % 20 < 2)].format(1000 + i)) for i in range(2000)]
    found = personal_data.proposals(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(personal_data.fit_trees(found, 400)[1]) == set(personal_data.KINDS)
    assert set(personal_data.fit_trees(found.where("doc_id < 1000"))[1]) == set(personal_data.KINDS)


def test_addresses_of_any_length_and_at_any_place(spark):
    # Invented addresses, made up for this test.
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab1.-_@@ %") for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["x@" + "a." * 20_000 + "b", "y" * 200_000 + "@", "z" * 200_000 + "@a.b"]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    expected = [[m.span() for m in plain.finditer(text)] for text in texts[:3000]] + [[(0, 40_003)], [], [(0, 200_004)]]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    spans = personal_data.matches(F.col("text"), "email", personal_data.STRICT["email"], lambda match: F.lit(True))
    assert [[tuple(s) for s in r.spans] for r in df.select("i", spans.alias("spans")).orderBy("i").collect()] == expected
