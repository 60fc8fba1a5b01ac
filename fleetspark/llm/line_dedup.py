"""Lines that occur again, exactly or with up to two edits, across all documents.

Two lines within ``max_edits`` edits must agree in one of ``max_edits + 1``
segments.  Every line is indexed under its own segments and probes the few
places where an intact segment of another line of like length can have moved
to.  Lines that meet are compared by length, letter counts and banded edit
distance.  Only hashes are shuffled to find the meetings; the text of a line
is sent only if it has a likely partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.storage import checkpointed
from fleetspark.tables import read_table

MAX_EDITS = 2
MIN_CHARS = 20
COUNTED = "etnaoris"
#: Lines whose lengths agree but for less than this are laid out in the same segments.
STEP = 16
BROADCAST_ROWS = 2_000_000


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` for every line of ``docs(doc_id, text, ...)`` that is not blank, from 0."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.trim("line", F.lit(" \t\r")) != ""))


def line_id(line: Column) -> Column:
    """A 96-bit checksum that stands for the line's text."""
    return F.struct(F.xxhash64(line).alias("x"), F.hash(line).alias("y"))


def segment_keys(line: Column, max_edits: int) -> Column:
    """``key, own`` pairs: hashes of a line's segments, and (``own`` 0) of the places they may have moved to.

    Segments are laid out for the line's length rounded down to ``STEP``, the
    first half from the start and the others from the end of the line.  If
    segment ``i`` is the first one that is intact with no more than ``i`` edits
    before it, it has moved by at most ``i`` from the start and by at most
    ``max_edits - i`` from the end.  A line just above a multiple of ``STEP``
    is also laid out for the length below, where slightly shorter lines are.
    """
    def laid_out(size: Column) -> Column:
        keys, parts = [], max_edits + 1
        for i in range(parts):
            start, end = F.floor(size * i / parts), F.floor(size * (i + 1) / parts)
            if i > max_edits - i:
                start, end = start + F.length(line) - size, end + F.length(line) - size
            reach = min(i, max_edits - i)
            for shift in range(-reach, reach + 1):
                part = F.substring(line, (start + shift + 1).cast("int"), (end - start).cast("int"))
                keys.append(F.struct(F.xxhash64(F.lit(i), size, part).alias("key"), F.lit(int(shift == 0)).alias("own")))
        return F.array(*keys)

    size = (F.length(line) - F.length(line) % STEP).cast("int")
    return F.when((F.length(line) % STEP < max_edits) & (size > STEP), F.concat(laid_out(size), laid_out(size - STEP))
                  ).otherwise(laid_out(size))


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few enough, else as it is for a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def edit_links(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links ``a, b`` (line checksums) between all different lines of ``lines(line)`` within ``max_edits`` edits.

    Lines shorter than ``min_chars`` are left out: two edits would turn most
    of them into one another.
    """
    if min_chars < STEP:
        raise ValueError(f"min_chars must be at least {STEP}")
    lines = lines.select("line").where(F.length("line") >= min_chars)
    sent = lines.select(F.xxhash64("line").alias("x"), F.explode(segment_keys(F.col("line"), max_edits)).alias("k"))
    sent = sent.select("x", "k.key", "k.own")
    shared = checkpointed(sent.groupBy("key").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.max("own").alias("own"))
                          .where("low != high and own = 1").select("key"))
    likely = checkpointed(sent.join(small_or_shuffled(shared), "key", "left_semi").distinct())
    counts = {f"n_{c}": F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in COUNTED}
    texts = (lines.withColumn("x", F.xxhash64("line"))
             .join(small_or_shuffled(checkpointed(likely.select("x").distinct())), "x", "left_semi").distinct()
             .withColumns(counts | {"id": line_id(F.col("line"))}))
    met = checkpointed(likely.join(texts, "x"))
    a, b = met.where("own = 1").alias("a"), met.alias("b")
    apart = sum((F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) for name in counts), F.lit(0))
    once = (F.col("b.own") == 0) | (F.col("a.id") < F.col("b.id"))
    close = (once & (F.col("a.id") != F.col("b.id")) & (F.abs(F.length("a.line") - F.length("b.line")) <= max_edits)
             & (apart <= 2 * max_edits) & F.levenshtein("a.line", "b.line", max_edits).between(0, max_edits))
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & close)
            .select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct())


def line_classes(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, line_no, first_doc_id, first_line_no, links`` for every line that is not blank.

    Equal lines, and lines connected by links of at most ``max_edits`` edits,
    form a class, named by its first place (lowest document, then line).
    ``links`` counts the different lines within ``max_edits`` of this one.
    Null and empty texts have no lines.
    """
    lines = document_lines(docs)
    links = checkpointed(edit_links(lines, max_edits, min_chars))
    classes = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    places = lines.select("doc_id", "line_no", line_id(F.col("line")).alias("id")).join(classes.join(degree, "id"), "id", "left")
    places = places.select("doc_id", "line_no", F.coalesce("component", "id").alias("class"),
                           F.coalesce("links", F.lit(0)).alias("links"))
    first = places.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return places.join(first, "class").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"), "links")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that occur earlier in the table, exactly or within two edits.

    The first place of each class of lines stays, in the lowest ``doc_id``.
    Blank lines stay.  A document that loses all its lines is a copy and goes;
    one that had none, as its text is null or blank, stays as it is.
    """
    again = line_classes(docs).where(~(F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
                                       & (F.col("line_no") == F.col("first_line_no"))))
    again = again.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("line_no").alias("__again"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__again", i)), "\n")
    return (docs.join(again, F.col("doc_id") == F.col("__doc"), "left")
            .withColumn("text", F.when(F.col("__again").isNull(), F.col("text")).otherwise(left))
            .where(F.col("__again").isNull() | (F.trim("text", F.lit(" \t\r\n")) != ""))
            .select(*docs.columns))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every line of all documents: equal lines and lines within two edits."""
    return line_classes(read_table(spark, folder, "documents"))
