"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns with checks (value ranges, check digits, digit counts) give the
certain spans.  Broad patterns propose more, overlapping spans that pass the
same checks.  Boosted trees
learn from format and context which proposals look like certain ones.  They do
not see what only the strict patterns ask for, such as the plus sign of a phone
number, so the same number without it looks alike.  A threshold for each kind,
set on rows the trees have not seen, adds those that are almost surely personal
data.  Trees are applied as column expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import checkpointed
from fleetspark.tables import read_table

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    # begins at the start of a word or where the last match ended and never steps back, so any length is safe
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BROAD = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"[0-9]{1,3}(?:[.,:][0-9]{1,3}){3}",
    "card": r"[0-9](?:[\x20.-]?[0-9]){12,18}",
    "phone": r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,14}",
}
#: What a text must contain for either pattern of a kind to match at all.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9][.,:][0-9]", "card": r"[0-9](?:[\x20.-]?[0-9]){12}",
          "phone": r"[0-9](?:[\x20().-]{0,3}[0-9]){6}|\+[0-9]"}
CUES = r"(?i)(?:mail|tel|phone|call|fax|card|visa|pay|ip|host|server)[^A-Za-z0-9]{0,4}$"
#: Ways of writing that strict patterns ask for or refuse, and the common form in which formats are compared.
COMMON_FORM = {
    "email": ((r"\x20?(?:@|[(\[]at[)\]])\x20?", "@"), (r"\x20?(?:\.|[(\[]dot[)\]])\x20?", ".")),
    "phone": ((r"^\+(?:[0-9]{1,3}(?=[^0-9])[\x20.-]*)?", ""),),
}
CONTEXT = 16
SAMPLE_ROWS = 20_000
PRECISION = 0.98
LEAST_ROWS = 50
#: Where fewer of the proposals that look like certain ones are certain, their looks tell too little.
LEAST_PART = 0.25
FEATURES = ("kind", "length", "digits", "marks", "bracket", "letter_before", "digit_before", "word_after", "cue")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def passes(kind: str, match: Column) -> Column:
    """The check that a strict match of a kind has to pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.when(
            F.length(F.ltrim(part, F.lit("0"))) <= 3, F.right(part, F.lit(3)).cast("int") <= 255).otherwise(False))
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str, check) -> Column:
    """``start, end`` (characters, end excluded) of a pattern's matches that pass ``check``, leftmost first."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    between = F.split(text, pattern, -1)
    found = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("match")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        kept = F.when(x["match"].isNotNull() & check(x["match"]), F.concat(
            state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(NEEDED[kind])), spans).otherwise(none)


def features(text: Column, kind: str, span: Column) -> Column:
    """Format and context of one proposed span, all as numbers."""
    own = F.substring(text, span["start"] + 1, span["end"] - span["start"])
    for pattern, common in COMMON_FORM.get(kind, ()):
        own = F.regexp_replace(own, pattern, common)
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    count = lambda pattern: F.length(F.regexp_replace(own, pattern, ""))
    values = (F.lit(KINDS.index(kind)), F.length(own), count("[^0-9]"), count("[A-Za-z0-9]"), own.contains("("),
              before.rlike("[A-Za-z]$"), before.rlike("[0-9][^A-Za-z0-9]?$"), after.rlike("[A-Za-z0-9]"), before.rlike(CUES))
    return F.array(*[v.cast("double") for v in values])


def overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def proposals(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans of each kind, and ``proposed`` spans with features and whether they are certain."""
    text = F.coalesce("text", F.lit(""))
    certain = docs.select("doc_id", text.alias("text"), *[
        matches(text, k, STRICT[k], partial(passes, k)).alias(k) for k in KINDS])

    def proposed(kind: str) -> Column:
        broad = matches(F.col("text"), kind, BROAD[kind], lambda match: passes(
            kind, F.translate(match, ",:", "..") if kind == "ip" else match))
        return F.transform(broad, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            features(F.col("text"), kind, s).alias("features"), overlaps(F.col(kind), s).alias("certain")))

    return certain.select("doc_id", *KINDS, F.concat(*map(proposed, KINDS)).alias("proposed"))


def tree_value(node, values: Column) -> Column:
    """A regression tree as a column expression over an array of features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= float(split.threshold()), tree_value(node.leftChild(), values)).otherwise(
        tree_value(node.rightChild(), values))


def lowest_margin(steps: list[tuple[int, int, float]]) -> float | None:
    """The lowest margin from which on proposals are almost surely personal data; none if too few are certain.

    ``steps`` hold tenths of the margin, descending, with all and with certain
    proposals.  Only a part of all personal data is certain.  That part is
    estimated by the share of certain ones among proposals that look like them,
    and where their share comes near it, the others are personal data too.
    """
    certain = sum(right for _, _, right in steps)
    part = sum(right * right / n for _, n, right in steps) / certain if certain else 0
    limit, total, good = None, 0, 0
    if certain < LEAST_ROWS or part < LEAST_PART:
        return None
    for step, n, right in steps:
        total, good = total + n, good + right
        if good >= PRECISION * part * total:
            limit = step / 10
    return limit


def fit_trees(found: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """A function from features to the boosted margin, and the margin each kind must reach.

    Trained on at most ``sample_rows`` proposals, chosen by a hash, but for a
    quarter of them.  That quarter and all other proposals set the thresholds.
    A kind with fewer than ``LEAST_ROWS`` certain ones among these takes the
    threshold of all kinds together.  Without both certain and other proposals
    there is nothing to learn, and no kind gets a threshold.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    undecided = F.filter("proposed", lambda p: p["certain"] | ~overlaps(F.concat(*KINDS), p))
    rows = found.select(F.explode(undecided).alias("p"), F.xxhash64("doc_id", "p.start", "p.kind").alias("draw"))
    rows = rows.select("draw", "p.kind", "p.features", F.col("p.certain").cast("double").alias("label"))
    held = F.pmod(F.col("draw"), F.lit(4)) == 0
    sample = checkpointed(rows.orderBy("draw", "kind", "features").limit(sample_rows).coalesce(1))
    train = sample.where(~held).select("label", array_to_vector("features").alias("vector"))
    if train.select("label").distinct().count() < 2:
        return None, {}
    unseen = held | (F.col("draw") > sample.agg(F.max("draw")).first()[0])
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=3, seed=0).fit(train)
    roots = [(float(w), t._call_java("rootNode")) for w, t in zip(trees.treeWeights, trees.trees)]
    margin = lambda values: sum(tree_value(root, values) * weight for weight, root in roots)
    steps = rows.where(unseen).groupBy("kind", F.floor(margin(F.col("features")) * 10).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).orderBy("kind", F.desc("step")).collect()
    together = {}
    for r in steps:
        n, right = together.get(r.step, (0, 0))
        together[r.step] = n + r.n, right + r.right
    together = [(step, *together[step]) for step in sorted(together, reverse=True)]
    limits = {}
    for kind in KINDS:
        own = [(r.step, r.n, r.right) for r in steps if r.kind == kind]
        limit = lowest_margin(own if sum(right for _, _, right in own) >= LEAST_ROWS else together)
        if limit is not None:
            limits[kind] = limit
    return margin, limits


def personal_spans(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, certain spans by kind, and ``added`` spans for every row of ``docs(doc_id, text, ...)``.

    Added spans never touch a certain one.  Null and empty texts have no spans.
    """
    found = checkpointed(proposals(docs))
    margin, limits = fit_trees(found, sample_rows)
    added = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if limits:
        taken = F.concat(*KINDS)
        limit = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
        chosen = F.filter("proposed", lambda p: ~p["certain"] & ~overlaps(taken, p) & F.coalesce(
            margin(p["features"]) >= F.try_element_at(limit, p["kind"]), F.lit(False)))
        added = F.transform(chosen, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.select("doc_id", *KINDS, added.alias("added"))


def written(spans: Column, kind: str) -> Column:
    """Spans of one kind as ``kind:start:end`` strings in the order of their start."""
    return F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and digests of the spans of :func:`personal_spans`, one row per document row."""
    found = personal_spans(docs)
    own = lambda k: F.transform(F.filter("added", lambda a: a["kind"] == k), lambda a: F.struct(a["start"].alias("start"), a["end"].alias("end")))
    certain = F.array_join(F.concat(*[written(F.col(k), k) for k in KINDS]), ",")
    every = F.array_join(F.concat(*[written(F.array_union(F.col(k), own(k)), k) for k in KINDS]), ",")
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(certain.cast("binary"), 256).alias("base_sha256"), every.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of the spans (``kind, start, end``, ascending, apart from each other) replaced by ``[kind]``."""
    state = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda s, x: F.struct(
        x["end"].alias("at"), F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["),
                                       x["kind"], F.lit("]")).alias("out")))
    return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the certain spans, and all spans."""
    return personal_data_report(read_table(spark, folder, "documents"))
