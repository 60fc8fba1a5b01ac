"""Judging crawled pages by the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals ``domain, category, since, until`` (end excluded, null: still listed).

    ``entries(domain, category, dated, listed)`` say that a domain was put on a
    list or taken off it.  Of several entries of one moment, a listing wins.
    Entries without domain, category or date are ignored.
    """
    known = entries.dropna(subset=["domain", "category", "dated"]).groupBy(
        F.lower("domain").alias("domain"), "category", "dated").agg(F.max("listed").alias("listed"))
    later = F.lead("dated").over(Window.partitionBy("domain", "category").orderBy("dated"))
    return (known.withColumn("until", later).where("listed")
            .select("domain", "category", F.col("dated").alias("since"), "until"))


def domains_of(url: Column) -> Column:
    """The host of a URL and all domains above it; empty for a null or malformed URL."""
    labels = F.split(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"\.")
    return F.coalesce(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), ".")), F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, fetched_at, blocked, categories`` for every row of ``captures(page_id, url, fetched_at, ...)``.

    A page is blocked if its host, or a domain above it, was listed at the
    time of the fetch.  Each fetch is judged by itself, however often a page
    was fetched; repeated rows stay.  Captures and intervals meet on domain and
    month, so a domain with a long history is compared month by month, and a
    very common host is split like any skewed join key.  A capture without a
    usable URL or time is not blocked.
    """
    month = lambda moment: F.year(moment) * 12 + F.month(moment)
    span = captures.agg(F.min(month("fetched_at")), F.max(month("fetched_at"))).first()
    fetch = ["url", "fetched_at"]
    found = captures.select("page_id", *fetch)
    none = F.array().cast("array<string>")
    if span[0] is None:
        return found.select("page_id", "fetched_at", F.lit(False).alias("blocked"), none.alias("categories"))
    keys = captures.select(*fetch, F.explode(domains_of(F.col("url"))).alias("domain"))
    first = F.greatest(month("since"), F.lit(span[0]))
    last = F.least(F.coalesce(month("until"), F.lit(span[1])), F.lit(span[1]))
    active = validity(entries).where(first <= last).withColumn("month", F.explode(F.sequence(first, last)))
    hits = (keys.withColumn("month", month("fetched_at")).join(active, ["domain", "month"])
            .where("fetched_at >= since and (until is null or fetched_at < until)")
            .groupBy(*fetch).agg(F.array_sort(F.collect_set("category")).alias("categories")))
    return found.join(hits, fetch, "left").select(
        "page_id", "fetched_at", F.col("categories").isNotNull().alias("blocked"), F.coalesce("categories", none).alias("categories"))
