"""The log server: archive catalog, fleet lists and zip extraction.

Archives are rows ``(path, file_name, modified_at, content)``; the name
carries the bus and date (``VLogDevice`` + bus + ``yyMMdd`` ...).  Extraction
runs ``zipfile`` on the executors over Arrow batches; one archive (one
bus-day) is the unit of work, so no archive ever passes through the driver.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.operators.parse import bus_regex, name_date

CATALOG_COLUMNS = ("path", "file_name", "bus_id", "log_date", "modified_at", "size_kib")


def archive_catalog(archives: DataFrame) -> DataFrame:
    """One row per file: bus and date from the name's first digit run, time and size in KiB (rounded up).

    A name whose digit run is under 7 digits or whose date is invalid gets a
    null bus and date.
    """
    day = name_date(F.col("file_name"))
    return archives.select(
        "path", "file_name",
        F.when(day.isNotNull(), bus_regex(F.col("file_name"))).alias("bus_id"),
        day.alias("log_date"), "modified_at",
        F.ceil(F.octet_length("content") / F.lit(1024)).cast("bigint").alias("size_kib"))


def catalog_date_range(catalog: DataFrame, start: str = config.WINDOW_START,
                       end: str = config.WINDOW_END) -> DataFrame:
    """Catalog rows whose name date lies in ``[start, end]``."""
    return catalog.where(F.col("log_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def split_extra_days(catalog: DataFrame, day: str) -> DataFrame:
    """``path, file_name, log_date, is_day``: whether the parsed name date is ``day``."""
    return catalog.select("path", "file_name", "log_date",
                          F.coalesce(F.col("log_date") == F.to_date(F.lit(day)), F.lit(False)).alias("is_day"))


def fleet_number(text: F.Column) -> F.Column:
    """A fleet list's bus number as an integer, spaces around it removed; null when it is none."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))


def fleet_scan(fleet_lists: DataFrame, lists: list[str] | None = None) -> DataFrame:
    """Distinct integer bus numbers of the chosen lists, with the number of lists naming each."""
    chosen = fleet_lists if lists is None else fleet_lists.where(F.col("list_file").isin(lists))
    return (chosen.select(fleet_number(F.col("bus_number")).alias("bus_id"), "list_file").where("bus_id IS NOT NULL")
            .groupBy("bus_id").agg(F.countDistinct("list_file").alias("depot_count")))


def fleet_semi_join(catalog: DataFrame, buses: DataFrame) -> DataFrame:
    """Catalog rows whose bus is in ``buses`` (integer equality; null never matches)."""
    return catalog.join(buses.select("bus_id"), "bus_id", "left_semi").select(*CATALOG_COLUMNS)


def select_archives(archives: DataFrame, fleet_lists: DataFrame, lists: list[str] | None = None,
                    start: str = config.WINDOW_START, end: str = config.WINDOW_END) -> DataFrame:
    """Catalog rows of buses on the chosen fleet lists with a name date in ``[start, end]``."""
    return catalog_date_range(fleet_semi_join(archive_catalog(archives), fleet_scan(fleet_lists, lists)), start, end)


MEMBER_SCHEMA = ("archive_path string, member_name string, content binary, member_count int, "
                 "error string")


#: What reading a damaged archive can raise, depending on which of its bytes are hit.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError,
              ValueError, NotImplementedError, RuntimeError)


def _archive_rows(path, content):
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as zf:
            members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
    except UNREADABLE as exc:
        return [(path, None, None, None, f"cannot open as zip: {type(exc).__name__}: {exc}")]
    if not members:
        return [(path, None, None, 0, "archive has no members")]
    return [(path, name, data, len(members), None) for name, data in members]


def _unzip(batches):
    """One output batch per archive, so a task holds the members of a single archive at a time."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield pd.DataFrame(_archive_rows(path, content),
                               columns=["archive_path", "member_name", "content", "member_count", "error"]
                               ).astype({"member_count": "Int32"})


def open_archives(archives: DataFrame) -> DataFrame:
    """Open every ``*.zip`` row: one row per member, or one error row per unreadable or empty archive."""
    return (archives.where(F.col("file_name").endswith(".zip")).select("path", "content")
            .mapInPandas(_unzip, MEMBER_SCHEMA))


def zip_members(opened: DataFrame) -> DataFrame:
    """``archive_path, member_name, content, member_count`` of readable archives."""
    return opened.where("error IS NULL").drop("error")


def archive_rejects(opened: DataFrame) -> DataFrame:
    """Unreadable or empty archives as ledger rows."""
    return opened.where("error IS NOT NULL").select(
        F.col("archive_path").alias("source"), F.lit("archive").alias("stage"),
        F.lit(None).cast("bigint").alias("line_no"), F.col("error").alias("reason"))


def first_line_bytes(content) -> F.Column:
    """The bytes of ``content`` up to, not including, the first CR LF pair (all bytes if none)."""
    return F.substring_index(content.cast("string"), "\r\n", 1).cast("binary")


def with_first_line(members: DataFrame) -> DataFrame:
    """Add ``first_line``, the SHA-256 of each member's first line."""
    return members.withColumn("first_line", F.sha2(first_line_bytes(F.col("content")), 256))


def output_names(members: DataFrame) -> DataFrame:
    """The members to keep: ``archive_path, member_name, first_line, output_name``.

    Within a (name, first line) group the member of the smallest archive path
    is kept.  Among kept members sharing a name, the one of the smallest
    archive path keeps the name; every other gets ``<stem>_<12 hex of its
    first line's SHA-256><extension>``.  Only these narrow columns are
    shuffled, and a large group of copies is combined before it moves.
    """
    kept = members.groupBy("member_name", "first_line").agg(F.min("archive_path").alias("archive_path"))
    owners = kept.groupBy("member_name").agg(F.min(F.struct("archive_path", "first_line")).alias("__owner"))
    stem, extension = (F.regexp_extract("member_name", r"^(.*?)(\.[^./]*)?$", part) for part in (1, 2))
    renamed = F.concat(stem, F.lit("_"), F.substring("first_line", 1, 12), extension)
    return kept.join(owners, "member_name").select(
        "archive_path", "member_name", "first_line",
        F.when(F.struct("archive_path", "first_line") == F.col("__owner"), F.col("member_name"))
        .otherwise(renamed).alias("output_name"))


def member_dedup(members: DataFrame) -> DataFrame:
    """Drop members repeating an earlier member's name and first line; rename same-named different members.

    ``output_names`` says which members stay and under which name.  Contents
    meet it on the archive path, so a name that every archive uses stays spread.
    """
    keyed = members if "first_line" in members.columns else with_first_line(members)
    return keyed.join(output_names(keyed), ["archive_path", "member_name", "first_line"]).select(
        "archive_path", "member_name", "output_name", "content")
