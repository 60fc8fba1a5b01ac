"""Landed log files: decoding and line numbering.

A landed log file is one row ``(path, file_name, modified_at, content)`` with
the whole file as bytes (one bus-day).  ``log_lines`` turns it into one row
per line, numbered from 1, with the line terminator kept so that audits can
see it.  Only LF ends a line; a lone CR stays inside the line.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.text import decode_log_bytes
from fleetspark.functions.timecols import iso_date

PARTITION_BYTES = 32 << 20  # raw log bytes that one task parses and cleans

LOG_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])


def cluster_by_file(files: DataFrame, path_col: str = "path", partitions: int | None = None) -> DataFrame:
    """Hash-partition whole files by path, once, before they are exploded into lines.

    Every per-file sequence step (snapping, deduplication, shift traces) is a
    window partitioned by the file, so clustering the raw file rows here is the
    only shuffle of log data in the curation plan: it moves each file's bytes
    once instead of moving its parsed lines.

    The partition count is explicit: by default one for every
    ``PARTITION_BYTES`` of logs, so that a task's memory does not grow with
    their number, but at least ``spark.sql.shuffle.partitions`` and the
    cluster's parallelism.  Files are small relative to the work done per line,
    so merging them into a few large partitions would serialise the window work.
    """
    return files.repartition(partitions or partition_count(files), F.col(path_col))


def partition_count(files: DataFrame) -> int:
    """In how many partitions :func:`cluster_by_file` puts ``files`` by default."""
    spark = files.sparkSession
    size = 0 if files.isStreaming else files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))


def strip_terminator(line: Column) -> Column:
    """Remove a final LF and a CR directly before it."""
    n = F.length(line)
    return (F.when(line.endswith("\r\n"), F.substring(line, F.lit(1), n - 2))
            .when(line.endswith("\n"), F.substring(line, F.lit(1), n - 1))
            .otherwise(line))


def split_pipes(text: Column) -> Column:
    """Split on every '|' (the escaped single-character pattern takes Java's fast split path)."""
    return F.split(text, "\\|", -1)


def log_lines(files: DataFrame, with_fields: bool = False) -> DataFrame:
    """One row per line of every file: ``source_file, line_no, line``.

    The text is split after every LF; a final piece without LF is a line when
    non-empty.  ``line`` keeps its terminator and every other character.

    With ``with_fields`` the lines come without their terminators and without
    blank ones, and each carries ``fields``, its pipe-separated fields.  They
    come out of a generator of their own, so filters pushed down later read
    them as a column instead of splitting the line again for every predicate.
    """
    text = decode_log_bytes(F.col("content"))
    if with_fields:  # a plain LF is found much faster than a place behind one
        pieces = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n", -1)
    else:
        pieces = F.split(text, r"(?<=\n)", -1)
    exploded = files.select(F.col("path").alias("source_file"), F.posexplode(pieces).alias("pos", "line"))
    lines = exploded.where(F.col("line") != "").select(
        "source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
    if with_fields:
        lines = lines.select("*", F.explode(F.array(split_pipes(F.col("line")))).alias("fields"))
    return lines


def line_count(content: Column) -> Column:
    """How many lines :func:`log_lines` makes of a file's bytes."""
    text = decode_log_bytes(content)
    ends = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return ends + F.when((text == "") | text.endswith("\n"), 0).otherwise(1)


def apparent_dates(files: DataFrame) -> DataFrame:
    """Distinct ``(source_file, log_date)`` of the dates that begin a line: those of all records, and perhaps more.

    The beginnings are gathered per file first, so each different one is read as a date once, not once per line.
    """
    starts = files.select(F.col("path").alias("source_file"),
                          F.explode(F.split(decode_log_bytes(F.col("content")), "\n", -1)).alias("line"))
    starts = starts.groupBy("source_file").agg(F.collect_set(F.substring("line", 1, 10)).alias("dates"))
    starts = starts.select("source_file", F.explode("dates").alias("date"))
    return starts.select("source_file", iso_date(F.col("date")).alias("log_date")).where("log_date IS NOT NULL")


def _folder(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root))


def landed_files(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Read a folder of landed log files as ``(path, file_name, modified_at, content)``; Spark skips empty files.

    ``path`` is the file's path relative to ``folder``.
    """
    root = folder.rstrip("/")
    return binary_to_log_files(_folder(spark, root, glob), root)


def landed_paths(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """The ``path`` of every landed file as in :func:`landed_files`, empty ones included.

    The names come from the listing that the Spark driver makes to plan the read.
    """
    root = folder.rstrip("/")
    names = [(unquote(name),) for name in _folder(spark, root, glob).inputFiles()]
    return spark.createDataFrame(names, "path string").select(_relative(root).alias("path"))


def _relative(root: str) -> Column:
    return F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(root.split(":", 1)[-1]) + "/", "")


def binary_to_log_files(raw: DataFrame, root: str) -> DataFrame:
    """Map ``binaryFile`` rows to the landed-file layout."""
    return raw.select(
        _relative(root).alias("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content"),
    )


def _escape_regex(text: str) -> str:
    import re

    return re.escape(text)
