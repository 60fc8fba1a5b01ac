"""Writers: named files, curated CSV files, audit reports and SQL tables.

Files are written by the executors (``mapInArrow`` with ``pyarrow.fs``), one
row per file, so the content never passes through the Spark driver.  Writing
a name again replaces the earlier file, which makes replays idempotent.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators.enrich import CURATED_HEADERS
from fleetspark.session import fresh_subdir

#: Report files give back every line as it was: outer spaces stay and quotes are doubled.
REPORT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def path_below(name: str) -> str:
    """``name`` as a path that stays below the folder it is joined to.

    Parts that would leave it or vanish ("..", "." and empty ones) get a
    leading "%"; so do parts that look like the result, to keep names distinct.
    """
    return "/".join("%" + part if re.fullmatch(r"%*\.{0,2}", part) else part for part in name.split("/"))


def _writer(folder: str):
    def write(batches):
        import pyarrow as pa
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        for batch in batches:
            sizes = []
            for name, content in zip(batch.column("path"), batch.column("__data")):
                data = content.as_buffer()  # the batch's own memory, not a copy
                target = f"{root.rstrip('/')}/{path_below(name.as_py())}"
                filesystem.create_dir(os.path.dirname(target), recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(data.size)
            yield batch.drop_columns(["__data"]).append_column("bytes", pa.array(sizes, pa.int64()))
    return write


def write_named_files(df: DataFrame, folder: str, name_col: str, content_col: str,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Write each row's ``content_col`` (binary or string) to ``folder/<name_col>``; returns ``keep, path, bytes``.

    Lazy: the files are written when the returned DataFrame is evaluated.
    """
    rows = df.select(*keep, F.col(name_col).alias("path"), F.col(content_col).alias("__data"))
    schema = T.StructType(rows.drop("__data").schema.fields + [T.StructField("bytes", T.LongType())])
    return rows.mapInArrow(_writer(folder), schema)


def run_write(df: DataFrame) -> None:
    """Evaluate a lazy write on the executors; nothing returns to the driver."""
    df.write.format("noop").mode("overwrite").save()


def curated_csv_line(df: DataFrame) -> F.Column:
    """The published CSV line of a curated row (34 columns, True/False booleans).

    Only texts can need quotes.  Other values are turned into text once and not searched for any.
    """
    from fleetspark.sources.curated import csv_value

    dtypes, vals = dict(df.dtypes), []
    for col, _ in CURATED_HEADERS:
        c = F.col(col)
        if dtypes[col] == "string":
            v = csv_value(c)
        elif dtypes[col] == "boolean":
            v = F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit(""))
        elif dtypes[col].startswith("timestamp"):
            v = F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
        else:
            v = F.coalesce(c.cast("string"), F.lit(""))
        vals.append(v)
    return F.concat_ws(",", *vals)


CURATED_HEADER_LINE = ",".join(h for _, h in CURATED_HEADERS)


def curated_file_name(source_file: F.Column, operator: F.Column) -> F.Column:
    """``<stem>-<operator>-vlogdata.csv``; the stem is the base name without its final '.txt'."""
    base = F.element_at(F.split(source_file, "/"), -1)
    stem = F.regexp_replace(base, r"\.txt$", "")
    return F.concat(stem, F.lit("-"), operator, F.lit("-vlogdata.csv"))


def curated_files_content(curated: DataFrame) -> DataFrame:
    """One row per (source_file, operator) with rows: ``file_name, source_file, operator, row_count, content``.

    Rows are ordered by time, then shift.  A file holds one log file's rows of
    one operator (at most one bus-day), so gathering it in one task is bounded.
    """
    lines = curated.select("source_file", "operator", "datetime", "shift_id",
                           curated_csv_line(curated).alias("__line"))
    per_file = lines.groupBy("source_file", "operator").agg(
        F.sort_array(F.collect_list(F.struct("datetime", "shift_id", "__line"))).alias("__rows"))
    body = F.array_join(F.transform("__rows", lambda r: r["__line"]), "\n")
    return per_file.select(
        curated_file_name(F.col("source_file"), F.col("operator")).alias("file_name"),
        "source_file", "operator", F.size("__rows").cast("bigint").alias("row_count"),
        F.concat(F.lit(CURATED_HEADER_LINE + "\n"), body, F.lit("\n")).alias("content"))


def curated_files(curated: DataFrame, folder: str) -> DataFrame:
    """Lazy write of one headed CSV per (log file, operator), replacing earlier files of the same log file.

    Files lie below the folder of their log file: a log sent again into
    another folder has the same name, and both results stay.
    """
    source_folder = F.regexp_replace("source_file", r"[^/]*$", "")
    files = curated_files_content(curated).withColumn("__path", F.concat(source_folder, "file_name"))
    return write_named_files(files, folder, "__path", "content", ("file_name", "source_file", "operator", "row_count"))


def curated_write(curated: DataFrame, folder: str) -> DataFrame:
    """Write ``curated_files`` into ``folder``; returns ``file_name, source_file, operator, row_count`` of each.

    The list is kept below ``folder/listings``, so reading it writes nothing again.
    """
    listing = f"{folder.rstrip('/')}/listings/{uuid.uuid4().hex}"
    curated_files(curated, folder).drop("path", "bytes").write.parquet(listing)
    return curated.sparkSession.read.parquet(listing)


def write_audit_reports(findings: DataFrame, folder: str) -> None:
    """One CSV report per audit (header File, Line Number, Line Content) under ``folder/<audit>``.

    An audit without findings writes nothing.
    """
    (findings.select("audit", F.col("file").alias("File"), F.col("line_number").alias("Line Number"),
                     F.col("line_content").alias("Line Content"))
     .write.mode("overwrite").partitionBy("audit").options(**REPORT_CSV).csv(folder))


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that occur in ``df``; all others stay.  ``df`` may read the table."""
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(setting, before)


def table_append(df: DataFrame, table: str, jdbc_url: str | None = None, properties: dict | None = None,
                 batch_size: int = 10_000) -> int:
    """Append rows to a SQL table, creating it from the DataFrame's schema if absent; returns the count.

    With ``jdbc_url`` the target is a database reached over JDBC (one
    connection per partition, inserts in batches); otherwise it is a table of
    the Spark catalog, created below the shared folder.  Nothing removes
    duplicates: a rerun appends again.
    """
    spark = df.sparkSession
    total = Observation()
    counted = df.observe(total, F.count(F.lit(1)).alias("rows"))
    if jdbc_url:
        props = {"batchsize": str(batch_size)} | (properties or {})
        counted.write.mode("append").jdbc(jdbc_url, table, properties=props)
    elif spark.catalog.tableExists(table):
        counted.write.mode("append").saveAsTable(table)
    else:
        counted.write.option("path", fresh_subdir(spark, "table")).saveAsTable(table)
    return total.get["rows"]
