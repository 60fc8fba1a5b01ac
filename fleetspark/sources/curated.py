"""Curated CSV exports: typed reading, counting, combining and comparing.

A curated export is one CSV text per file (header line, commas, double-quote
quoting).  Layouts grew from 11 to 28 to 34 columns, and some files carry a
retired ``DateTime Backup`` column, so columns are always matched by header
name, never by position.  Each file is handled in its own row with array
functions; only data rows are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.enrich import CURATED_HEADERS

#: One field with the comma before it; a quoted field may hold commas and doubled quotes.
CSV_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+")?[^,]*+'
BACKUP_HEADER = "DateTime Backup"

DOUBLE_COLUMNS = {"lat", "long", "heading", "speed", "acceleration", "g_force", "g_force_g", "haversine",
                  "vincenty", "gps_speed", "gps_acceleration", "gps_g_force", "gps_g_force_g"}
INT_COLUMNS = {"operator", "bus_id", "hour_of_the_day"}
TIME_COLUMNS = {"datetime", "datetime_hour"}
BOOL_COLUMNS = {"harsh_acceleration", "harsh_acceleration_unique", "harsh_braking", "harsh_braking_unique",
                "division_north_shore", "division_harbor", "division_midtown", "division_east_valley",
                "division_west_valley", "division_island"}


def choose(files: DataFrame, prefix: str | None = None) -> DataFrame:
    return files if prefix is None else files.where(F.col("path").startswith(prefix))


def csv_fields(line: Column) -> Column:
    """All fields of one CSV line as an array of strings (standard double-quote quoting); empty fields are null."""
    def value(field: Column) -> Column:
        text = F.substring(field, 2, F.length(field))
        inner = F.replace(F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text.rlike('(?s)^".*"\\z'), inner).when(text != "", text)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 0), value)


def with_lines(files: DataFrame) -> DataFrame:
    """Add ``__header`` (header fields) and ``__data`` (non-empty data lines in order) per file."""
    lines = F.split(F.col("content"), r"\r?\n", -1)
    return files.select(
        "*",
        csv_fields(F.element_at(lines, 1)).alias("__header"),
        F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda l: l != "").alias("__data"))


def typed(value: Column, name: str) -> Column:
    if name in DOUBLE_COLUMNS:
        return F.when(value.rlike(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                      F.trim(value).try_cast("double"))
    if name in INT_COLUMNS:
        return F.when(value.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(value).try_cast("int"))
    if name in TIME_COLUMNS:
        return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                      value.try_cast("timestamp_ntz"))
    if name in BOOL_COLUMNS:
        return F.when(value == "True", F.lit(True)).when(value == "False", F.lit(False))
    return value


def curated_scan(files: DataFrame, prefix: str | None = None, keep_backup: bool = False) -> DataFrame:
    """Typed rows of curated CSV files, columns matched by header name; ``source_path`` is the file path."""
    df = with_lines(choose(files, prefix)).select(
        F.col("path").alias("source_path"), "__header", F.explode("__data").alias("__line"))
    df = df.select("source_path", "__header", csv_fields(F.col("__line")).alias("__f"))

    def field(header: str) -> Column:
        idx = F.array_position(F.col("__header"), F.lit(header))
        return F.when(idx > 0, F.get(F.col("__f"), (idx - 1).cast("int")))

    cols = [typed(field(h), c).alias(c) for c, h in CURATED_HEADERS]
    extra = [field(BACKUP_HEADER).alias("datetime_backup")] if keep_backup else []
    return df.select(*cols, "source_path", *extra)


def export_name(path: Column) -> Column:
    """What the versions of one export share: the path below ``curated/<run>/``.

    A path with fewer than two slashes is an export of its own.
    """
    below = F.regexp_extract(path, r"(?s)^[^/]*/[^/]*/(.*)\z", 1)
    return F.when(path.rlike(r"^[^/]*/[^/]*/"), F.concat(F.lit("run:"), below)).otherwise(F.concat(F.lit("own:"), path))


def latest_paths(files: DataFrame) -> DataFrame:
    """Per export its newest version: ``export, modified_at, path``; ties go to the greatest path."""
    return (files.groupBy(export_name(F.col("path")).alias("export"))
            .agg(F.max(F.struct("modified_at", "path")).alias("__newest")).select("export", "__newest.*"))


def newest_versions(files: DataFrame) -> DataFrame:
    """The files that are the newest version of their export."""
    return files.join(latest_paths(files).select("path"), "path", "left_semi")


def file_shapes(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """``path, row_count, column_count`` per file (data lines; header fields)."""
    return with_lines(choose(files, prefix)).select(
        "path", F.size("__data").cast("bigint").alias("row_count"), F.size("__header").cast("int").alias("column_count"))


def row_counts(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """Per-file rows and columns plus one total row (path null) to reconcile loads against."""
    shapes = file_shapes(files, prefix)
    total = shapes.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit(None).cast("string").alias("path"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(None).cast("int").alias("column_count"))
    return shapes.unionByName(total)


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def combine_curated(files: DataFrame, name: str = "run_a", start: str = "2024-04-17",
                    end: str = "2024-04-23") -> DataFrame:
    """Rows of all files whose folder contains ``name`` and whose last folder starts with a date in range.

    Duplicates are kept; ``datetime_backup`` carries the retired column as text.
    """
    folder = folder_of(F.col("path"))
    last = F.regexp_extract(folder, r"([^/]*)$", 1)
    day = F.try_to_date(F.regexp_extract(last, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    chosen = files.where(folder.contains(name) & day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return curated_scan(chosen, keep_backup=True)


def compare_datasets(files: DataFrame, a: str = "curated/run_a/", b: str = "curated/run_b/",
                     extra_cols: int = 15) -> DataFrame:
    """File-by-file comparison of two runs on presence, row count and width."""
    def side(prefix: str, tag: str) -> DataFrame:
        return file_shapes(files, prefix).select(
            F.expr(f"substring(path, {len(prefix) + 1})").alias("name"),
            F.col("row_count").alias(f"rows_{tag}"), F.col("column_count").alias(f"columns_{tag}"))

    j = side(a, "a").join(side(b, "b"), "name", "full")
    status = (F.when(F.col("rows_a").isNull(), "only_in_b").when(F.col("rows_b").isNull(), "only_in_a")
              .when(F.col("rows_a") != F.col("rows_b"), "rows_differ")
              .when(F.col("columns_b") != F.col("columns_a") + F.lit(extra_cols), "width_differs")
              .otherwise("same_shape"))
    return j.select("name", "rows_a", "rows_b", "columns_a", "columns_b", status.alias("status"))


def csv_value(v: Column) -> Column:
    """A field written back as CSV text, quoted only when it must be."""
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.rlike('[",\r\n]'), quoted).otherwise(v)


def without_column(files: DataFrame, column: str = BACKUP_HEADER, prefix: str | None = None) -> DataFrame:
    """Per file: ``path, header, row_count`` and ``content`` rewritten without ``column``."""
    df = with_lines(choose(files, prefix))
    idx = F.array_position(F.col("__header"), F.lit(column))

    def drop_at(arr: Column) -> Column:
        return F.filter(arr, lambda _v, i: (idx == 0) | (i != idx - 1))

    header = drop_at(F.col("__header"))
    body = F.transform(F.col("__data"),
                       lambda l: F.array_join(F.transform(drop_at(csv_fields(l)), csv_value), ","))
    text = F.array_join(F.concat(F.array(F.array_join(F.transform(header, csv_value), ",")), body), "\n")
    return df.select("path", F.array_join(header, ",").alias("header"),
                     F.size("__data").cast("bigint").alias("row_count"),
                     F.concat(text, F.lit("\n")).alias("content"))
