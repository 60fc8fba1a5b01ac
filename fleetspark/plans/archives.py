"""Log-server queries and jobs: catalog, fleet selection, extraction and end-to-end curation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.plans.curated import write_curation
from fleetspark.plans.curation import CurationRun
from fleetspark.session import fresh_subdir
from fleetspark.sources import archives as arch
from fleetspark.sources.sinks import run_write, write_named_files
from fleetspark.tables import read_table


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_archives")


def archive_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every server file with the bus and date of its name, its time and size."""
    return arch.archive_catalog(_archives(spark, folder))


def catalog_date_range(spark: SparkSession, folder: str, start: str = config.WINDOW_START,
                       end: str = config.WINDOW_END) -> DataFrame:
    """Catalog rows with a name date in the range."""
    return arch.catalog_date_range(archive_catalog(spark, folder), start, end)


def fleet_scan(spark: SparkSession, folder: str, lists: list[str] | None = None) -> DataFrame:
    """Integer bus numbers of the depot fleet lists."""
    return arch.fleet_scan(read_table(spark, folder, "fleet_lists"), lists)


def fleet_semi_join(spark: SparkSession, folder: str, lists: list[str] | None = None) -> DataFrame:
    """Catalog rows whose bus is on the fleet lists."""
    return arch.fleet_semi_join(archive_catalog(spark, folder), fleet_scan(spark, folder, lists))


def split_extra_days(spark: SparkSession, folder: str, day: str = config.WINDOW_START) -> DataFrame:
    """Catalog rows labelled as belonging to ``day`` or being extra."""
    return arch.split_extra_days(archive_catalog(spark, folder), day)


def selected_archives(spark: SparkSession, folder: str, lists: list[str] | None = None,
                      start: str = config.WINDOW_START, end: str = config.WINDOW_END) -> DataFrame:
    return arch.select_archives(_archives(spark, folder), read_table(spark, folder, "fleet_lists"), lists, start, end)


def land_archives(archives: DataFrame, selected: DataFrame, landing: str) -> None:
    """Copy the selected archives unchanged into ``landing``, keeping their server paths."""
    rows = archives.join(selected.select("path"), "path", "left_semi")
    run_write(write_named_files(rows, landing, "path", "content"))


def select_archives(spark: SparkSession, folder: str, out: str | None = None, lists: list[str] | None = None,
                    start: str = config.WINDOW_START, end: str = config.WINDOW_END) -> DataFrame:
    """Pick archives of the chosen depots' buses within the date window and land them for extraction."""
    selected = selected_archives(spark, folder, lists, start, end)
    land_archives(_archives(spark, folder), selected, out or fresh_subdir(spark, "landing"))
    return selected


def zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Name, bytes and member count of every member of every readable zip archive."""
    return arch.zip_members(arch.open_archives(_archives(spark, folder)))


def member_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted members without repeats; same-named different members renamed."""
    return arch.member_dedup(zip_members(spark, folder))


def run_extraction(archives: DataFrame, out: str) -> DataFrame:
    """Unzip, drop duplicate members, write them to ``out/members`` and the ledger to ``out/ledger``.

    The kept members are stored once as a table below ``out/tables``; the files
    and the returned rows come from it.  Archives stay in place.  Rerunning
    over the same input writes the same files.
    """
    opened = arch.open_archives(archives)
    table = fresh_subdir(archives.sparkSession, "members", os.path.join(out, "tables"))
    arch.member_dedup(arch.zip_members(opened)).write.parquet(table)
    kept = archives.sparkSession.read.parquet(table)
    run_write(write_named_files(kept, os.path.join(out, "members"), "output_name", "content"))
    arch.archive_rejects(opened).write.mode("overwrite").parquet(os.path.join(out, "ledger"))
    return kept


def extract_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch extraction of all server archives."""
    return run_extraction(_archives(spark, folder), out or fresh_subdir(spark, "extract"))


def members_as_log_files(members: DataFrame) -> DataFrame:
    """Extracted members in the landed-file layout; path and name are the output name."""
    return members.select(F.col("output_name").alias("path"), F.col("output_name").alias("file_name"),
                          F.lit(None).cast("timestamp_ntz").alias("modified_at"), "content")


def run_archive_curation(spark: SparkSession, folder: str, out: str, lists: list[str] | None = None,
                         start: str = config.WINDOW_START, end: str = config.WINDOW_END) -> DataFrame:
    """Select archives, land them, extract them, and curate the members as landed logs.

    Writes ``landing``, ``members``, ``ledger`` and ``curated`` below ``out``.
    """
    archives = _archives(spark, folder)
    selected = selected_archives(spark, folder, lists, start, end)
    land_archives(archives, selected, os.path.join(out, "landing"))
    members = run_extraction(archives.join(selected.select("path"), "path", "left_semi"), out)
    run = CurationRun(members_as_log_files(members), read_table(spark, folder, "rosters"),
                      read_table(spark, folder, "depots"))
    return write_curation(run, out)


# Reference statements (DuckDB, input tables registered as views) of what catalog queries return.
ARCHIVE_CATALOG_SQL = """
WITH d AS (
  SELECT path, file_name, modified_at, content, regexp_extract(file_name, '[0-9]+', 0) AS digits FROM log_archives
), p AS (
  SELECT *, CASE WHEN length(digits) >= 7
                 THEN TRY_STRPTIME('20' || right(digits, 6), '%Y%m%d')::DATE END AS log_date FROM d
)
SELECT path, file_name,
       CASE WHEN log_date IS NOT NULL THEN TRY_CAST(left(digits, length(digits) - 6) AS BIGINT) END AS bus_id,
       log_date, modified_at, CAST(ceil(octet_length(content) / 1024.0) AS BIGINT) AS size_kib
FROM p
"""

CATALOG_DATE_RANGE_SQL = f"""
SELECT * FROM ({ARCHIVE_CATALOG_SQL}) c WHERE log_date BETWEEN DATE '2024-04-24' AND DATE '2024-04-30'
"""

SPLIT_EXTRA_DAYS_SQL = f"""
SELECT path, file_name, log_date, coalesce(log_date = DATE '2024-04-24', false) AS is_day
FROM ({ARCHIVE_CATALOG_SQL}) c
"""

FLEET_SCAN_SQL = """
SELECT CAST(trim(bus_number, ' ') AS BIGINT) AS bus_id, count(DISTINCT list_file) AS depot_count
FROM fleet_lists
WHERE regexp_matches(trim(bus_number, ' '), '^[0-9]+$')
GROUP BY 1
"""

FLEET_SEMI_JOIN_SQL = f"""
SELECT * FROM ({ARCHIVE_CATALOG_SQL}) c WHERE bus_id IN (SELECT bus_id FROM ({FLEET_SCAN_SQL}) f)
"""
