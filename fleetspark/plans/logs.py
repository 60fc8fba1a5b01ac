"""Queries over the landed logs: lines, records, timeline and the reject ledger.

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.operators import parse, timeline
from fleetspark.plans.inputs import curation_run
from fleetspark.sources.archives import archive_rejects, open_archives
from fleetspark.sources.logs import log_lines as explode_lines
from fleetspark.tables import read_table

RECORD_OUT = ("source_file", "line_no", *config.RECORD_COLUMNS)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines of every landed log file, numbered from 1, terminators kept."""
    return explode_lines(read_table(spark, folder, "log_files"))


def drop_prompt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without the modem prompt lines ('>' first)."""
    return parse.drop_prompt_lines(log_lines(spark, folder))


def log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log records of all prompt-free lines that are not over-long."""
    return curation_run(spark, folder, cluster=False).records.select(*RECORD_OUT)


def bus_id_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Bus number of each log file by the fixed-position and digit-run rules."""
    return parse.bus_id_from_name(read_table(spark, folder, "log_files"))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp of each record from its date and time fields."""
    return parse.event_time(curation_run(spark, folder, cluster=False).records).select("source_file", "line_no", "ts")


def _snap(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    run = curation_run(spark, folder, cluster=mode != "nearest")
    return timeline.snap_seconds(run.timed, mode).select("source_file", "line_no", "ts", "ts_snapped")


def snap_seconds_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Record times snapped to seconds by the current (gap) rule."""
    return _snap(spark, folder, "gap")


def snap_seconds_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Record times snapped to seconds by the second (boundary) rule."""
    return _snap(spark, folder, "boundary")


def snap_seconds_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Record times rounded to the nearest second (oldest rule)."""
    return _snap(spark, folder, "nearest")


def dedup_lowest_speed(spark: SparkSession, folder: str) -> DataFrame:
    """One record per file and second, preferring the lowest non-zero speed."""
    return curation_run(spark, folder).per_second.drop(config.WHOLE)


def log_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Service dates occurring in each log file after deduplication."""
    return curation_run(spark, folder).dates


def module_filter(spark: SparkSession, folder: str, negate: bool = False) -> DataFrame:
    """Records of the Framework module (or, negated, all the others)."""
    return parse.module_filter(curation_run(spark, folder, cluster=False).records, negate).select(*RECORD_OUT)


def framework_per_second(spark: SparkSession, folder: str, negate: bool = False) -> DataFrame:
    """Older rule, one module side: boundary snapping on that side's rows, first record per second."""
    run = curation_run(spark, folder)
    side = parse.module_filter(run.timed, negate)
    return timeline.dedup_first(timeline.snap_seconds(side, "boundary"))


def dedup_first(spark: SparkSession, folder: str, negate: bool = False) -> DataFrame:
    """First Framework record (or, negated, first other record) per file and second (older rule)."""
    return framework_per_second(spark, folder, negate)


def module_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Framework records per second with gaps filled from the other modules (older rule)."""
    return timeline.module_merge(framework_per_second(spark, folder, False),
                                 framework_per_second(spark, folder, True)).drop("line_no")


def reject_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable archives, over-long lines and lines without a valid timestamp."""
    archives = archive_rejects(open_archives(read_table(spark, folder, "log_archives")))
    return archives.unionByName(curation_run(spark, folder, cluster=False).rejects)


