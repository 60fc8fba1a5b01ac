"""The curated table and its outputs, under the current and the two older rule sets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.config import CURRENT, FIRST, SECOND, CurationRules
from fleetspark.operators import enrich, motion, parse, roster, timeline
from fleetspark.plans.curation import CurationRun
from fleetspark.plans.inputs import curation_run
from fleetspark.session import fresh_subdir, path_exists
from fleetspark.sources.logs import apparent_dates
from fleetspark.sources.sinks import curated_files, run_write
from fleetspark.sources.sinks import curated_write as write_curated_files

ONSET_COLUMNS = ("source_file", "shift_id", "ts", "bus_id", "operator", "route", "depot_code", "lat", "long",
                 "speed_mph", "g_force_g", "gps_g_force_g", "event")


def write_curation(run: CurationRun, out: str) -> DataFrame:
    """Store the curated rows below ``out/tables``, their CSV files in ``out/curated`` and bad lines in ``out/ledger``.

    The rows are worked out once: the files and the returned rows come from the stored table.
    """
    spark = run.files.sparkSession
    table = fresh_subdir(spark, "curated", os.path.join(out, "tables"))
    run.curated.write.parquet(table)
    rows = spark.read.parquet(table)
    run_write(curated_files(rows, os.path.join(out, "curated")))
    run.rejects.write.mode("append").parquet(os.path.join(out, "ledger"))
    return rows


def run_curation_job(run: CurationRun, out: str) -> DataFrame:
    """``write_curation`` that refuses to start when ``out`` exists.

    Bad lines and files go to the ledger and never stop the other files.
    """
    if path_exists(run.files.sparkSession, out):
        raise FileExistsError(f"output folder {out} already exists")
    return write_curation(run, out)


def curate_logs(spark: SparkSession, folder: str, out: str | None = None,
                rules: CurationRules = CURRENT) -> DataFrame:
    """Curate all landed logs into ``out`` (default: a new shared subfolder); returns the per-second table."""
    return run_curation_job(curation_run(spark, folder, rules), out or fresh_subdir(spark, "curate-logs"))


def curated_project(spark: SparkSession, folder: str, layout: int = 28) -> DataFrame:
    """Curated rows in the 34, 28 or 11 column layout."""
    return enrich.curated_project(curation_run(spark, folder).curated, layout)


def curated_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write curated CSV files (one per log file and operator); list what was written."""
    return write_curated_files(curation_run(spark, folder).curated, out or fresh_subdir(spark, "curated-write"))


def harsh_onsets(curated: DataFrame) -> DataFrame:
    """One row per harsh event onset of curated rows; acceleration wins when both start."""
    return curated.where(F.col("harsh_acceleration_unique") | F.col("harsh_braking_unique")).select(
        "source_file", "shift_id", F.col("datetime").alias("ts"), "bus_id", "operator", "route",
        F.col("utsdepot").alias("depot_code"), "lat", "long", F.col("speed").alias("speed_mph"),
        "g_force_g", "gps_g_force_g", F.col("map_grouping_unique").alias("event"))


def harsh_event_onsets(spark: SparkSession, folder: str, rules: CurationRules = CURRENT) -> DataFrame:
    """Which operator accelerated or braked harshly, when and where."""
    return harsh_onsets(curation_run(spark, folder, rules).curated)


def _older_traces(run: CurationRun, per_second: DataFrame, keep: str, rollover: bool, order: str) -> DataFrame:
    rules = run.rules
    rclean = roster.roster_clean(run.roster, "first" if keep == "last" else "current")
    shifts = roster.roster_shifts(roster.shift_times(rclean, rollover=rollover))
    if keep == "last":  # which shift is the last depends on the exact dates of the log
        file_shifts = roster.roster_for_logs(run.file_buses, timeline.log_dates(per_second), shifts)
        tagged = roster.shift_interval_join(per_second, roster.roster_shifts_last(file_shifts, run.roster))
    else:
        near = roster.roster_for_logs(run.file_buses, apparent_dates(run.clustered), shifts)
        tagged = roster.rostered_records(per_second, near)
    tagged = roster.drop_incomplete(tagged)
    traces = motion.speed_to_mph(tagged, rules.mph_factor, rules.mph_digits)
    traces = motion.forward_time_filter(traces, order=order)
    measured = motion.kinematics(traces, rules, order=order)
    curated = enrich.depot_lookup(measured, run.depots)
    curated = curated.select(
        "lat", "long", "heading", F.col("speed_mph").alias("speed"), F.col("ts").alias("datetime"), "operator",
        F.col("acceleration").cast("double").alias("acceleration"), F.col("depot_name").alias("depot"), "division",
        F.col("depot_code").alias("utsdepot"), "bus_id", "source_file", "shift_id")
    curated = curated.na.fill(0.0, subset=["acceleration"])
    return motion.speed_cap(curated, rules, speed_col="speed")


def curate_logs_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest rules: Framework rows, nearest-second snapping, last shift per operator, no rollover,
    unrounded mph, 11 columns, speed cap."""
    run = curation_run(spark, folder, FIRST)
    framework = parse.module_filter(run.timed)
    per_second = timeline.snap_seconds(framework, "nearest").select(
        "source_file", F.col("ts_snapped").alias("ts"), "line_no", *config.RECORD_COLUMNS)
    return _older_traces(run, per_second, keep="last", rollover=False, order="line_no")


def curate_logs_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Second rules: Framework rows filled per second from other modules, boundary snapping,
    acceleration per hour, 11 columns, speed cap."""
    run = curation_run(spark, folder, SECOND)
    sides = [timeline.dedup_first(timeline.snap_seconds(parse.module_filter(run.timed, neg), "boundary"))
             for neg in (False, True)]
    return _older_traces(run, timeline.module_merge(*sides), keep="all", rollover=True, order="ts")


def curate_archives(spark: SparkSession, folder: str, out: str | None = None, lists: list[str] | None = None,
                    start: str = config.WINDOW_START, end: str = config.WINDOW_END) -> DataFrame:
    """Select archives by depot list and date, extract them, and curate the extracted logs."""
    from fleetspark.plans.archives import run_archive_curation

    return run_archive_curation(spark, folder, out or fresh_subdir(spark, "curate-archives"), lists, start, end)
