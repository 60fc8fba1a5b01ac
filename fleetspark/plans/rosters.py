"""Queries over rosters and shift matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import enrich, roster
from fleetspark.operators.bookings import double_bookings
from fleetspark.plans.curation import TRACE_COLUMNS
from fleetspark.plans.inputs import curation_run
from fleetspark.session import fresh_subdir
from fleetspark.sources.rosters import landed_rosters, roster_date
from fleetspark.sources.rosters import roster_scan as scan
from fleetspark.streaming import loads
from fleetspark.tables import read_table


def roster_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows with the service date from their file name."""
    return scan(read_table(spark, folder, "rosters"))


def roster_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows that can be driving shifts."""
    return roster.roster_clean(roster_scan(spark, folder))


def shift_times(spark: SparkSession, folder: str) -> DataFrame:
    """Pull-out and pull-in timestamps of each cleaned roster row, pull-ins rolled past midnight."""
    return roster.shift_times(roster_clean(spark, folder)).select(
        "roster_row_id", "service_date", "scheduled_po_ts", "scheduled_pi_ts", "actual_po_ts", "actual_pi_ts")


def roster_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct driving shifts."""
    return curation_run(spark, folder).shifts


def roster_for_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each log file paired with its bus's shifts on the file's service days."""
    return curation_run(spark, folder).file_shifts


def roster_shifts_last(spark: SparkSession, folder: str) -> DataFrame:
    """Older rule: only the last shift of each operator among a file's roster rows."""
    run = curation_run(spark, folder)
    return roster.roster_shifts_last(run.file_shifts, run.roster)


def shift_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second records tagged with every shift containing them."""
    return curation_run(spark, folder).tagged


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Shift-tagged records with every field present."""
    return curation_run(spark, folder).complete.select("source_file", "shift_id", "ts", "line_no", "speed")


def speed_to_mph(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records with speed in mph."""
    return curation_run(spark, folder).traces.select("source_file", "shift_id", "ts", "speed_mph")


def shift_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Traces of the current rules: per-second records of one file inside one shift."""
    return curation_run(spark, folder).traces.select(*TRACE_COLUMNS)


def forward_time_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Trace rows strictly later than the previous row (each trace's first row dropped)."""
    return curation_run(spark, folder).forward


def unmatched_log_days(spark: SparkSession, folder: str) -> DataFrame:
    """Bus-days with logs but no roster row."""
    run = curation_run(spark, folder)
    return roster.unmatched_log_days(run.file_buses, run.dates, run.roster)


def depot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Depot name and division of each shift."""
    shifts = curation_run(spark, folder).shifts
    return enrich.depot_lookup(shifts, read_table(spark, folder, "depots")).select(
        "shift_id", "depot_code", "depot_name", "division")


def division_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One flag per division for each shift."""
    return enrich.division_flags(depot_lookup(spark, folder)).select("shift_id", *enrich.DIVISION_COLUMNS)


def roster_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Operators rostered on two or more buses at once, and when."""
    return double_bookings(curation_run(spark, folder).shifts)


STORED_SHIFTS = ("source_file string, shift_id bigint, bus_id int, operator string, route string, depot_code string, "
                 "po timestamp_ntz, pi timestamp_ntz, service_date date")


def load_rosters(spark: SparkSession, csv_folder: str, out: str | None = None,
                 days: Sequence[str] | None = None) -> DataFrame:
    """Read roster CSV files, store usable shifts by service day and all other rows with the reason; returns each row's.

    ``out`` holds two tables for ``current_rows``: ``shifts`` (``STORED_SHIFTS``,
    one folder per service day) and ``rejected``.
    A file that is read again replaces its rows in both.  With ``days`` only
    the files of those service days are read; days without a file are skipped.
    """
    out = out or fresh_subdir(spark, "rosters")
    rows = landed_rosters(spark, csv_folder).withColumn("service_date", roster_date(F.col("roster_file")))
    if days is not None:
        rows = rows.where(F.col("service_date").isin([date.fromisoformat(day) for day in days]))
    load = loads.new_load()
    judged = loads.write_rows(roster.roster_rejects(rows).withColumn("source_file", F.col("roster_file")),
                              f"{out}/judged", load)
    shifts = roster.shift_times(judged.where("reason IS NULL")).select(
        "source_file", F.col("roster_row_id").alias("shift_id"), roster.bus_number(F.col("bus")).alias("bus_id"),
        "service_date", "operator", "route", F.col("uts_depot").alias("depot_code"),
        F.col("actual_po_ts").alias("po"), F.col("actual_pi_ts").alias("pi"))
    files = judged.select(F.col("source_file").alias("path"))
    loads.write_rows(shifts, f"{out}/shifts", load, by=["service_date"])
    loads.write_rows(judged.where("reason IS NOT NULL"), f"{out}/rejected", load)
    for name in ("shifts", "rejected"):
        loads.finish_load(files, f"{out}/{name}", load)
    return judged.select("roster_row_id", "roster_file", "service_date", "reason")


# Reference statements (DuckDB, input tables registered as views) of what two roster queries return.
ROSTER_SCAN_SQL = """
SELECT roster_row_id, CAST(regexp_extract(roster_file, '^roster_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 1) AS DATE)
       AS service_date, row_no, bus, operator, route, uts_depot, scheduled_po, scheduled_pi, actual_po, actual_pi,
       unscheduled_po
FROM rosters
WHERE regexp_matches(roster_file, '^roster_[0-9]{4}-[0-9]{2}-[0-9]{2}[.]csv$')
  AND TRY_CAST(regexp_extract(roster_file, '^roster_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 1) AS DATE) IS NOT NULL
"""

ROSTER_CLEAN_SQL = f"""
SELECT * FROM ({ROSTER_SCAN_SQL}) s
WHERE (unscheduled_po IS NULL OR unscheduled_po <> 'X')
  AND operator IS NOT NULL AND NOT contains(operator, '*')
  AND route IS NOT NULL AND route <> ''
"""
