"""Where logs, rosters and fleet lists do not fit together: silent loggers, unassigned driving, stray buses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.timecols import micros, seconds_between
from fleetspark.operators.roster import SHIFT_COLUMNS, missed_shifts
from fleetspark.plans.curation import CurationRun
from fleetspark.plans.inputs import curation_run
from fleetspark.session import fresh_subdir
from fleetspark.sources.archives import archive_catalog, fleet_number
from fleetspark.sources.sinks import curated_files, run_write
from fleetspark.tables import read_table


def trace_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive curated rows of each trace, and whether the logger itself was silent."""
    run = curation_run(spark, folder)
    return gaps_in_traces(run.curated, run.per_second)


def gaps_in_traces(curated: DataFrame, per_second: DataFrame) -> DataFrame:
    """One row per pair of consecutive rows of a trace more than a second apart.

    Logged seconds are numbered within their file, so the seconds logged
    inside a gap are the difference of two numbers, not a join over a range.
    """
    numbered = per_second.select(
        "source_file", F.col("ts").alias("gap_end"),
        F.row_number().over(Window.partitionBy("source_file").orderBy("ts")).cast("bigint").alias("__number"))
    trace = Window.partitionBy("source_file", "shift_id").orderBy("gap_end")
    rows = (curated.select("source_file", "shift_id", F.col("datetime").alias("gap_end"), "operator", "bus_id")
            .join(numbered, ["source_file", "gap_end"])
            .withColumns({"gap_start": F.lag("gap_end").over(trace),
                          "logged_seconds": F.col("__number") - F.lag("__number").over(trace) - 1,
                          }))
    gap = seconds_between(F.col("gap_start"), F.col("gap_end")).cast("bigint")
    return rows.withColumn("gap_seconds", gap).where("gap_seconds > 1").select(
        "source_file", "shift_id", "gap_start", "gap_end", "operator", "bus_id", "gap_seconds", "logged_seconds",
        (F.col("logged_seconds") == 0).alias("outage"))


def unassigned_driving(spark: SparkSession, folder: str, gap_seconds: int = 60) -> DataFrame:
    """Stretches in which a bus moved although no rostered shift covers the time."""
    run = curation_run(spark, folder)
    return unassigned_stretches(run.per_second, run.file_buses, run.shifts, gap_seconds)


def unassigned_stretches(per_second: DataFrame, file_buses: DataFrame, shifts: DataFrame,
                         gap_seconds: int = 60) -> DataFrame:
    """Join moving seconds outside all shifts of their bus into stretches, split at gaps over ``gap_seconds``.

    Shifts are spread over the days they touch, so a second meets only the
    shifts of its bus and day.
    """
    moving = (per_second.where("speed > 0").select("source_file", "ts", "speed")
              .join(file_buses.select("source_file", F.col("bus_regex").alias("bus_id")), "source_file"))
    covered = shifts.where("po <= pi").select(
        F.col("bus_id").alias("__bus"), "po", "pi",
        F.explode(F.sequence(F.to_date("po"), F.to_date("pi"))).alias("__day"))
    loose = moving.join(covered, (F.col("bus_id") == F.col("__bus")) & (F.to_date("ts") == F.col("__day"))
                        & F.col("ts").between(F.col("po"), F.col("pi")), "left_anti")
    order = Window.partitionBy("source_file").orderBy("ts")
    starts = F.coalesce(seconds_between(F.lag("ts").over(order), F.col("ts")) > gap_seconds, F.lit(True))
    stretches = (loose.withColumn("__start", starts.cast("int"))
                 .withColumn("__stretch", F.sum("__start").over(order))
                 .groupBy("source_file", "bus_id", "__stretch").agg(
                     F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                     F.count(F.lit(1)).alias("moving_seconds"),
                     (F.max("speed") * 3600 / 5280).alias("max_speed_mph")))
    rostered = shifts.select(F.col("bus_id").alias("__bus"), F.col("service_date").alias("__day")).distinct()
    return stretches.join(rostered, (F.col("bus_id") == F.col("__bus")) & (F.to_date("start_ts") == F.col("__day")),
                          "left").select(
        "source_file", "start_ts", "end_ts", "bus_id", "moving_seconds", "max_speed_mph",
        F.col("__bus").isNotNull().alias("day_rostered"))


def depot_fleet_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Buses that log at a depot whose fleet list does not name them."""
    run = curation_run(spark, folder)
    return fleet_drift(run.file_buses, run.dates, run.shifts, read_table(spark, folder, "fleet_lists"))


def _depot(code: F.Column) -> F.Column:
    """A depot code in upper case without spaces around it; null when blank."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def fleet_drift(file_buses: DataFrame, dates: DataFrame, shifts: DataFrame, fleet_lists: DataFrame) -> DataFrame:
    """Per bus and depot where it logged unlisted: the days, and the depots whose lists do name the bus."""
    logged = (dates.join(file_buses, "source_file").select(F.col("bus_regex").alias("bus_id"), "log_date").distinct()
              .join(shifts.select(F.col("bus_id").cast("bigint"), F.col("service_date").alias("log_date"),
                                  _depot(F.col("depot_code")).alias("depot_code")), ["bus_id", "log_date"])
              .where("depot_code IS NOT NULL"))
    listed = fleet_lists.select(
        fleet_number(F.col("bus_number")).alias("bus_id"),
        _depot(F.regexp_extract("list_file", r"(?s)^fleet_(.*)\.csv\z", 1)).alias("depot_code")).where(
        "bus_id IS NOT NULL AND depot_code IS NOT NULL").distinct()
    depots = listed.groupBy("bus_id").agg(F.sort_array(F.collect_set("depot_code")).alias("listed_depots"))
    return (logged.join(listed, ["bus_id", "depot_code"], "left_anti").groupBy("bus_id", "depot_code").agg(
                F.countDistinct("log_date").alias("log_days"), F.min("log_date").alias("first_day"),
                F.max("log_date").alias("last_day"))
            .join(depots, "bus_id", "left")
            .withColumn("listed_depots", F.coalesce("listed_depots", F.array().cast("array<string>")))
            .select("bus_id", "depot_code", "log_days", "first_day", "last_day", "listed_depots"))


def recover_missed_shifts(spark: SparkSession, folder: str, out: str | None = None,
                          lookback_days: int = 1) -> DataFrame:
    """Curate the driving that ``curate_logs`` misses and write its CSV files; returns the curated rows.

    Missed are overnight shifts begun up to ``lookback_days`` before a file's
    dates, and buses whose number has more than four digits.  The rows and
    files go to a new folder below ``out``, which may be the output folder of
    ``curate_logs``: its files of the same log and operator stay as they are.
    """
    run = curation_run(spark, folder)
    missed = CurationRun(run.files, run.rosters, run.depots, run.rules)
    missed.pairs = missed_shifts(run.file_buses, run.dates, run.shifts, lookback_days)
    target = fresh_subdir(spark, "recovered", out)
    missed.curated.write.parquet(os.path.join(target, "table"))
    rows = spark.read.parquet(os.path.join(target, "table"))
    run_write(curated_files(rows, os.path.join(target, "curated")))
    return rows


def missing_shift_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Rostered shifts of which no landed log shows a single second, with the archives that could fill the hole."""
    run = curation_run(spark, folder)
    return shifts_without_logs(run.shifts, run.per_second, run.file_buses, archive_catalog(read_table(spark, folder, "log_archives")))


def shifts_without_logs(shifts: DataFrame, per_second: DataFrame, file_buses: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ``shifts`` in which no logged second of their bus lies, and ``archives``: paths of that bus on their dates.

    Logged seconds are reduced to the first and last of each bus and minute
    before they meet the shifts, hour by hour.  As shifts begin and end on whole
    minutes, these two say whether a minute has a second inside the shift.
    """
    def hour(ts):
        return F.floor(micros(ts) / 3_600_000_000)

    buses = file_buses.where("bus_regex IS NOT NULL").select("source_file", F.col("bus_regex").alias("bus_id"))
    minutes = (per_second.select("source_file", "ts").join(buses, "source_file")
               .groupBy("bus_id", hour(F.col("ts")).alias("hour"), F.floor(micros(F.col("ts")) / 60_000_000).alias("minute"))
               .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    timed = shifts.where("po IS NOT NULL AND pi IS NOT NULL")
    hours = timed.where("po <= pi").withColumn("hour", F.explode(F.sequence(hour(F.col("po")), hour(F.col("pi")))))
    logged = hours.join(minutes, (hours.bus_id == minutes.bus_id) & (hours.hour == minutes.hour)
                        & (minutes["last"] >= hours.po) & (minutes["first"] <= hours.pi), "left_semi").select("shift_id")
    missing = timed.join(logged, "shift_id", "left_anti")
    days = missing.select("shift_id", "bus_id", F.explode(F.array_distinct(F.array(
        F.to_date("po"), F.to_date("pi")))).alias("log_date"))
    found = (days.join(catalog.select("bus_id", "log_date", "path"), ["bus_id", "log_date"]).groupBy("shift_id")
             .agg(F.array_sort(F.collect_list("path")).alias("archives")))
    return missing.join(found, "shift_id", "left").select(
        *SHIFT_COLUMNS, F.coalesce("archives", F.array().cast("array<string>")).alias("archives"))
