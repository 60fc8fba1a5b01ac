"""Reports for operator coaching: scores per shift, trend since the last exports, and the records around an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.numeric import round_even
from fleetspark.functions.timecols import add_seconds, micros
from fleetspark.operators.enrich import event_labels
from fleetspark.operators.risk import CONDITIONS, adjusted_risks, driven_conditions
from fleetspark.plans.inputs import curation_run
from fleetspark.session import stored
from fleetspark.sources.curated import curated_scan, newest_versions, typed
from fleetspark.tables import read_table

HOUR = 3600


def operator_shift_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator and shift: harsh events per hour driven and per mile."""
    run = curation_run(spark, folder)
    return shift_scores(run.curated, run.file_buses, run.shifts)


def single_seconds(curated: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """``shift_id`` and ``columns`` of each second of a shift once, from the log file that comes first by name, then path."""
    return (curated.join(files.select("source_file", "file_name"), "source_file")
            .groupBy("shift_id", "datetime").agg(
                F.min_by(F.struct(*columns), F.struct("file_name", "source_file")).alias("row")).select("shift_id", "row.*"))


def shift_scores(curated: DataFrame, files: DataFrame, shifts: DataFrame) -> DataFrame:
    """Score every shift that has curated rows.

    Several log files can hold the same second of a shift (a log sent again,
    or overlapping logs).  The file that comes first by name, then by path,
    speaks for that second, so sending a log again changes no score.
    """
    seconds = single_seconds(curated, files, "speed", "harsh_acceleration_unique", "harsh_braking_unique")
    scores = seconds.groupBy("shift_id").agg(
        (F.count_if(F.col("speed") > 0) / HOUR).alias("driven_hours"), (F.sum("speed") / HOUR).alias("miles"),
        F.count_if("harsh_acceleration_unique").alias("harsh_accelerations"),
        F.count_if("harsh_braking_unique").alias("harsh_brakings"))
    events = F.col("harsh_accelerations") + F.col("harsh_brakings")
    return scores.join(shifts, "shift_id").select(
        "shift_id", "operator", "service_date", "bus_id", "route", "depot_code", "driven_hours", "miles",
        "harsh_accelerations", "harsh_brakings", F.try_divide(events, F.col("driven_hours")).alias("events_per_hour"),
        F.try_divide(events, F.col("miles")).alias("events_per_mile"))


def operator_event_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator: harsh events per hour driven in the earlier exports and in the logs curated now."""
    earlier = curated_scan(newest_versions(read_table(spark, folder, "curated_files")))
    current = curation_run(spark, folder).curated
    return event_trend(earlier, current.withColumn("operator", typed(F.col("operator"), "operator")))


def _event_rates(curated: DataFrame, side: str) -> DataFrame:
    """Hours driven and event seconds per operator; rows of one operator and second count once."""
    event = F.col("harsh_acceleration_unique") | F.col("harsh_braking_unique")
    seconds = (curated.where("operator IS NOT NULL AND datetime IS NOT NULL").groupBy("operator", "datetime")
               .agg(F.max(F.col("speed") > 0).alias("driven"), F.max(event).alias("event")))
    return seconds.groupBy("operator").agg((F.count_if("driven") / HOUR).alias(f"{side}_hours"),
                                           F.count_if("event").alias(f"{side}_events"))


def event_trend(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two sets of curated rows by operator.

    Earlier rows without event flags (the narrow export layout) say nothing
    about events and are left out.
    """
    flagged = earlier.where("harsh_acceleration_unique IS NOT NULL AND harsh_braking_unique IS NOT NULL")
    both = _event_rates(flagged, "earlier").join(_event_rates(current, "current"), "operator", "full").na.fill(0)
    rates = {f"{side}_rate": F.try_divide(F.col(f"{side}_events"), F.col(f"{side}_hours"))
             for side in ("earlier", "current")}
    return both.withColumns(rates).select(
        "operator", "earlier_hours", "earlier_events", "earlier_rate", "current_hours", "current_events",
        "current_rate", (F.col("current_rate") - F.col("earlier_rate")).alias("change"))


def harsh_event_evidence(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Every log record from ``seconds`` before to ``seconds`` after each harsh event, and whether curation used it.

    The cleaned traces are stored once: both the events and the used records come from them.
    """
    run = curation_run(spark, folder)
    cleaned = stored(event_labels(run.cleaned).select(
        "source_file", "shift_id", "ts", "line_no", "operator", "bus_id", F.col("map_grouping_unique").alias("event")))
    return event_evidence(cleaned, run.timed, seconds)


def event_evidence(cleaned: DataFrame, records: DataFrame, seconds: int = 10) -> DataFrame:
    """Join labelled trace rows with the timed records around their events.

    Records meet events on the file and a stretch of time about as long as the
    span asked for, so a long log with many events is never paired row by row.
    """
    width = max(2 * seconds, 1) * 1_000_000

    def stretch(ts):
        return F.floor(micros(ts) / F.lit(width))

    events = (cleaned.where(F.col("event") != config.LABEL_NONE)
              .select("source_file", "shift_id", F.col("ts").alias("onset_ts"), "event", "operator", "bus_id",
                      add_seconds(F.col("ts"), F.lit(-seconds)).alias("__from"),
                      add_seconds(F.col("ts"), F.lit(seconds)).alias("__to"))
              .withColumn("__stretch", F.explode(F.sequence(stretch(F.col("__from")), stretch(F.col("__to"))))))
    near = (records.select("source_file", "line_no", "ts", "lat", "long", "heading", "speed",
                           stretch(F.col("ts")).alias("__stretch")).join(events, ["source_file", "__stretch"])
            .where(F.col("ts").between(F.col("__from"), F.col("__to"))))
    used = cleaned.select("source_file", "shift_id", "line_no", F.lit(True).alias("__used"))
    return near.join(used, ["source_file", "shift_id", "line_no"], "left").select(
        "source_file", "shift_id", "onset_ts", "line_no", "event", "operator", "bus_id", F.col("ts").alias("record_ts"),
        "lat", "long", "heading", round_even(F.col("speed") * F.lit(config.FT_PER_S_TO_MPH), 9).alias("speed_mph"),
        F.coalesce("__used", F.lit(False)).alias("used"))


def adjusted_operator_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Harsh event rate of each operator, freed of the effects of route, depot and hour of day."""
    run = curation_run(spark, folder)
    moving = run.curated.where("speed > 0").withColumn(
        "event", F.col("harsh_acceleration_unique") | F.col("harsh_braking_unique"))
    return adjusted_risks(driven_conditions(single_seconds(moving, run.file_buses, "operator", *CONDITIONS, "event")))
