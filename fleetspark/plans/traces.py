"""Queries over shift traces: cleaners, measurements, flags and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import cleaning, courses, drift, enrich, fusion, motion
from fleetspark.plans.curation import CLEAN_COLUMNS, TRACE_COLUMNS
from fleetspark.plans.inputs import curation_run
from fleetspark.session import stored

KEY = ("source_file", "shift_id", "ts")


def drop_false_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Traces without zero-speed stretches during which the position kept moving."""
    return curation_run(spark, folder).false_zeros_removed.select(*TRACE_COLUMNS)


def drop_short_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Traces without isolated one- or two-row zero-speed runs."""
    return curation_run(spark, folder).short_zeros_removed.select(*TRACE_COLUMNS)


def kinematics(spark: SparkSession, folder: str) -> DataFrame:
    """Acceleration and g-force from reported speed."""
    run = curation_run(spark, folder)
    return motion.kinematics(run.short_zeros_removed, run.rules).select(
        *KEY, "speed_mph", "acceleration", "g_force", "g_force_g")


def haversine_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle speed between consecutive fixes."""
    return motion.haversine_speed(curation_run(spark, folder).short_zeros_removed).select(*KEY, "haversine")


def vincenty_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Ellipsoidal geodesic speed between consecutive fixes."""
    run = curation_run(spark, folder)
    return motion.vincenty_speed(run.short_zeros_removed, run.rules.vincenty_iterations).select(*KEY, "vincenty")


def gps_kinematics(spark: SparkSession, folder: str) -> DataFrame:
    """GPS speed and the acceleration measured from it."""
    return curation_run(spark, folder).measured.select(
        *KEY, "gps_speed", "gps_acceleration", "gps_g_force", "gps_g_force_g")


def harsh_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where both sensors show harsh acceleration."""
    return curation_run(spark, folder).measured.select(*KEY, "harsh_acceleration")


def harsh_braking(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where both sensors show harsh braking while moving."""
    return curation_run(spark, folder).measured.select(*KEY, "harsh_braking")


def event_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """First rows of harsh acceleration and harsh braking runs."""
    return curation_run(spark, folder).measured.select(*KEY, "harsh_acceleration_unique", "harsh_braking_unique")


def drop_speed_spikes_gated(spark: SparkSession, folder: str) -> DataFrame:
    """First cleaning pass: spikes around harsh-flagged jumps removed."""
    run = curation_run(spark, folder)
    return cleaning.drop_speed_spikes(run.measured, gated=True).select(*TRACE_COLUMNS)


def drop_speed_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Second cleaning pass: spikes around any jump removed."""
    return cleaning.drop_speed_spikes(curation_run(spark, folder).short_zeros_removed, gated=False)


def drop_stale_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Traces without the repeat of a fix reported exactly twice."""
    return cleaning.drop_stale_fixes(curation_run(spark, folder).short_zeros_removed)


def drop_gps_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Traces without harsh-flagged rows of implausible GPS speed."""
    return cleaning.drop_gps_outliers(curation_run(spark, folder).measured).select(*TRACE_COLUMNS)


def clean_and_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned traces with final measurements and harsh events."""
    return curation_run(spark, folder).cleaned.select(*CLEAN_COLUMNS)


def event_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Harsh event labels of the measured rows, for flags and onsets."""
    return enrich.event_labels(curation_run(spark, folder).measured).select(*KEY, "map_grouping", "map_grouping_unique")


def hour_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Hour bucket and hour of day of each trace row."""
    return enrich.hour_buckets(curation_run(spark, folder).traces).select(*KEY, "datetime_hour", "hour_of_day")


def speed_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Older rule: rows within the speed cap of their bus class."""
    run = curation_run(spark, folder)
    return motion.speed_cap(motion.kinematics(run.short_zeros_removed, run.rules)).select(
        *KEY, "bus_id", "speed_mph")


def fused_speed(spark: SparkSession, folder: str) -> DataFrame:
    """The best estimate of speed from sensor and GPS, and which of the two is faulty."""
    return fusion.fused_speed(curation_run(spark, folder).forward)


def sensor_change_points(spark: SparkSession, folder: str, penalty: float = 0.001) -> DataFrame:
    """Days on which a bus's speed sensor began to read differently against GPS."""
    return drift.change_points(drift.sensor_ratios(curation_run(spark, folder).curated), penalty)


def trip_detours(spark: SparkSession, folder: str, limit_m: float = 300.0) -> DataFrame:
    """Trips whose course departs from all usual paths of their route."""
    trips = stored(courses.courses(courses.with_trips(curation_run(spark, folder).short_zeros_removed)))
    return courses.detours(trips, courses.learned_paths(trips), limit_m)


def route_path_match(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the paths learned for its route a bus followed, second by second."""
    rows = stored(courses.with_trips(curation_run(spark, folder).short_zeros_removed))
    trips = stored(courses.courses(rows))
    return courses.matched_paths(rows, trips, courses.learned_paths(trips))
