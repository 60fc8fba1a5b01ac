"""Driver-safety and data-health reports built on the curation stages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.geo import haversine_m
from fleetspark.operators.ranking import ordered_position
from fleetspark.operators.roster import bus_number
from fleetspark.plans.curated import harsh_onsets
from fleetspark.plans.inputs import curation_run
from fleetspark.sources.logs import line_count


def operator_harsh_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator and day: observed seconds, harsh event counts and top speed."""
    cur = curation_run(spark, folder).curated
    return cur.groupBy("operator", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("observed_rows"),
        F.count_if("harsh_acceleration_unique").alias("harsh_acceleration_events"),
        F.count_if("harsh_braking_unique").alias("harsh_braking_events"),
        F.max("speed").alias("max_speed"))


def depot_hour_harsh_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Harsh event onsets by division, depot and hour of day."""
    cur = curation_run(spark, folder).curated
    return cur.groupBy("division", F.col("utsdepot").alias("depot_code"),
                       F.col("hour_of_the_day").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("map_grouping_unique") == config.LABEL_ACCELERATION).alias("acceleration_onsets"),
        F.count_if(F.col("map_grouping_unique") == config.LABEL_BRAKING).alias("braking_onsets"))


def harsh_hotspots(spark: SparkSession, folder: str, cell_deg: float = 0.001) -> DataFrame:
    """Grid cells where harsh events start, by event type, ranked by onsets within each type."""
    return ranked_cells(harsh_onsets(curation_run(spark, folder).curated), cell_deg)


def ranked_cells(onsets: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Count event onsets by grid cell and rank the cells of each event, most onsets first."""
    cells = onsets.select(F.floor(F.col("lat") / cell_deg).cast("bigint").alias("cell_lat"),
                          F.floor(F.col("long") / cell_deg).cast("bigint").alias("cell_long"),
                          "event", "bus_id", "operator")
    counts = cells.groupBy("cell_lat", "cell_long", "event").agg(
        F.count(F.lit(1)).alias("onsets"), F.countDistinct("bus_id").alias("buses"),
        F.countDistinct("operator").alias("operators"))
    return ordered_position(counts, [F.col("onsets").desc(), F.col("cell_lat"), F.col("cell_long")],
                            group=["event"], out="rank").select(
        "cell_lat", "cell_long", "event", "onsets", "buses", "operators", "rank")


def shift_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace after cleaning: rows, time span and great-circle miles driven."""
    cleaned = curation_run(spark, folder).cleaned
    w = Window.partitionBy("source_file", "shift_id").orderBy("ts")
    step = haversine_m(F.lag("lat").over(w), F.lag("long").over(w), F.col("lat"), F.col("long")) / F.lit(config.MILE_M)
    return (cleaned.withColumn("__miles", F.coalesce(step, F.lit(0.0)))
            .groupBy("source_file", "shift_id").agg(
                F.first("bus_id").alias("bus_id"), F.first("operator").alias("operator"),
                F.count(F.lit(1)).alias("row_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.sum("__miles").alias("miles")))


def sensor_fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: trace rows removed by each cleaning stage, and rows left."""
    run = replace(curation_run(spark, folder), checkpoint=True)
    stages = [("traced", run.traces), ("forward", run.forward), ("false_zero", run.false_zeros_removed),
              ("short_zero", run.short_zeros_removed), ("final", run.cleaned)]
    counts = None
    for name, df in stages:
        c = df.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
        counts = c if counts is None else counts.join(c, "source_file", "left")
    counts = counts.na.fill(0)
    buses = run.file_buses.select("source_file", F.col("bus_slice").alias("bus_id"))
    return counts.join(buses, "source_file", "left").select(
        "source_file", "bus_id", F.col("traced").alias("traced_rows"),
        (F.col("traced") - F.col("forward")).alias("first_rows"),
        (F.col("forward") - F.col("false_zero")).alias("false_zero_rows"),
        (F.col("false_zero") - F.col("short_zero")).alias("short_zero_rows"),
        (F.col("short_zero") - F.col("final")).alias("cleaned_rows"),
        F.col("final").alias("final_rows"))


def route_speed_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of moving speed per route (mergeable sketches)."""
    cur = curation_run(spark, folder).curated.where(F.col("speed") > 0)
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return cur.groupBy("route").agg(F.count(F.lit(1)).alias("moving_rows"), q.alias("__q")).select(
        "route", "moving_rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def fleet_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per bus and day: landed files and lines, roster presence and curated rows."""
    run = curation_run(spark, folder)
    files = run.dates.join(run.file_buses.select("source_file", F.col("bus_slice").alias("bus_id")), "source_file")
    lines = run.files.groupBy(F.col("path").alias("source_file")).agg(F.sum(line_count(F.col("content"))).alias("__lines"))
    curated = run.curated.groupBy("source_file", F.to_date("datetime").alias("log_date")).agg(
        F.count(F.lit(1)).alias("__cur"))
    per_file = (files.join(lines, "source_file", "left").join(curated, ["source_file", "log_date"], "left"))
    agg = per_file.groupBy("bus_id", "log_date").agg(
        F.countDistinct("source_file").alias("files"),
        F.coalesce(F.sum("__lines"), F.lit(0)).cast("bigint").alias("raw_lines"),
        F.coalesce(F.sum("__cur"), F.lit(0)).cast("bigint").alias("curated_rows"))
    rostered = (run.roster.select(bus_number(F.col("bus")).alias("__bus"), F.col("service_date").alias("__day"))
                .where("__bus IS NOT NULL").distinct())
    cond = (agg.bus_id == rostered.__bus) & (agg.log_date == rostered.__day)
    return agg.join(rostered, cond, "left").select(
        "bus_id", "log_date", "files", "raw_lines", F.col("__bus").isNotNull().alias("rostered"), "curated_rows")
