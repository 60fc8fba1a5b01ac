"""Who answers for a bus while two operators' shifts on it overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.timecols import micros
from fleetspark.plans.curated import harsh_onsets
from fleetspark.plans.curation import CurationRun
from fleetspark.tables import read_table


def shift_handovers(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds that two operators' shifts of one bus both cover, and whom harsh events there belong to.

    Relief shifts have ids of their own, which may repeat those of the daily
    rosters; they are counted below zero here.
    """
    relief = read_table(spark, folder, "relief_rosters").withColumn("roster_row_id", -F.col("roster_row_id") - 1)
    run = CurationRun(read_table(spark, folder, "log_files"), read_table(spark, folder, "rosters").unionByName(relief),
                      read_table(spark, folder, "depots"))
    return shared_seconds(run.tagged.join(run.shifts.select("shift_id", "po"), "shift_id"), harsh_onsets(run.curated))


def shared_seconds(covered: DataFrame, onsets: DataFrame) -> DataFrame:
    """``source_file, ts, bus_id, operators, owner, event, charged`` of seconds in shifts of several operators.

    ``covered`` has one row per second and covering shift (``operator, po``).
    The owner is who took the bus over last: the latest ``po`` before the
    second, then the smallest operator.  ``charged`` are the operators for whom
    ``onsets`` reports the event.
    """
    begun = F.when(F.col("po") < F.col("ts"), F.struct((-micros(F.col("po"))).alias("age"), "operator"))
    seconds = (covered.groupBy("source_file", "ts").agg(
        F.min("bus_id").alias("bus_id"), F.array_sort(F.collect_set("operator")).alias("operators"),
        F.min(begun)["operator"].alias("owner")).where(F.size("operators") > 1))
    events = onsets.groupBy("source_file", "ts", "event").agg(F.array_sort(F.collect_set("operator")).alias("charged"))
    first = events.groupBy("source_file", "ts").agg(F.min(F.struct("event", "charged")).alias("e"))  # acceleration wins
    return seconds.join(first, ["source_file", "ts"], "left").select(
        "source_file", "ts", "bus_id", "operators", F.coalesce("owner", F.col("operators")[0]).alias("owner"), "e.event",
        F.coalesce("e.charged", F.array().cast("array<string>")).alias("charged"))
