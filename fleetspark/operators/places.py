"""Where events pile up, and who else was there: neighbours by distance, found through grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.cells import cell_of, cells_within
from fleetspark.functions.geo import haversine_m
from fleetspark.functions.timecols import micros
from fleetspark.operators.components import linked_groups
from fleetspark.session import stored


def _distance(other: str = "other") -> Column:
    return haversine_m(F.col("lat"), F.col("long"), F.col(f"{other}.lat"), F.col(f"{other}.long"))


def distinct_events(onsets: DataFrame) -> DataFrame:
    """One row per bus and time of ``onsets``, that of the smallest source file, then shift; needs a position."""
    return (onsets.where("lat IS NOT NULL AND long IS NOT NULL").groupBy("bus_id", "ts")
            .agg(F.min_by(F.struct("operator", "event", "lat", "long"), F.struct("source_file", "shift_id")).alias("e"))
            .select("bus_id", "ts", "e.*"))


def event_clusters(onsets: DataFrame, radius_m: float = 100.0, min_events: int = 3) -> DataFrame:
    """Clusters of events by density, whatever their shape; one row per cluster.

    An event with at least ``min_events`` events within ``radius_m``, itself
    included, is dense.  Dense events joined by steps of at most that radius
    are one cluster; another event belongs to the cluster of its nearest dense
    event within the radius, or to none.

    Cells are so small that all events of a cell are near each other.  A cell
    with enough events is therefore dense as a whole and is linked to other
    cells as one node.  Only events of emptier cells are compared one by one,
    so a stop with very many events costs in proportion to them.
    """
    size = radius_m / math.sqrt(2) * 0.999
    events = distinct_events(onsets).withColumn("cell", cell_of(F.col("lat"), F.col("long"), size))
    full = events.groupBy("cell").agg((F.count(F.lit(1)) >= min_events).alias("full"))
    events = stored(events.join(full, "cell"))
    around = F.explode(cells_within(F.col("lat"), F.col("long"), radius_m, size))

    def neighbours(of: DataFrame, among: DataFrame) -> DataFrame:
        other = among.select("cell", F.struct("lat", "long", "ts", "bus_id", F.col("cell").alias("cell")).alias("other"))
        return (of.select("ts", "bus_id", "lat", "long", around.alias("cell")).join(other, "cell")
                .withColumn("distance", _distance()).where(F.col("distance") <= radius_m))

    key = ["bus_id", "ts"]
    alone = events.where("NOT full")
    crowded = neighbours(alone, events).groupBy(*key).count().where(F.col("count") >= min_events).select(*key)
    dense = stored(events.where("full").unionByName(alone.join(crowded, key, "left_semi")))

    cells = dense.select("cell").distinct()
    steps = (dense.select("lat", "long", F.col("cell").alias("a"), around.alias("cell")).where("cell != a")
             .join(cells, "cell", "left_semi"))
    there = dense.select("cell", F.struct("lat", "long").alias("other"))
    links = steps.join(there, (steps["cell"] == there["cell"]) & (_distance() <= radius_m), "left_semi")
    groups = linked_groups(links.select("a", F.col("cell").alias("b")))

    edge = (neighbours(alone.join(crowded, key, "left_anti"), dense).groupBy(*key)
            .agg(F.min_by("other.cell", F.struct("distance", "other.ts", "other.bus_id")).alias("cell")))
    members = dense.select(*key, "cell").unionByName(edge).join(events.drop("cell", "full"), key)
    named = members.join(groups.withColumnRenamed("node", "cell"), "cell", "left")
    return named.groupBy(F.coalesce("component", "cell").alias("cluster")).agg(
        F.min(F.struct("ts", "bus_id")).alias("first"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == config.LABEL_ACCELERATION).alias("accelerations"),
        F.count_if(F.col("event") == config.LABEL_BRAKING).alias("brakings"),
        F.countDistinct("bus_id").alias("buses"), F.countDistinct("operator").alias("operators"),
        F.avg("lat").alias("lat"), F.avg("long").alias("long")).select(
        F.col("first.ts").alias("first_ts"), F.col("first.bus_id").alias("first_bus_id"), "events", "accelerations",
        "brakings", "buses", "operators", "lat", "long")


def near_buses(onsets: DataFrame, sightings: DataFrame, radius_m: float = 100.0, seconds: int = 5) -> DataFrame:
    """For each row of ``onsets``, the other buses at most ``radius_m`` and ``seconds`` away, with their closest sighting.

    Both inputs carry ``bus, ts, lat, long``; ``onsets`` also ``source_file,
    shift_id, event``.  Rows meet on a grid cell and a stretch of time, so a
    fleet's positions are never compared pair by pair.  Rows without a bus or a
    position are left out.
    """
    width = max(2 * seconds, 1) * 1_000_000

    def stretch(shift: int = 0) -> Column:
        return F.floor((micros(F.col("ts")) + shift * 1_000_000) / width)

    known = "bus IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL"
    seen = sightings.where(known).select(
        cell_of(F.col("lat"), F.col("long"), radius_m).alias("cell"), stretch().alias("stretch"),
        F.struct("bus", "ts", "lat", "long").alias("other"))
    asked = (onsets.where(known)
             .withColumn("cell", F.explode(cells_within(F.col("lat"), F.col("long"), radius_m, radius_m)))
             .withColumn("stretch", F.explode(F.sequence(stretch(-seconds), stretch(seconds)))))
    apart = F.abs(micros(F.col("other.ts")) - micros(F.col("ts")))
    return (asked.join(seen, ["cell", "stretch"]).where((F.col("other.bus") != F.col("bus")) & (apart <= seconds * 1_000_000))
            .withColumn("distance_m", _distance()).where(F.col("distance_m") <= radius_m)
            .groupBy("source_file", "shift_id", "ts", F.col("other.bus").alias("near_bus_id"))
            .agg(F.first("event").alias("event"), F.min(F.struct("distance_m", "other.ts")).alias("near"))
            .select("source_file", "shift_id", "ts", "near_bus_id", "event", F.col("near.ts").alias("near_ts"),
                    "near.distance_m"))
