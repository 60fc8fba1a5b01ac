"""Operators who are rostered on several buses at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(shifts: DataFrame) -> DataFrame:
    """``operator, bus_id, since, until``: shifts of one operator on one bus, joined where they overlap or touch."""
    order = Window.partitionBy("operator", "bus_id").orderBy("po", "pi")
    earlier_end = F.max("pi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("po") > earlier_end, F.lit(True)).cast("int")
    return (shifts.where("operator IS NOT NULL AND bus_id IS NOT NULL AND po < pi").withColumn("new", new)
            .withColumn("number", F.sum("new").over(order)).groupBy("operator", "bus_id", "number")
            .agg(F.min("po").alias("since"), F.max("pi").alias("until")).drop("number"))


def double_bookings(shifts: DataFrame) -> DataFrame:
    """``operator, start_ts, end_ts, buses, most_buses``: stretches in which an operator has shifts on two buses or more.

    A shift lasts up to, but not including, its ``pi``.  The ends of all
    intervals are counted up and down in the order of time, so shifts are never
    compared in pairs.
    """
    booked = merged_intervals(shifts)
    ends = booked.select("operator", F.col("since").alias("ts"), F.lit(1).alias("step")).unionByName(
        booked.select("operator", F.col("until").alias("ts"), F.lit(-1).alias("step")))
    order = Window.partitionBy("operator").orderBy("ts")
    moments = (ends.groupBy("operator", "ts").agg(F.sum("step").alias("step"))
               .withColumn("now", F.sum("step").over(order)).withColumn("before", F.col("now") - F.col("step"))
               .where("now >= 2 OR before >= 2")
               .withColumn("number", F.count_if(F.col("before") < 2).over(order)))
    stretches = moments.groupBy("operator", "number").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.max("now").cast("int").alias("most_buses"))
    return (stretches.join(booked, "operator").where("since < end_ts AND until > start_ts")
            .groupBy("operator", "start_ts", "end_ts", "most_buses").agg(F.array_sort(F.collect_set("bus_id")).alias("buses"))
            .select("operator", "start_ts", "end_ts", "buses", "most_buses"))


# Reference statement (DuckDB, over a view ``shifts`` of distinct roster shifts) of what ``double_bookings`` returns:
# every stretch between two neighbouring shift ends is judged by itself.
DOUBLE_BOOKINGS_SQL = """
WITH valid AS (SELECT operator, bus_id, po, pi FROM shifts WHERE operator IS NOT NULL AND bus_id IS NOT NULL AND po < pi),
ends AS (SELECT operator, po AS ts FROM valid UNION SELECT operator, pi FROM valid),
pieces AS (SELECT operator, ts AS since, lead(ts) OVER (PARTITION BY operator ORDER BY ts) AS until FROM ends),
counted AS (
  SELECT p.operator, p.since, p.until, list(DISTINCT v.bus_id) AS on_buses
  FROM pieces p JOIN valid v ON v.operator = p.operator AND v.po <= p.since AND v.pi >= p.until
  GROUP BY ALL HAVING count(DISTINCT v.bus_id) >= 2),
marked AS (
  SELECT *, coalesce(since <> lag(until) OVER (PARTITION BY operator ORDER BY since), true) AS new FROM counted),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY operator ORDER BY since) AS number FROM marked)
SELECT operator, min(since) AS start_ts, max(until) AS end_ts,
       list_sort(list_distinct(flatten(list(on_buses)))) AS buses, CAST(max(len(on_buses)) AS INTEGER) AS most_buses
FROM numbered GROUP BY operator, number
"""
