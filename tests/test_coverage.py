"""Reports on gaps between logs, rosters and fleet lists, over hand-worked rows."""

import datetime as dt

from fleetspark.operators.roster import missed_shifts
from fleetspark.plans.coverage import fleet_drift, gaps_in_traces, unassigned_stretches

T0 = dt.datetime(2024, 4, 24, 23, 59, 0)
DAY = T0.date()
SHIFTS = ("shift_id long, bus_id int, service_date date, operator string, route string, depot_code string, "
          "po timestamp_ntz, pi timestamp_ntz")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def shift(number, bus, day=DAY, depot="CT", po=None, pi=None):
    return (number, bus, day, "7", "R", depot, po, pi)


def test_gaps_tell_silent_loggers_from_removed_rows(spark):
    per_second = spark.createDataFrame([("f", at(s)) for s in (0, 1, 2, 3, 9)], "source_file string, ts timestamp_ntz")
    curated = spark.createDataFrame([("f", n, at(s), "7", 1000) for n, s in ((1, 0), (1, 3), (1, 9), (2, 1), (2, 2))],
                                    "source_file string, shift_id long, datetime timestamp_ntz, operator string, "
                                    "bus_id int")
    got = sorted((r.shift_id, r.gap_start, r.gap_end, r.gap_seconds, r.logged_seconds, r.outage)
                 for r in gaps_in_traces(curated, per_second).collect())
    assert got == [(1, at(0), at(3), 3, 2, False), (1, at(3), at(9), 6, 0, True)]


def test_stretches_outside_all_shifts(spark):
    moving = [("f", at(s), 22.0) for s in (0, 50, 100, 130, 300)] + [("f", at(61), 0.0), ("g", at(0), 44.0)]
    per_second = spark.createDataFrame(moving, "source_file string, ts timestamp_ntz, speed double")
    buses = spark.createDataFrame([("f", 881234), ("g", None)], "source_file string, bus_regex long")
    shifts = spark.createDataFrame([shift(1, 881234, po=at(90), pi=at(100)), shift(2, 881234, po=at(0))], SHIFTS)
    got = sorted(tuple(r) for r in unassigned_stretches(per_second, buses, shifts).collect())
    assert got == [("f", at(0), at(50), 881234, 2, 15.0, True), ("f", at(130), at(130), 881234, 1, 15.0, False),
                   ("f", at(300), at(300), 881234, 1, 15.0, False), ("g", at(0), at(0), None, 1, 30.0, False)]


def test_buses_at_depots_that_do_not_list_them(spark):
    buses = spark.createDataFrame([("f", 1000), ("again", 1000), ("g", 2000)], "source_file string, bus_regex long")
    dates = spark.createDataFrame([(f, DAY) for f in ("f", "again", "g")], "source_file string, log_date date")
    shifts = spark.createDataFrame([shift(1, 1000, depot=" ct"), shift(2, 1000, depot="SB"), shift(3, 1000, depot=" "),
                                    shift(4, 2000, depot="XX")], SHIFTS)
    lists = spark.createDataFrame([("fleet_sb.csv", " 01000"), ("fleet_MT.csv", "1000"), ("fleet_CT.csv", "1000\n"),
                                   ("other_CT.csv", "1000")], "list_file string, bus_number string")
    got = sorted(tuple(r) for r in fleet_drift(buses, dates, shifts, lists).collect())
    assert got == [(1000, "CT", 1, DAY, DAY, ["MT", "SB"]), (2000, "XX", 1, DAY, DAY, [])]


def test_shifts_missed_by_day_or_bus_number(spark):
    eve = DAY - dt.timedelta(days=1)
    buses = spark.createDataFrame([("f", 1000, 1000), ("g", 8123, 881234)],
                                  "source_file string, bus_slice int, bus_regex long")
    dates = spark.createDataFrame([("f", DAY), ("g", DAY)], "source_file string, log_date date")
    shifts = spark.createDataFrame([shift(1, 1000), shift(2, 1000, eve), shift(3, 881234), shift(4, 8123),
                                    shift(5, 881234, eve - dt.timedelta(days=1))], SHIFTS)

    def pairs(days):
        return sorted((r.source_file, r.shift_id) for r in missed_shifts(buses, dates, shifts, days).collect())

    assert pairs(0) == [("g", 3)]
    assert pairs(1) == [("f", 2), ("g", 3)]
    assert pairs(2) == [("f", 2), ("g", 3), ("g", 5)]
