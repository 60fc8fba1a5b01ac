"""Overlapping shifts and shifts without logs, on hand-worked rows."""

import datetime as dt

from fleetspark.plans.coverage import shifts_without_logs
from fleetspark.plans.handovers import shared_seconds

T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_the_last_to_take_over_owns_the_second(spark):
    covered = [("f", at(5), 7, "b", at(0)), ("f", at(5), 7, "a", at(3)), ("f", at(5), 7, "c", at(5)),  # c only begins now
               ("f", at(6), 7, "b", at(0)), ("f", at(6), 7, "b", at(1)),  # one operator twice
               ("f", at(7), 7, "z", at(7)), ("f", at(7), 7, "y", at(7)),  # all begin
               ("f", at(8), 7, "b", at(0)), ("f", at(8), 7, "a", at(0))]
    onsets = [("f", at(5), "Harsh Braking", "b"), ("f", at(5), "Harsh Acceleration", "c"),
              ("f", at(5), "Harsh Acceleration", "a"), ("f", at(8), "Harsh Braking", "b"), ("g", at(7), "Harsh Braking", "y")]
    got = shared_seconds(
        spark.createDataFrame(covered, "source_file string, ts timestamp_ntz, bus_id int, operator string, po timestamp_ntz"),
        spark.createDataFrame(onsets, "source_file string, ts timestamp_ntz, event string, operator string"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (at(5), 7, ["a", "b", "c"], "a", "Harsh Acceleration", ["a", "c"]),
        (at(7), 7, ["y", "z"], "y", None, []),
        (at(8), 7, ["a", "b"], "a", "Harsh Braking", ["b"])]


def test_shifts_without_a_logged_second(spark):
    day = T0.date()
    shifts = [(1, 5, day, "o", "r", "d", at(0), at(60)), (2, 5, day, "o", "r", "d", at(61), at(70)),
              (3, 5, day, "o", "r", "d", at(70), at(90)), (4, 6, day, "o", "r", "d", at(0), at(60)),
              (5, 5, day, "o", "r", "d", None, at(60)), (6, 5, day, "o", "r", "d", at(90), at(15 * 60))]
    seconds = [("f", at(60)), ("f", at(70, 1)), ("g", at(30))]
    files = [("f", 5), ("g", None)]
    catalog = [(5, day, "b"), (5, day, "a"), (5, day + dt.timedelta(days=1), "c"), (6, day + dt.timedelta(days=1), "d")]
    got = shifts_without_logs(
        spark.createDataFrame(shifts, "shift_id long, bus_id int, service_date date, operator string, route string, "
                                      "depot_code string, po timestamp_ntz, pi timestamp_ntz"),
        spark.createDataFrame(seconds, "source_file string, ts timestamp_ntz"),
        spark.createDataFrame(files, "source_file string, bus_regex long"),
        spark.createDataFrame(catalog, "bus_id long, log_date date, path string"))
    assert {r.shift_id: r.archives for r in got.collect()} == {2: ["a", "b"], 4: [], 6: ["a", "b", "c"]}
