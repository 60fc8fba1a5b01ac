"""Coaching reports over hand-worked rows."""

import datetime as dt

from fleetspark.plans.coaching import event_evidence, event_trend, shift_scores

T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_a_second_held_by_two_logs_counts_once(spark):
    rows = [("day1/a", 1, at(0), 36.0, True, False), ("day2/a", 1, at(0), 99.0, True, True),
            ("day1/a", 1, at(1), 0.0, False, True), ("day1/a", 2, at(0), 0.0, False, False)]
    curated = spark.createDataFrame(rows, "source_file string, shift_id long, datetime timestamp_ntz, speed double, "
                                          "harsh_acceleration_unique boolean, harsh_braking_unique boolean")
    files = spark.createDataFrame([("day1/a", "a"), ("day2/a", "a")], "source_file string, file_name string")
    shifts = spark.createDataFrame([(i, "7", T0.date(), 1000, "R", "CT") for i in (1, 2, 3)],
                                   "shift_id long, operator string, service_date date, bus_id int, route string, "
                                   "depot_code string")
    got = {r.shift_id: tuple(r)[6:] for r in shift_scores(curated, files, shifts).collect()}
    assert got == {1: (1 / 3600, 0.01, 1, 1, 7200.0, 200.0), 2: (0.0, 0.0, 0, 0, None, None)}


def test_trend_compares_rates_and_ignores_repeats(spark):
    schema = ("operator int, datetime timestamp_ntz, speed double, harsh_acceleration_unique boolean, "
              "harsh_braking_unique boolean")
    earlier = spark.createDataFrame(
        [(1, at(0), 5.0, True, False)] * 2 + [(1, at(1), 5.0, False, False), (1, at(2), 5.0, None, None),
                                              (None, at(0), 5.0, True, True), (2, at(0), 0.0, True, False)], schema)
    current = spark.createDataFrame([(1, at(9), 5.0, False, False), (3, at(9), 5.0, False, True)], schema)
    got = {r.operator: tuple(r)[1:] for r in event_trend(earlier, current).collect()}
    hour = 1 / 3600
    assert got == {1: (2 * hour, 1, 1800.0, hour, 0, 0.0, -1800.0), 2: (0.0, 1, None, 0.0, 0, None, None),
                   3: (0.0, 0, None, hour, 1, 3600.0, None)}


def test_evidence_takes_both_ends_and_repeats_records_near_two_events(spark):
    cleaned = spark.createDataFrame(
        [("f", 1, at(20), 3, "7", 1000, "Harsh Braking"), ("f", 1, at(25), 4, "7", 1000, "Harsh Acceleration"),
         ("f", 1, at(10), 2, "7", 1000, "None")],
        "source_file string, shift_id long, ts timestamp_ntz, line_no long, operator string, bus_id int, event string")
    half = dt.timedelta(milliseconds=500)
    records = spark.createDataFrame(
        [("f", 1, at(10) - half), ("f", 2, at(10)), ("f", 3, at(20)), ("f", 4, at(25)), ("f", 5, at(30)),
         ("f", 6, at(30) + half), ("g", 7, at(20))], "source_file string, line_no long, ts timestamp_ntz").selectExpr(
        "*", "1D AS lat", "2D AS long", "3D AS heading", "22D AS speed")
    got = event_evidence(cleaned, records, 10).collect()
    near = {(start, line): used for start, lines in ((20, (2, 3, 4, 5)), (25, (3, 4, 5, 6)))
            for line in lines for used in [line in (2, 3, 4)]}
    assert {((r.onset_ts - T0).seconds, r.line_no): r.used for r in got} == near and len(got) == len(near)
    assert {r.speed_mph for r in got} == {15.0}
    assert len(event_evidence(cleaned, records, 0).collect()) == 2
