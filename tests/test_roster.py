"""Roster cleaning, shift times, shifts and the interval join."""

import datetime as dt

from fleetspark.operators import roster
from fleetspark.sources.rosters import roster_scan

COLS = ("roster_row_id long, roster_file string, row_no long, bus string, operator string, route string, "
        "uts_depot string, scheduled_po string, scheduled_pi string, actual_po string, actual_pi string, "
        "unscheduled_po string, po_depot string")


def rosters(spark, rows):
    return spark.createDataFrame(rows, COLS)


def row(i, bus="1000", op="100001", route="C1", depot="CT", po="22:30", pi="1:15", x=None, file="roster_2024-04-24.csv"):
    return (i, file, i, bus, op, route, depot, po, pi, po, pi, x, None)


def test_scan_and_clean(spark):
    df = rosters(spark, [row(1), row(2, op="*"), row(3, route=None), row(4, x="X"), row(5, route=""),
                         row(6, file="other.csv"), row(7, op=None), row(8, x="x")])
    scanned = roster_scan(df)
    assert sorted(r.roster_row_id for r in scanned.collect()) == [1, 2, 3, 4, 5, 7, 8]
    assert sorted(r.roster_row_id for r in roster.roster_clean(scanned).collect()) == [1, 8]


def test_shift_times_rollover(spark):
    df = roster.shift_times(roster_scan(rosters(spark, [row(1), row(2, po="6:00", pi="06:00"),
                                                        row(3, po="25:70", pi="7:00")])))
    got = {r.roster_row_id: (r.actual_po_ts, r.actual_pi_ts) for r in df.collect()}
    assert got[1] == (dt.datetime(2024, 4, 24, 22, 30), dt.datetime(2024, 4, 25, 1, 15))
    assert got[2] == (dt.datetime(2024, 4, 24, 6, 0), dt.datetime(2024, 4, 24, 6, 0))
    assert got[3] == (None, dt.datetime(2024, 4, 24, 7, 0))


def test_shifts_and_handover(spark):
    df = rosters(spark, [row(1, bus=" 1000 ", po="8:00", pi="9:00"), row(2, po="8:00", pi="9:00"),
                         row(3, op="100002", po="9:00", pi="10:00"), row(4, bus="", po="8:00", pi="9:00")])
    shifts = roster.roster_shifts(roster.shift_times(roster.roster_clean(roster_scan(df))))
    assert sorted(r.shift_id for r in shifts.collect()) == [1, 3]
    files = spark.createDataFrame([("f", 1000)], "source_file string, bus_slice int")
    dates = spark.createDataFrame([("f", dt.date(2024, 4, 24))], "source_file string, log_date date")
    fs = roster.roster_for_logs(files, dates, shifts)
    recs = spark.createDataFrame(
        [("f", 1, dt.datetime(2024, 4, 24, 9, 0, 0))], "source_file string, line_no long, ts timestamp_ntz")
    for c in ("date", "time", "event", "application", "module", "status"):
        recs = recs.withColumn(c, recs.source_file)
    for c in ("lat", "long", "heading", "speed"):
        recs = recs.withColumn(c, recs.line_no.cast("double"))
    tagged = roster.shift_interval_join(recs, fs)
    assert sorted(r.shift_id for r in tagged.collect()) == [1, 3]
