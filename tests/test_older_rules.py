"""The small steps and the two older rule sets on hand-worked rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.operators import enrich, motion, parse, roster, timeline
from fleetspark.plans.curated import curate_logs_v1, curate_logs_v2
from fleetspark.sources.logs import LOG_FILE_SCHEMA

DAY = dt.date(2024, 4, 24)
T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


def records(spark, rows):
    """Records from (line_no, second, module, speed, status); the other fields are filled."""
    schema = "line_no long, ts_snapped timestamp_ntz, module string, speed double, status string"
    df = spark.createDataFrame([(n, T0 + dt.timedelta(seconds=s), *rest) for n, s, *rest in rows], schema)
    texts = {c: F.lit(c) for c in ("source_file", "time", "event", "application")}
    return df.withColumns(texts | {c: F.lit(1.0) for c in ("lat", "long", "heading")} | {"date": F.lit("2024-04-24")})


def test_modules_are_split_and_merged_second_by_second(spark):
    rows = [(1, 0, "Framework", None, "a"), (2, 0, "Framework", 9.0, "b"), (3, 0, "Other", 5.0, "c"),
            (4, 1, None, 6.0, "d"), (5, 2, "Framework", 7.0, None), (6, 2, "framework", 8.0, "e")]
    everything = records(spark, rows)
    sides = [parse.module_filter(everything, negate) for negate in (False, True)]
    assert [sorted(r.line_no for r in side.collect()) for side in sides] == [[1, 2, 5], [3, 4, 6]]
    first = [timeline.dedup_first(side) for side in sides]
    assert [sorted(r.line_no for r in side.collect()) for side in first] == [[1, 5], [3, 4, 6]]
    merged = {r.ts.second: (r.module, r.speed, r.status) for r in timeline.module_merge(*first).collect()}
    assert merged == {0: ("Framework", 5.0, "a"), 1: (None, 6.0, "d"), 2: ("Framework", 7.0, "e")}


def test_log_dates_and_days_without_roster(spark):
    days = [("f", "2024-04-24"), ("f", "2024-04-24"), ("f", "2024-04-25"), ("f", "24-04-25"), ("g", "2024-02-30"), ("h", "2024-04-24")]
    dates = timeline.log_dates(spark.createDataFrame(days, "source_file string, date string"))
    second = dt.date(2024, 4, 25)
    assert sorted(map(tuple, dates.collect())) == [("f", DAY), ("f", second), ("h", DAY)]
    buses = spark.createDataFrame([("f", 1000), ("h", None)], "source_file string, bus_slice int")
    rostered = spark.createDataFrame([(" 1000", DAY), ("x", second)], "bus string, service_date date")
    assert sorted(map(tuple, roster.unmatched_log_days(buses, dates, rostered).collect())) == [("f", 1000, second), ("h", None, DAY)]


def test_last_shift_of_each_operator(spark):
    shifts = [("f", i, 1000, day, op, "R", "CT", T0, T0) for i, day, op in
              ((1, DAY, "7"), (2, DAY, "7"), (3, DAY, "8"), (4, DAY - dt.timedelta(days=1), "8"))]
    file_shifts = spark.createDataFrame(shifts, "source_file string, shift_id long, bus_id int, service_date date, "
                                                "operator string, route string, depot_code string, po timestamp_ntz, pi timestamp_ntz")
    rows = spark.createDataFrame([(1, 9), (2, 5), (3, 1), (4, 99)], "roster_row_id long, row_no long")
    assert sorted(r.shift_id for r in roster.roster_shifts_last(file_shifts, rows).collect()) == [1, 3]


def test_incomplete_and_backward_rows_go(spark):
    df = records(spark, [(1, 0, "m", 1.0, "s"), (2, 1, "m", None, "s"), (3, 2, "m", 1.0, None), (4, 3, None, 1.0, "s")])
    df = df.withColumns({c: F.lit("x") for c in ("operator", "route", "depot_code")})
    assert [r.line_no for r in roster.drop_incomplete(df).collect()] == [1]
    steps = spark.createDataFrame([("f", 1, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate((5, 6, 6, 4, 5))],
                                  "source_file string, shift_id long, line_no long, ts timestamp_ntz")
    assert sorted(r.line_no for r in motion.forward_time_filter(steps, order="line_no").collect()) == [1, 4]


def test_depot_division_and_hour(spark):
    depots = spark.createDataFrame([("CT", "Central", "Midtown")], "depot_code string, depot_name string, division string")
    df = spark.createDataFrame([("CT", T0 + dt.timedelta(minutes=59)), ("ct", T0), (None, T0)], "depot_code string, ts timestamp_ntz")
    got = enrich.hour_buckets(enrich.division_flags(enrich.depot_lookup(df, depots))).orderBy(F.desc("ts"), F.desc("depot_code")).collect()
    assert [(r.depot_name, r.division_midtown, r.division_island) for r in got] == [
        ("Central", True, False), (None, False, False), (None, False, False)]
    assert {(r.datetime_hour, r.hour_of_day) for r in got} == {(T0, 10)}


def test_layouts(spark):
    wide = spark.range(1).select(*[F.lit(c).alias(c) for c in reversed((*enrich.CURATED_COLUMNS, *enrich.LINEAGE))])
    for layout in (34, 28, 11):
        columns = enrich.curated_project(wide, layout).columns
        assert len(columns) == layout + 2 and columns[-2:] == ["source_file", "shift_id"]
        assert (layout == 34) == ("gps_speed" in columns)
    assert tuple(enrich.curated_project(wide, 34, lineage=False).columns) == enrich.CURATED_COLUMNS


def older_inputs(spark, folder):
    """One invented log of two modules, its rosters (one shift past midnight) and a depot."""
    line = "2024-04-24|{}|e|a|{}|40.1|-73.9|90|{}|||||||VehicleId=1000"
    log = [("10:00:00.100", "Framework", 10), ("10:00:00.600", "Other", 11), ("10:00:01.600", "Framework", 20),
           ("10:00:02.100", "Framework", ""), ("10:00:02.200", "Other", 30), ("10:00:03.000", "Other", 40),
           ("10:00:05.000", "Framework", 110), ("10:00:06.000", "Framework", 50)]
    content = "\r\n".join(line.format(*record) for record in log).encode()
    name = "VLogDevice0001000240424.txt"
    tables = {
        "log_files": spark.createDataFrame([(name, name, T0, content)], LOG_FILE_SCHEMA),
        "depots": spark.createDataFrame([("CT", "Central", "Midtown")], "depot_code string, depot_name string, division string"),
        "rosters": spark.createDataFrame(
            [(1, "roster_2024-04-24.csv", 1, "1000", "7", "R", "CT", "9:00", "11:00"),
             (2, "roster_2024-04-24.csv", 2, "1000", "8", "R", "CT", "9:30", "1:00")],
            "roster_row_id long, roster_file string, row_no long, bus string, operator string, route string, "
            "uts_depot string, actual_po string, actual_pi string").withColumns(
            {c: F.lit(None).cast("string") for c in ("scheduled_po", "scheduled_pi", "unscheduled_po", "po_depot")})}
    for table, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_both_older_rule_sets_on_one_log(spark, scratch):
    """Worked by hand: speeds in ft/s times 0.681818; the first row of a trace, and 75 mph, go."""
    folder = older_inputs(spark, scratch)
    mph = config.FT_PER_S_TO_MPH_LEGACY
    first = {(r.operator, r.datetime.second): (r.speed, r.acceleration) for r in curate_logs_v1(spark, folder).collect()}
    # Framework rows only, each at its nearest second: 0, 2, (2 without speed), 5 over the cap, 6; no shift past midnight
    assert set(first) == {("7", 2), ("7", 6)}
    assert first["7", 2][0] == 20 * mph and first["7", 6][0] == 50 * mph
    second = {(r.operator, r.datetime.second): r.speed for r in curate_logs_v2(spark, folder).collect()}
    # seconds 0, 2, 3, 5 and 6 of both modules together; the second shift ends past midnight
    assert set(second) == {(op, s) for op in "78" for s in (2, 3, 6)}
    assert {s: v for (op, s), v in second.items() if op == "7"} == {2: round(20 * mph, 9), 3: round(40 * mph, 9), 6: round(50 * mph, 9)}
