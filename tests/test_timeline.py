"""Snapping to seconds and per-second deduplication."""

import datetime as dt

from fleetspark.operators import timeline

BASE = dt.datetime(2024, 4, 24, 0, 0, 0)


def snapped(spark, seconds, mode):
    rows = [("f", i + 1, BASE + dt.timedelta(microseconds=round(s * 1e6))) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, ts timestamp_ntz")
    out = timeline.snap_seconds(df, mode).orderBy("line_no").collect()
    return [int((r.ts_snapped - BASE).total_seconds()) for r in out]


def test_snap_modes(spark):
    secs = [0.9, 1.2, 1.8, 2.966, 4.133, 4.7]
    assert snapped(spark, secs, "gap") == [0, 1, 1, 3, 4, 5]
    assert snapped(spark, secs, "boundary") == [0, 1, 2, 3, 4, 5]
    assert snapped(spark, secs, "nearest") == [1, 1, 2, 3, 4, 5]
    assert snapped(spark, [2.5, 3.5], "nearest") == [2, 4]
    assert snapped(spark, [7.6], "gap") == [7]


def test_dedup_lowest_speed(spark):
    rows = [("f", 1, BASE, 0.0), ("f", 2, BASE, 14.0), ("f", 3, BASE, 9.0),
            ("g", 1, BASE, 0.0), ("g", 2, BASE, None)]
    cols = "source_file string, line_no long, ts_snapped timestamp_ntz, speed double"
    df = spark.createDataFrame(rows, cols)
    for c in ("date", "time", "event", "application", "module", "status"):
        df = df.withColumn(c, df.source_file)
    for c in ("lat", "long", "heading"):
        df = df.withColumn(c, df.speed)
    got = {r.source_file: (r.line_no, r.speed) for r in timeline.dedup_lowest_speed(df).collect()}
    assert got == {"f": (3, 9.0), "g": (2, None)}
