"""Small builders of trace DataFrames for operator tests."""

import datetime as dt

from pyspark.sql import types as T

TRACE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("shift_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("line_no", T.LongType()),
    T.StructField("bus_id", T.IntegerType()), T.StructField("operator", T.StringType()),
    T.StructField("route", T.StringType()), T.StructField("depot_code", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType()),
    T.StructField("heading", T.DoubleType()), T.StructField("speed_mph", T.DoubleType()),
])
T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


def trace(spark, speeds, lats=None, longs=None, headings=None, extra=None, file="f", shift=1):
    """One trace with one row per second; positions are list indices."""
    n = len(speeds)
    lats = lats or [40.0 + 0.001 * i for i in range(n)]
    longs = longs or [-73.9] * n
    headings = headings or [0.0] * n
    rows = [(file, shift, T0 + dt.timedelta(seconds=i), i + 1, 1000, "op", "R", "CT",
             float(lats[i]), float(longs[i]), float(headings[i]), float(speeds[i])) for i in range(n)]
    df = spark.createDataFrame(rows, TRACE_SCHEMA)
    if extra:
        from pyspark.sql import functions as F
        for name, values in extra.items():
            mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(i + 1), F.lit(v))])
            df = df.withColumn(name, mapping[F.col("line_no")])
    return df


def kept_positions(df):
    return sorted(r.line_no - 1 for r in df.select("line_no").collect())
