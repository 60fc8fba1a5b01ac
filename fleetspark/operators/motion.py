"""Kinematics, GPS speed and harsh event detection on shift traces.

A trace is the rows of one log file inside one shift, ordered by time.  Every
measurement compares a row with the previous row of its trace, so all of them
are windows over ``(source_file, shift_id)`` ordered by ``ts``; they share one
sort and need no shuffle beyond the clustering of the raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.config import CURRENT, CurationRules
from fleetspark.functions.geo import haversine_m, vincenty_m
from fleetspark.functions.numeric import round_even
from fleetspark.functions.timecols import seconds_between

TRACE_KEYS = ("source_file", "shift_id")


def trace_window(order: str = "ts") -> Window:
    return Window.partitionBy(*TRACE_KEYS).orderBy(order)


def speed_to_mph(df: DataFrame, factor: float = config.FT_PER_S_TO_MPH, digits: int | None = 9,
                 speed_col: str = "speed", out: str = "speed_mph") -> DataFrame:
    """Convert speed from ft/s to mph, rounded to ``digits`` decimals (halves to even)."""
    return df.withColumn(out, round_even(F.col(speed_col) * F.lit(factor), digits))


def forward_time_filter(trace: DataFrame, order: str = "ts") -> DataFrame:
    """Keep rows strictly later than the previous row of their trace; the first row is dropped."""
    w = trace_window(order)
    prev = F.lag("ts").over(w)
    return trace.withColumn("__prev_ts", prev).where(
        F.col("__prev_ts").isNotNull() & (F.col("ts") > F.col("__prev_ts"))).drop("__prev_ts")


def _accel_columns(speed: Column, prefix: str, rules: CurationRules, w: Window) -> dict[str, Column]:
    prev_speed = F.lag(speed).over(w)
    prev_ts = F.lag("ts").over(w)
    dt = seconds_between(prev_ts, F.col("ts"))
    if rules.accel_per == "hour":
        dt = dt * F.lit(1.0 / 3600.0)
    acc = round_even(F.try_divide(speed - prev_speed, dt), rules.accel_digits)
    return {f"{prefix}acceleration": F.when(prev_ts.isNull(), F.lit(0.0)).otherwise(acc)}


def with_g_forces(df: DataFrame, prefix: str, rules: CurationRules) -> DataFrame:
    acc = F.col(f"{prefix}acceleration")
    product = acc * F.lit(config.MPH_TO_M_PER_S)
    return df.withColumns({
        f"{prefix}g_force": round_even(product, rules.accel_digits),
        f"{prefix}g_force_g": round_even(product / F.lit(config.STANDARD_GRAVITY), rules.accel_digits),
    })


def kinematics(trace: DataFrame, rules: CurationRules = CURRENT, speed_col: str = "speed_mph",
               order: str = "ts") -> DataFrame:
    """Add ``acceleration`` (mph/s, or mph/h in the second rules), ``g_force`` (m/s^2), ``g_force_g`` (g).

    The first row of each trace gets 0 for all three.  ``order`` is the trace
    order (the oldest rules keep file order, ``line_no``).
    """
    w = trace_window(order)
    df = trace.withColumns(_accel_columns(F.col(speed_col), "", rules, w))
    return with_g_forces(df, "", rules)


def haversine_speed(trace: DataFrame) -> DataFrame:
    """Add ``haversine``: great-circle speed (mph) from the previous fix; 0 on the first row."""
    w = trace_window()
    plat, plon, pts = F.lag("lat").over(w), F.lag("long").over(w), F.lag("ts").over(w)
    feet = haversine_m(plat, plon, F.col("lat"), F.col("long")) / F.lit(config.FOOT_M)
    mph = F.try_divide(feet, seconds_between(pts, F.col("ts"))) * F.lit(3600.0 / 5280.0)
    return trace.withColumn("haversine", F.when(pts.isNull(), F.lit(0.0)).otherwise(mph))


def vincenty_speed(trace: DataFrame, iterations: int = CURRENT.vincenty_iterations) -> DataFrame:
    """Add ``vincenty``: WGS-84 geodesic speed (mph) from the previous fix; 0 on the first row.

    Null where the geodesic does not converge.
    """
    w = trace_window()
    df = trace.withColumns({"__plat": F.lag("lat").over(w), "__plon": F.lag("long").over(w),
                            "__pts": F.lag("ts").over(w)})
    metres = vincenty_m(F.col("__plat"), F.col("__plon"), F.col("lat"), F.col("long"), iterations)
    mph = F.try_divide(metres / F.lit(config.MILE_M), seconds_between(F.col("__pts"), F.col("ts"))) * F.lit(3600.0)
    return (df.withColumn("vincenty", F.when(F.col("__pts").isNull(), F.lit(0.0)).otherwise(mph))
            .drop("__plat", "__plon", "__pts"))


def gps_kinematics(trace: DataFrame, rules: CurationRules = CURRENT) -> DataFrame:
    """Add ``gps_speed`` (mean of haversine and vincenty, or haversine alone) and its accelerations.

    Expects ``haversine`` and ``vincenty``.  The first row's GPS speed is a
    real 0, so the second row is measured from standstill.
    """
    w = trace_window()
    gps = F.when(F.col("vincenty").isNull(), F.col("haversine")).otherwise(
        (F.col("haversine") + F.col("vincenty")) / F.lit(2.0))
    df = trace.withColumn("gps_speed", gps)
    df = df.withColumns(_accel_columns(F.col("gps_speed"), "gps_", rules, w))
    return with_g_forces(df, "gps_", rules)


def acceleration_flag(rules: CurationRules) -> Column:
    """Whether speed and g-force show harsh acceleration, by the speed sensor and, where ``rules`` ask for it, by GPS."""
    m, g = F.lit(rules.accel_min_mph), F.lit(rules.accel_g)
    flag = (F.col("speed_mph") > m) & (F.col("g_force_g") > g)
    if rules.gps_must_agree:
        flag = flag & (F.col("gps_speed") > m) & (F.col("gps_g_force_g") > g)
    return F.coalesce(flag, F.lit(False))


def braking_flag(rules: CurationRules) -> Column:
    """As :func:`acceleration_flag`, for harsh braking while still moving."""
    m, g = F.lit(rules.brake_min_mph), F.lit(rules.brake_g)
    flag = (F.col("speed_mph") > m) & (F.col("g_force_g") < g)
    if rules.gps_must_agree:
        flag = flag & (F.col("gps_speed") > m) & (F.col("gps_g_force_g") < g)
    return F.coalesce(flag, F.lit(False))


def harsh_acceleration(df: DataFrame, rules: CurationRules = CURRENT) -> DataFrame:
    """Flag rows of harsh acceleration."""
    return df.withColumn("harsh_acceleration", acceleration_flag(rules))


def harsh_braking(df: DataFrame, rules: CurationRules = CURRENT) -> DataFrame:
    """Flag rows of harsh braking while still moving."""
    return df.withColumn("harsh_braking", braking_flag(rules))


def onset(flag: str, w: Window) -> Column:
    """First row of each run of ``flag``: position 0 false, position 1 its own flag,
    later rows flag and not the previous flag."""
    pos = F.row_number().over(w) - 1
    prev = F.lag(flag).over(w)
    return (F.when(pos == 0, F.lit(False)).when(pos == 1, F.col(flag))
            .otherwise(F.col(flag) & ~prev))


def event_onsets(df: DataFrame) -> DataFrame:
    """Add ``harsh_acceleration_unique`` and ``harsh_braking_unique``."""
    w = trace_window()
    return df.withColumns({"harsh_acceleration_unique": onset("harsh_acceleration", w),
                           "harsh_braking_unique": onset("harsh_braking", w)})


MEASURE_COLUMNS = (
    "acceleration", "g_force", "g_force_g", "haversine", "vincenty", "gps_speed",
    "gps_acceleration", "gps_g_force", "gps_g_force_g", "harsh_acceleration",
    "harsh_acceleration_unique", "harsh_braking", "harsh_braking_unique",
)


def measure(trace: DataFrame, rules: CurationRules = CURRENT, partitions: int | None = None) -> DataFrame:
    """Kinematics, geodesic speeds, GPS kinematics, harsh flags and onsets on the current rows.

    Earlier measurement columns are replaced.  The same rules as the single
    steps above, fused into five projections so that the plan stays shallow.

    Spark shuffles the traces after the geodesic speeds, which come from Python.
    With ``partitions`` they go to as many partitions by log file; Spark's own
    choice would join small ones until a task holds far more than one of the logs' partitions.
    """
    w = trace_window()
    base = trace.drop(*[c for c in MEASURE_COLUMNS if c in trace.columns])
    cols = base.columns
    # 1: neighbours
    df = base.select("*", F.lag("ts").over(w).alias("__pts"), F.lag("speed_mph").over(w).alias("__pspd"),
                     F.lag("lat").over(w).alias("__plat"), F.lag("long").over(w).alias("__plon"),
                     (F.row_number().over(w) - 1).alias("__pos"))
    first = F.col("__pts").isNull()
    dt = seconds_between(F.col("__pts"), F.col("ts"))
    per = dt * F.lit(1.0 / 3600.0) if rules.accel_per == "hour" else dt
    acc = F.when(first, F.lit(0.0)).otherwise(
        round_even(F.try_divide(F.col("speed_mph") - F.col("__pspd"), per), rules.accel_digits))
    feet = haversine_m(F.col("__plat"), F.col("__plon"), F.col("lat"), F.col("long")) / F.lit(config.FOOT_M)
    hav = F.when(first, F.lit(0.0)).otherwise(F.try_divide(feet, dt) * F.lit(3600.0 / 5280.0))
    metres = vincenty_m(F.col("__plat"), F.col("__plon"), F.col("lat"), F.col("long"), rules.vincenty_iterations)
    vin = F.when(first, F.lit(0.0)).otherwise(F.try_divide(metres / F.lit(config.MILE_M), dt) * F.lit(3600.0))
    # 2: reported-speed kinematics and the two geodesic speeds
    df = df.select("*", acc.alias("acceleration"), hav.alias("haversine"), vin.alias("vincenty"))
    if partitions:
        df = df.repartition(partitions, "source_file")
    gps = F.when(F.col("vincenty").isNull(), F.col("haversine")).otherwise(
        (F.col("haversine") + F.col("vincenty")) / F.lit(2.0))
    product = F.col("acceleration") * F.lit(config.MPH_TO_M_PER_S)
    # 3: g-forces and GPS speed
    df = df.select("*", round_even(product, rules.accel_digits).alias("g_force"),
                   round_even(product / F.lit(config.STANDARD_GRAVITY), rules.accel_digits).alias("g_force_g"),
                   gps.alias("gps_speed"))
    gacc = F.when(first, F.lit(0.0)).otherwise(
        round_even(F.try_divide(F.col("gps_speed") - F.lag("gps_speed").over(w), per), rules.accel_digits))
    # 4: GPS acceleration
    df = df.select("*", gacc.alias("gps_acceleration"))
    gproduct = F.col("gps_acceleration") * F.lit(config.MPH_TO_M_PER_S)
    df = df.select("*", round_even(gproduct, rules.accel_digits).alias("gps_g_force"),
                   round_even(gproduct / F.lit(config.STANDARD_GRAVITY), rules.accel_digits).alias("gps_g_force_g"))
    # 5: flags, then onsets
    df = df.select("*", acceleration_flag(rules).alias("harsh_acceleration"),
                   braking_flag(rules).alias("harsh_braking"))
    df = df.select(*cols, "acceleration", "g_force", "g_force_g", "haversine", "vincenty", "gps_speed",
                   "gps_acceleration", "gps_g_force", "gps_g_force_g", "harsh_acceleration",
                   onset("harsh_acceleration", w).alias("harsh_acceleration_unique"), "harsh_braking",
                   onset("harsh_braking", w).alias("harsh_braking_unique"))
    return df


def measure_stepwise(trace: DataFrame, rules: CurationRules = CURRENT) -> DataFrame:
    """``measure`` as a chain of the single-step operators (kept as the readable statement of it)."""
    df = trace.drop(*[c for c in MEASURE_COLUMNS if c in trace.columns])
    df = kinematics(df, rules)
    df = haversine_speed(df)
    df = vincenty_speed(df, rules.vincenty_iterations)
    df = gps_kinematics(df, rules)
    df = harsh_acceleration(df, rules)
    df = harsh_braking(df, rules)
    return event_onsets(df)


def speed_cap(df: DataFrame, rules: CurationRules = CURRENT, speed_col: str = "speed_mph") -> DataFrame:
    """Older rule: keep rows at or under the cap of their bus class (express range or local)."""
    express = F.col("bus_id").between(rules.express_low, rules.express_high)
    cap = F.when(express, F.lit(rules.express_cap_mph)).otherwise(F.lit(rules.local_cap_mph))
    return df.where(F.col(speed_col) <= cap)
