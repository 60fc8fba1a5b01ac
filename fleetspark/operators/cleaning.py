"""Removal of speed and GPS sensor faults from shift traces.

Each cleaner is a state machine over a trace in its original formulation; here
each is restated as window expressions over ``(source_file, shift_id)``
ordered by ``ts`` (running counts and maxima for runs, bounded lags and leads
for neighbours), so a trace is sorted once, never leaves its partition, and no
Python runs per row.  Positions count from 0 on each
cleaner's own input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import CURRENT, CurationRules
from fleetspark.operators.motion import trace_window


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def _drop_marked(df: DataFrame, mark: Column, tmp: list[str]) -> DataFrame:
    return df.where(~F.coalesce(mark, F.lit(False))).drop(*tmp)


def drop_false_zeros(trace: DataFrame, jump_deg: float = CURRENT.false_zero_jump_deg) -> DataFrame:
    """Remove zero-speed stretches during which the GPS position kept moving.

    Each row is classed against the previous row: M (moving, speed > 0); J
    (lat or long changed by more than ``jump_deg``); d (lat changed, or long
    changed while the previous row was not moving); z (anything else; row 0 is
    M or z).  A run is a maximal stretch of non-M rows and t its first J or d.
    A run *arms* when t is a d on its last row; it is *entered armed* when an
    odd number of consecutive arming runs directly precede it.  A run entered
    armed is dropped whole; otherwise rows from t (J) or t + 1 (d) to the run's
    end are dropped.  A run that ends the trace is never dropped from.
    """
    w = trace_window()
    pos = F.row_number().over(w) - 1
    df = trace.withColumns({
        "__pos": pos,
        "__plat": F.lag("lat").over(w), "__plon": F.lag("long").over(w),
        "__pspd": F.lag("speed_mph").over(w),
    })
    moving = F.col("speed_mph") > 0
    dlat = F.abs(F.col("lat") - F.col("__plat"))
    dlon = F.abs(F.col("long") - F.col("__plon"))
    cls = (F.when(moving, "M").when(F.col("__plat").isNull(), "z")
           .when((dlat > jump_deg) | (dlon > jump_deg), "J")
           .when((dlat != 0) | ((dlon != 0) & ~F.coalesce(F.col("__pspd") > 0, F.lit(False))), "d")
           .otherwise("z"))
    df = df.withColumn("__cls", cls)
    is_m = F.col("__cls") == "M"
    marker = F.col("__cls").isin("J", "d")
    df = df.withColumns({
        "__m": F.max(F.when(is_m, F.col("__pos"))).over(_running(w)),
        "__mark": F.max(F.when(marker, F.col("__pos"))).over(_before(w)),
        "__lastm": F.max(F.when(is_m, F.col("__pos"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "__next": F.lead("__cls").over(w),
    })
    # whether a J or d of the same run comes before the row
    df = df.withColumn("__past", F.coalesce(F.col("__mark") > F.coalesce("__m", F.lit(-1)), F.lit(False)))
    df = df.withColumns({"__end": ~is_m & (F.coalesce("__next", F.lit("M")) == "M"),
                         "__arms": (F.col("__cls") == "d") & ~F.col("__past")})
    df = df.withColumn("__armed", F.count_if(F.col("__end") & F.col("__arms")).over(_running(w)))
    # arming runs before the last run that did not arm
    plain = F.max(F.when(F.col("__end") & ~F.col("__arms"), F.col("__armed"))).over(_before(w))
    df = df.withColumn("__plain", F.coalesce(plain, F.lit(0)))
    earlier = F.col("__armed") - F.when(F.col("__end") & F.col("__arms"), 1).otherwise(0)
    entered_armed = F.pmod(earlier - F.col("__plain"), F.lit(2)) == 1
    drop = (~is_m & (F.col("__lastm") > F.col("__pos"))
            & (entered_armed | F.col("__past") | (F.col("__cls") == "J")))
    tmp = ["__pos", "__plat", "__plon", "__pspd", "__cls", "__m", "__mark", "__lastm", "__next", "__past",
           "__end", "__arms", "__armed", "__plain"]
    return _drop_marked(df, drop, tmp)


def drop_short_zeros(trace: DataFrame, max_len: int = CURRENT.short_zero_max_len) -> DataFrame:
    """Remove zero-speed runs of 1 to ``max_len`` rows that start at position 2 or later
    and have a moving row directly before and after them."""
    w = trace_window()
    s = F.col("speed_mph")
    pos = F.row_number().over(w) - 1

    def at(k: int) -> Column:
        return s if k == 0 else (F.lead(s, k).over(w) if k > 0 else F.lag(s, -k).over(w))

    conds = []
    # row at offset 0 is zero and belongs to a zero run covering offsets [-i, L-1-i]
    for length in range(1, max_len + 1):
        for i in range(length):
            start, end = -i, length - 1 - i
            parts = [pos + start >= 2, at(start - 1) > 0, at(end + 1) > 0]
            parts += [at(k) == 0 for k in range(start, end + 1)]
            c = parts[0]
            for p in parts[1:]:
                c = c & p
            conds.append(F.coalesce(c, F.lit(False)))
    drop = F.lit(False)
    for c in conds:
        drop = drop | c
    return _drop_marked(trace.withColumn("__drop", drop), F.col("__drop"), ["__drop"])


def drop_speed_spikes(trace: DataFrame, gated: bool = False, delta: float = CURRENT.spike_delta_mph,
                      span: int = CURRENT.spike_span) -> DataFrame:
    """Remove short speed spikes and drops.

    A jump is a row at position 2 or later whose speed differs from the
    previous row's by at least ``delta``.  It is eligible when the pass is
    ungated, or (gated) when the row carries a harsh flag.  Streaks are runs of
    consecutive eligible jumps each at most ``span`` positions after the jump
    before; an ineligible jump ends a streak.  The 1st, 3rd, 5th... members of
    a streak open: each drops the rows from itself up to, not including, the
    next jump when that jump is at most ``span`` positions later.
    """
    w = trace_window()
    pos = F.row_number().over(w) - 1
    jump = (pos >= 2) & (F.abs(F.col("speed_mph") - F.lag("speed_mph").over(w)) >= delta)
    df = trace.withColumns({"__pos": pos, "__jump": F.coalesce(jump, F.lit(False))})
    elig = F.col("__jump")
    if gated:
        elig = elig & (F.col("harsh_acceleration") | F.col("harsh_braking"))
    df = df.withColumn("__elig", F.coalesce(elig, F.lit(False)))
    # whether the nearest earlier jump within span is eligible, and the next jump within span
    prev_elig = F.last(F.when(F.col("__jump"), F.col("__elig")), ignorenulls=True).over(w.rowsBetween(-span, -1))
    next_jump = F.first(F.when(F.col("__jump"), F.col("__pos")), ignorenulls=True).over(w.rowsBetween(1, span))
    df = df.withColumns({
        "__sstart": F.col("__elig") & ~F.coalesce(prev_elig, F.lit(False)),
        "__next": next_jump,
        "__nth": F.count_if("__elig").over(_running(w)),
    })
    df = df.withColumn("__first", F.max(F.when(F.col("__sstart"), F.col("__nth"))).over(_running(w)))
    opens = F.col("__elig") & (F.pmod(F.col("__nth") - F.col("__first"), F.lit(2)) == 0)
    # rows before this position are dropped
    df = df.withColumn("__until", F.max(F.when(opens, F.col("__next"))).over(_running(w)))
    return _drop_marked(df, F.col("__until") > F.col("__pos"),
                        ["__pos", "__jump", "__elig", "__sstart", "__next", "__nth", "__first", "__until"])


def drop_stale_fixes(trace: DataFrame) -> DataFrame:
    """Remove the second row of a fix (lat, long, heading) reported exactly twice in a row,
    unless that pair ends the trace."""
    w = trace_window()

    def fix(k: int):
        f = (lambda c: F.lag(c, k).over(w)) if k > 0 else ((lambda c: F.lead(c, -k).over(w)) if k < 0 else F.col)
        return [f("lat"), f("long"), f("heading")]

    def same(a, b) -> Column:
        return (a[0] == b[0]) & (a[1] == b[1]) & (a[2] == b[2])

    cur, p1, p2, n1 = fix(0), fix(1), fix(2), fix(-1)
    drop = (F.coalesce(same(cur, p1), F.lit(False)) & ~F.coalesce(same(p1, p2), F.lit(False))
            & n1[0].isNotNull() & ~F.coalesce(same(cur, n1), F.lit(False)))
    df = trace.withColumns({"__drop": drop})
    return _drop_marked(df, F.col("__drop"), ["__drop"])


def drop_gps_outliers(trace: DataFrame, factor: float = CURRENT.gps_outlier_factor,
                      delta: float = CURRENT.gps_outlier_delta_mph, braking_only: bool = False) -> DataFrame:
    """Remove harsh-flagged rows whose GPS speed is implausible.

    At position 1 or later, a flagged row is dropped when speed x ``factor``
    < GPS speed, or when it is not the last row and its GPS speed differs by
    more than ``delta`` from both neighbours.  Neighbours are the input rows;
    GPS speeds and flags are the ones already on the rows.  With
    ``braking_only`` only rows of harsh braking are dropped, and only for such
    a difference from both neighbours.
    """
    w = trace_window()
    pos = F.row_number().over(w) - 1
    gps = F.col("gps_speed")
    prev_g, next_g = F.lag("gps_speed").over(w), F.lead("gps_speed").over(w)
    nxt_exists = F.lead("ts").over(w).isNotNull()
    flagged = F.col("harsh_braking") if braking_only else F.col("harsh_acceleration") | F.col("harsh_braking")
    implausible = F.lit(False) if braking_only else F.col("speed_mph") * factor < gps
    jumpy = nxt_exists & (F.abs(gps - prev_g) > delta) & (F.abs(gps - next_g) > delta)
    drop = flagged & (pos >= 1) & (F.coalesce(implausible, F.lit(False)) | F.coalesce(jumpy, F.lit(False)))
    return _drop_marked(trace.withColumn("__drop", drop), F.col("__drop"), ["__drop"])
