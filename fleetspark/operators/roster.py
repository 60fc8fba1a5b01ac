"""Operator shifts and their matching to log records.

A shift is a roster row that can be driven: bus, service day, operator, route,
depot code and the actual pull-out (PO) to pull-in (PI) interval.  Records are
tagged with every shift whose interval contains their second; records in no
shift drop out.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.timecols import at_minutes


def roster_clean(roster: DataFrame, rule: str = "current") -> DataFrame:
    """Drop rows that cannot be driving shifts.

    ``current``: drop unscheduled pull-outs (``X``), operators that are null
    or contain ``*``, and rows without a route.  ``first`` (oldest rule):
    drop only the ``*`` operators.
    """
    placeholder = F.col("operator").isNull() | F.col("operator").contains("*")
    if rule == "first":
        return roster.where(~placeholder)
    unscheduled = F.col("unscheduled_po").eqNullSafe(F.lit("X"))
    no_route = F.col("route").isNull() | (F.col("route") == "")
    return roster.where(~unscheduled & ~placeholder & ~no_route)


def hm_minutes(text: Column) -> Column:
    """Minutes after midnight of an ``H:mm`` text (hour 0-23, minute 00-59), else null."""
    m = F.regexp_extract(text, r"^([0-9]{1,2}):([0-5][0-9])\z", 0)
    hour = F.regexp_extract(text, r"^([0-9]{1,2}):([0-5][0-9])\z", 1).try_cast("int")
    minute = F.regexp_extract(text, r"^([0-9]{1,2}):([0-5][0-9])\z", 2).try_cast("int")
    return F.when((m != "") & (hour <= 23), hour * 60 + minute)


def shift_times(roster: DataFrame, rollover: bool = True) -> DataFrame:
    """Add ``scheduled_po_ts, scheduled_pi_ts, actual_po_ts, actual_pi_ts``.

    Each is the service day plus the ``H:mm`` text.  With ``rollover`` a
    pull-in strictly before its pull-out moves one day later (scheduled and
    actual pairs separately).
    """
    out = roster
    for kind in ("scheduled", "actual"):
        po = at_minutes(F.col("service_date"), hm_minutes(F.col(f"{kind}_po")))
        pi = at_minutes(F.col("service_date"), hm_minutes(F.col(f"{kind}_pi")))
        if rollover:
            pi = F.when(pi < po, F.timestamp_add("DAY", F.lit(1), pi)).otherwise(pi)
        out = out.withColumns({f"{kind}_po_ts": po, f"{kind}_pi_ts": pi})
    return out


def bus_number(text: Column) -> Column:
    """A roster's bus as an integer, spaces around it removed; null when it is none."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("int"))


SHIFT_COLUMNS = ("shift_id", "bus_id", "service_date", "operator", "route", "depot_code", "po", "pi")


def roster_shifts(timed: DataFrame) -> DataFrame:
    """One row per distinct shift, ``shift_id`` being its smallest roster row id.

    ``timed`` is cleaned roster rows with shift times.  The bus is trimmed and
    read as an integer (rows where that fails are dropped); the depot code is
    kept as given.
    """
    keyed = timed.select(
        "roster_row_id",
        bus_number(F.col("bus")).alias("bus_id"),
        "service_date", "operator", "route", F.col("uts_depot").alias("depot_code"),
        F.col("actual_po_ts").alias("po"), F.col("actual_pi_ts").alias("pi"),
        "row_no",
    ).where("bus_id IS NOT NULL")
    return (keyed.groupBy("bus_id", "service_date", "operator", "route", "depot_code", "po", "pi")
            .agg(F.min("roster_row_id").alias("shift_id"))
            .select(*SHIFT_COLUMNS))


def roster_for_logs(file_buses: DataFrame, dates: DataFrame, shifts: DataFrame) -> DataFrame:
    """Pair each log file with its bus's shifts on the service days that occur in the file.

    ``file_buses``: ``source_file, bus_slice``; ``dates``: ``source_file, log_date``.
    """
    fd = (dates.join(file_buses.select("source_file", "bus_slice"), "source_file")
          .where(F.col("bus_slice").isNotNull()))
    return (fd.join(shifts, (fd.bus_slice == shifts.bus_id) & (fd.log_date == shifts.service_date))
            .select("source_file", *SHIFT_COLUMNS))


def roster_rejects(rows: DataFrame) -> DataFrame:
    """Add ``reason``, why a roster row is no usable shift (the first that holds), else null.

    ``rows`` carry ``service_date`` and the roster's text columns.  The
    reasons in order: ``file`` (no service date), ``unscheduled``,
    ``operator``, ``route``, ``bus``, ``time`` and ``repeated``: an otherwise
    usable row with a smaller id is the same shift.
    """
    usable_time = hm_minutes(F.col("actual_po")).isNotNull() & hm_minutes(F.col("actual_pi")).isNotNull()
    reason = (F.when(F.col("service_date").isNull(), "file")
              .when(F.col("unscheduled_po") == "X", "unscheduled")
              .when(F.col("operator").isNull() | F.col("operator").contains("*"), "operator")
              .when(F.col("route").isNull(), "route")
              .when(bus_number(F.col("bus")).isNull(), "bus")
              .when(~usable_time, "time"))
    judged = rows.withColumn("reason", reason)
    first = roster_shifts(shift_times(judged.where("reason IS NULL"))).select(
        F.col("shift_id").alias("roster_row_id"), F.lit(True).alias("__first"))
    repeated = F.when(F.col("reason").isNull() & F.col("__first").isNull(), "repeated")
    return (judged.join(first, "roster_row_id", "left")
            .withColumn("reason", F.coalesce("reason", repeated)).drop("__first"))


def missed_shifts(file_buses: DataFrame, dates: DataFrame, shifts: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Pairs of log file and shift that ``roster_for_logs`` leaves out.

    A file meets the shifts of the full bus number in its name (``bus_regex``)
    that began on one of its dates or up to ``lookback_days`` before one.
    """
    first_day = F.date_sub("log_date", lookback_days)
    days = (dates.join(file_buses.select("source_file", "bus_regex"), "source_file")
            .select("source_file", "bus_regex", F.explode(F.sequence(first_day, F.col("log_date"))).alias("day"))
            .distinct())
    pairs = days.join(shifts, (days.bus_regex == shifts.bus_id) & (days.day == shifts.service_date))
    return (pairs.join(roster_for_logs(file_buses, dates, shifts), ["source_file", "shift_id"], "left_anti")
            .select("source_file", *SHIFT_COLUMNS))


def roster_shifts_last(file_shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Oldest rule: per ``(source_file, operator)`` keep only the shift whose roster row comes last.

    Order is by service date, then the roster row's ``row_no`` (then its id).
    ``roster`` supplies ``row_no`` for each ``shift_id`` (its roster row id).
    """
    rows = roster.select(F.col("roster_row_id").alias("shift_id"), "row_no")
    w = Window.partitionBy("source_file", "operator").orderBy(
        F.col("service_date").desc(), F.col("row_no").desc(), F.col("shift_id").desc())
    return (file_shifts.join(rows, "shift_id", "left")
            .withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .select("source_file", *SHIFT_COLUMNS))


def shift_interval_join(records: DataFrame, file_shifts: DataFrame) -> DataFrame:
    """Tag each per-second record with every paired shift whose interval contains it.

    ``po <= ts <= pi``, both ends inclusive; a null bound matches nothing.
    The equality on ``source_file`` keeps this a hash or sort-merge join; the
    interval is a residual condition.
    """
    s = file_shifts.select(F.col("source_file").alias("__sf"), "shift_id", "bus_id", "operator",
                           "route", "depot_code", "po", "pi", F.date_format("service_date", "yyyy-MM-dd").alias("__day"))
    cond = ((records.source_file == s.__sf) & (records.ts >= s.po) & (records.ts <= s.pi))
    if "__dates" in records.columns:
        cond = cond & F.array_contains(records["__dates"], s["__day"])
    return records.join(s, cond).select(
        "source_file", "line_no", "ts", "shift_id", "bus_id", "operator", "route", "depot_code",
        *config.RECORD_COLUMNS, *[c for c in records.columns if c == config.WHOLE])


def rostered_records(records: DataFrame, file_shifts: DataFrame) -> DataFrame:
    """:func:`shift_interval_join` with those shifts only whose service day is the date of some record of the file.

    ``file_shifts`` may hold more.  The dates are gathered beside the records,
    so the logs are not parsed a second time for them.
    """
    dated = records.withColumn("__dates", F.collect_set("date").over(Window.partitionBy("source_file")))
    return shift_interval_join(dated, file_shifts)


def with_whole(records: DataFrame) -> DataFrame:
    """Add ``whole``, whether no column of the log record is null.

    One flag goes through the sorts and windows that follow in place of the texts it is made of.
    """
    return records.withColumn(config.WHOLE, reduce(and_, [F.col(c).isNotNull() for c in config.RECORD_COLUMNS]))


INCOMPLETE_COLUMNS = ("date", "time", "event", "application", "module", "lat", "long", "heading",
                      "speed", "status", "operator", "route", "depot_code")


def drop_incomplete(tagged: DataFrame, columns=INCOMPLETE_COLUMNS) -> DataFrame:
    """Drop shift-tagged records with a null in any of ``columns``.

    Where :func:`with_whole` has judged the records, its answer stands for their own columns.
    """
    if config.WHOLE in tagged.columns and set(config.RECORD_COLUMNS) <= set(columns):
        tagged = tagged.where(config.WHOLE)
        columns = [c for c in columns if c not in config.RECORD_COLUMNS]
    return tagged.na.drop(how="any", subset=list(columns))


def unmatched_log_days(file_buses: DataFrame, dates: DataFrame, roster: DataFrame) -> DataFrame:
    """Bus-days with logs but no roster row at all (roster rows before cleaning).

    Files with a null bus are reported for every log date.
    """
    fd = dates.join(file_buses.select("source_file", "bus_slice"), "source_file")
    keys = (roster.select(bus_number(F.col("bus")).alias("__bus"), F.col("service_date").alias("__day"))
            .where("__bus IS NOT NULL").distinct())
    cond = (fd.bus_slice == keys.__bus) & (fd.log_date == keys.__day)
    return fd.join(keys, cond, "left_anti").select(
        "source_file", F.col("bus_slice").alias("bus_id"), "log_date")
