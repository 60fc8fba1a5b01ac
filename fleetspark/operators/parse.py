"""From raw lines to typed log records.

A record line holds 16 pipe-separated fields without header; ten are kept
(see ``config.LOG_FIELDS``).  Lines with more than 16 fields (two records
fused on one line) cannot be split safely and are rejected; shorter lines are
padded with nulls.  Empty fields are null, text is kept exactly, and numbers
that are not finite decimals are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.numeric import decimal, finite_or_null
from fleetspark.sources.logs import split_pipes, strip_terminator

_FIELDS = "__fields"


def drop_prompt_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Remove modem prompt lines (lines starting with '>'); line numbers are kept."""
    return lines.where(~F.col(line_col).startswith(">"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the pipe-split fields of each line that is not empty once its terminator is removed.

    Lines produced by ``log_lines(..., with_fields=True)`` already carry them.
    """
    if "fields" in lines.columns:
        df = lines.withColumnRenamed("fields", _FIELDS)
    else:
        df = lines.select("*", split_pipes(strip_terminator(F.col("line"))).alias(_FIELDS))
    empty = (F.size(_FIELDS) == 1) & (F.get(F.col(_FIELDS), 0) == "")
    return df.where(~empty)


def _record_columns() -> list[Column]:
    """The kept fields: texts without empty ones, and numbers that may still be infinite."""
    cols = []
    for name, pos in config.LOG_FIELDS.items():
        raw = F.get(F.col(_FIELDS), pos)
        cols.append((decimal(raw) if name in config.LOG_NUMERIC_FIELDS else F.nullif(raw, F.lit(""))).alias(name))
    return cols


def log_parse(lines: DataFrame, field_count: int = config.LOG_FIELD_COUNT) -> DataFrame:
    """Typed records ``source_file, line_no, date, time, ..., speed, status``.

    Input: prompt-free lines.  Lines with more than ``field_count`` fields are
    left out (see ``parse_rejects``).
    """
    split = split_fields(lines)
    records = split.where(F.size(_FIELDS) <= field_count).select("source_file", "line_no", *_record_columns())
    return records.withColumns({name: finite_or_null(F.col(name)) for name in config.LOG_NUMERIC_FIELDS})


def line_rejects(lines: DataFrame, field_count: int = config.LOG_FIELD_COUNT) -> DataFrame:
    """Ledger rows ``source, stage, line_no, reason`` of over-long lines (stage 'parse') and of records
    without a valid timestamp (stage 'time'), found in one pass over prompt-free lines."""
    fused = F.size(_FIELDS) > field_count
    date, time = (F.coalesce(F.get(F.col(_FIELDS), config.LOG_FIELDS[name]), F.lit("")) for name in ("date", "time"))
    reason = F.when(fused, F.format_string(f"expected {field_count} fields, saw %d", F.size(_FIELDS))).otherwise(
        F.format_string("no valid timestamp in date '%s' and time '%s'", date, time))
    return split_fields(lines).where(fused | event_ts(date, time).isNull()).select(
        F.col("source_file").alias("source"), F.when(fused, "parse").otherwise("time").alias("stage"), "line_no",
        reason.alias("reason"))


def parse_rejects(lines: DataFrame, field_count: int = config.LOG_FIELD_COUNT) -> DataFrame:
    """The over-long lines among :func:`line_rejects`."""
    return line_rejects(lines, field_count).where("stage = 'parse'")


def event_ts(date: Column, time: Column) -> Column:
    """``date`` (yyyy-MM-dd) and ``time`` (HH:mm:ss with an optional 1-6 digit fraction) as a naive timestamp."""
    both = F.concat(date, F.lit(" "), time)
    ok = both.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?\z")
    return F.when(ok, both.try_cast("timestamp_ntz"))


def event_time(records: DataFrame) -> DataFrame:
    """Add ``ts``, the record's date and time as a timestamp; null when not a valid time.

    It comes out of a generator, so that filters on it do not work it out a second time.
    """
    return records.select("*", F.explode(F.array(event_ts(F.col("date"), F.col("time")))).alias("ts"))


def bus_slice(file_name: Column) -> Column:
    """Fixed-position rule: characters 14 to 17 (1-based) of the name, when four ASCII digits."""
    part = F.substring(file_name, 14, 4)
    return F.when(part.rlike(r"^[0-9]{4}$"), part.cast("int"))


def name_digits(file_name: Column) -> Column:
    """The first run of ASCII digits in a file name."""
    return F.regexp_extract(file_name, r"[0-9]+", 0)


def bus_regex(file_name: Column) -> Column:
    """Digit-run rule: the first digit run, if at least 7 long, without its last six digits."""
    digits = name_digits(file_name)
    return F.when(F.length(digits) >= 7,
                  F.substring(digits, F.lit(1), F.length(digits) - 6).try_cast("bigint"))


def name_date(file_name: Column) -> Column:
    """Digit-run rule: the last six digits of the first digit run read as yyMMdd (20yy)."""
    digits = name_digits(file_name)
    six = F.substring(digits, F.length(digits) - 5, F.lit(6))
    return F.when(F.length(digits) >= 7, F.try_to_date(F.concat(F.lit("20"), six), "yyyyMMdd"))


def bus_id_from_name(files: DataFrame, name_col: str = "file_name", path_col: str = "path") -> DataFrame:
    """``source_file, file_name, bus_slice, bus_regex`` for every file."""
    return files.select(
        F.col(path_col).alias("source_file"), F.col(name_col).alias("file_name"),
        bus_slice(F.col(name_col)).alias("bus_slice"), bus_regex(F.col(name_col)).alias("bus_regex"))


def module_filter(records: DataFrame, negate: bool = False,
                  module: str = config.FRAMEWORK_MODULE) -> DataFrame:
    """Keep the records of ``module``, or (``negate``) every other record, null modules included."""
    is_module = F.col("module").eqNullSafe(F.lit(module))
    return records.where(~is_module if negate else is_module)
