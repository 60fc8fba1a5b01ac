"""Aligning log records to one row per second.

Each log file is an ordered sequence (by ``line_no``).  Snapping decides, from
a record's neighbours in its file, whether its time is floored or rounded to
the second; deduplication then keeps one record per file and second.  All
steps are windows partitioned by ``source_file`` so they run file-local after
the one clustering shuffle of the raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.timecols import add_micros, iso_date, micros

SNAP_MODES = ("gap", "boundary", "nearest")


def snap_seconds(records: DataFrame, mode: str = "gap", file_col: str = "source_file",
                 order_col: str = "line_no") -> DataFrame:
    """Add ``ts_snapped``: ``ts`` snapped to a whole second.

    Input rows must have a non-null ``ts``.  With f the floored and r the
    rounded second (exact halves to even):

    * ``nearest``: every row gets r.
    * ``gap``: first row f; a middle row r when the next row's f is neither f
      nor f + 1 s, else f; the last row r when the previous row's snapped
      time equals f, else f.
    * ``boundary``: as ``gap`` but a middle row is rounded whenever the next
      row's f differs from its own.
    """
    if mode not in SNAP_MODES:
        raise ValueError(f"unknown snap mode {mode!r}")
    df = records.withColumn("__us", micros(F.col("ts")))
    frac = F.pmod(F.col("__us"), F.lit(1000000))
    df = df.withColumn("__f", ((F.col("__us") - frac) / F.lit(1000000)).cast("long"))
    up = (frac > 500000) | ((frac == 500000) & (F.pmod(F.col("__f"), F.lit(2)) == 1))
    df = df.withColumn("__r", F.col("__f") + F.when(up, 1).otherwise(0))
    if mode == "nearest":
        snapped = F.col("__r")
    else:
        w = Window.partitionBy(file_col).orderBy(order_col)
        df = df.withColumns({"__next": F.lead("__f").over(w), "__pf": F.lag("__f").over(w),
                             "__pr": F.lag("__r").over(w), "__ppf": F.lag("__f", 2).over(w)})

        def middle(before: str, floored: str, rounded: str, after: str) -> Column:
            """The snapped second of a row that is not the last of its file."""
            f, nxt = F.col(floored), F.col(after)
            near = nxt.isin(f, f + 1) if mode == "gap" else nxt == f
            return F.when(F.col(before).isNull() | near, f).otherwise(F.col(rounded))

        snapped = (F.when(F.col("__next").isNotNull(), middle("__pf", "__f", "__r", "__next"))
                   .when(middle("__ppf", "__pf", "__pr", "__f") == F.col("__f"), F.col("__r"))
                   .otherwise(F.col("__f")))
    return (df.withColumn("ts_snapped", add_micros(F.col("ts"), snapped * 1000000 - F.col("__us")))
            .drop("__us", "__f", "__r", "__next", "__pf", "__pr", "__ppf"))


def dedup_lowest_speed(snapped: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One record per file and snapped second, output as ``ts``.

    Preference: the lowest speed other than zero, then a null speed, then a
    zero speed; remaining ties go to the smallest ``line_no``.
    """
    cls = (F.when(F.col("speed").isNull(), 1).when(F.col("speed") == 0, 2).otherwise(0))
    w = Window.partitionBy(file_col, "ts_snapped").orderBy(cls, F.col("speed").asc_nulls_last(), "line_no")
    more = [config.WHOLE] if config.WHOLE in snapped.columns else []
    return (snapped.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .select(file_col, F.col("ts_snapped").alias("ts"), "line_no", *config.RECORD_COLUMNS, *more))


def dedup_first(snapped: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One record per file and snapped second: the one with the smallest ``line_no``."""
    w = Window.partitionBy(file_col, "ts_snapped").orderBy("line_no")
    return (snapped.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .select(file_col, F.col("ts_snapped").alias("ts"), "line_no", *config.RECORD_COLUMNS))


def module_merge(framework: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two per-second record sets, second by second.

    One row per ``(source_file, ts)`` present on either side; each field takes
    the ``framework`` value when that side has the second and a non-null
    value, else the ``others`` value.  ``line_no`` is the smaller of the two.
    """
    columns = ("line_no", *config.RECORD_COLUMNS)
    f = framework.select("source_file", "ts", *[F.col(c).alias("f_" + c) for c in columns])
    o = others.select("source_file", "ts", *[F.col(c).alias("o_" + c) for c in columns])
    return f.join(o, ["source_file", "ts"], "full").select(
        "source_file", "ts", F.least("f_line_no", "o_line_no").alias("line_no"),
        *[F.coalesce("f_" + c, "o_" + c).alias(c) for c in config.RECORD_COLUMNS])


def log_dates(records: DataFrame) -> DataFrame:
    """Distinct ``(source_file, log_date)``: the raw date fields that are valid yyyy-MM-dd dates."""
    dates = records.select("source_file", "date").distinct()
    return dates.select("source_file", iso_date(F.col("date")).alias("log_date")).where("log_date IS NOT NULL")
