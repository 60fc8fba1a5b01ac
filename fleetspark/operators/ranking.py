"""Positions in a global order without moving all rows into one task.

``Window.orderBy`` without a partition sends every row to a single task.
``ordered_position`` instead range-partitions the rows by the ordering,
numbers them inside each range, and adds the row counts of the lower ranges
(a table with one row per range and group) as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import stored


def ordered_position(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                     out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within its ``group``.

    Ties are broken by whatever else is in ``order``; pass a total order for a
    deterministic result.  Range boundaries come from a sample and differ from
    run to run, so the rows are stored once together with their range, and
    both the numbering and the counts read that copy.
    """
    ranged = df.repartitionByRange(*[F.col(g) for g in group], *order)
    keyed = stored(ranged.withColumn("__range", F.spark_partition_id()))
    local = Window.partitionBy("__range", *group).orderBy(*order)
    counts = keyed.groupBy("__range", *group).agg(F.count(F.lit(1)).alias("__n"))
    lower = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", *group, F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__before"))
    return (keyed.withColumn("__local", F.row_number().over(local)).join(offsets, ["__range", *group])
            .withColumn(out, (F.col("__before") + F.col("__local")).cast("int"))
            .drop("__range", "__local", "__before"))
