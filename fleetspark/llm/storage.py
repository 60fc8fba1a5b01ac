"""Lineage cuts and gapless numbering that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or else its SQL warehouse folder: both are reached by all executors."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and go on from the written copy."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame, broadcast_below: int = 0) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it again.

    Unlike a checkpoint, the table has a known size, by which Spark decides
    whether a later join may broadcast it.  A table of fewer than
    ``broadcast_below`` bytes is broadcast in any case.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    if broadcast_below:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if files.getContentSummary(target).getLength() < broadcast_below:
            return F.broadcast(table)
    return table


def with_position(df: DataFrame) -> DataFrame:
    """Fix every row's place (``__part``, ``__at``) by writing the rows once.

    Partition numbers may change when a stage runs again, so they are only
    safe to count on after they were written.
    """
    return checkpointed(df.withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}))


def numbered(placed: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    ``placed`` comes from :func:`with_position`; ``group`` must not be null.
    Rows are numbered within (group, written partition) and shifted by the
    group's rows in earlier partitions, so a group that holds most of the
    table is spread over as many tasks as the table has partitions.
    """
    counts = placed.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy(group, "__part").orderBy("__at")) - 1
    return (placed.withColumn("__place", place).join(starts, [group, "__part"])
            .withColumn(name, (F.col("__start") + F.col("__place")).cast("long"))
            .drop("__part", "__at", "__place", "__start"))


def utf8_size(text: Column) -> Column:
    """Bytes of the UTF-8 form of ``text``, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
