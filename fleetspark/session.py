"""Spark session helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fleetspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    Timestamps in the data are naive wall-clock values; the session zone is
    pinned to UTC so that conversions never shift them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (else the SQL warehouse folder).

    Jobs put checkpoints and their default outputs there, never in a
    machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # the warehouse folder is the other location a cluster names as shared
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def fresh_subdir(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """A new, not yet existing folder below ``parent`` (default: the shared folder), for one run of a job."""
    return os.path.join(parent or shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; later steps and retries read that copy."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whichever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)
