"""Small daily speed summaries by route, from which any range of days is answered without reading rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.plans.inputs import curation_run
from fleetspark.session import fresh_subdir

QUANTILE_SIZE = 2000  # ranks are off by about 0.1 %
DISTINCT_SIZE = 14  # 2^14 registers: counts are off by about 1 %


def daily_summaries(curated: DataFrame) -> DataFrame:
    """``route, day, moving_rows, speeds, buses``: one row per route and day, whatever the number of curated rows."""
    return curated.where("speed > 0").groupBy("route", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("moving_rows"), F.kll_sketch_agg_double("speed", F.lit(QUANTILE_SIZE)).alias("speeds"),
        F.hll_sketch_agg("bus_id", F.lit(DISTINCT_SIZE)).alias("buses"))


def store_summaries(summaries: DataFrame, table: str) -> None:
    """Add the summaries' days to ``table``, or replace them; all other days stay as they are."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def speeds_between(spark: SparkSession, table: str, first_day: str, last_day: str) -> DataFrame:
    """Speed quantiles and number of buses per route from ``first_day`` to ``last_day``, from the summaries alone."""
    days = spark.read.schema("route string, moving_rows long, speeds binary, buses binary, day date").parquet(table).where(
        F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    joined = days.groupBy("route").agg(F.sum("moving_rows").alias("moving_rows"), F.kll_merge_agg_double("speeds").alias("speeds"),
                                       F.hll_union_agg("buses").alias("buses"))
    quantiles = {f"p{n}": F.kll_sketch_get_quantile_double("speeds", F.lit(n / 100).cast("double")) for n in (50, 90, 99)}
    return joined.select("route", "moving_rows", *[q.alias(n) for n, q in quantiles.items()],
                         F.hll_sketch_estimate("buses").alias("buses"))


def speed_sketches(spark: SparkSession, folder: str, first_day: str = "2024-04-25", last_day: str = "2024-04-27",
                   table: str | None = None) -> DataFrame:
    """Store the daily summaries of all logs in ``table`` (default: a new one) and answer a range of days from them."""
    table = table or fresh_subdir(spark, "speed-summaries")
    store_summaries(daily_summaries(curation_run(spark, folder).curated), table)
    return speeds_between(spark, table, first_day, last_day)
