"""Ranks over many cells."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark.plans.reports import ranked_cells


def test_half_a_million_cells_rank_like_one_sorted_window(spark):
    ids = spark.range(500_000).withColumn("copies", F.explode(F.sequence(F.lit(1), 1 + F.col("id") % 3)))
    onsets = ids.select(((F.col("id") % 700 + 0.5) * 0.001).alias("lat"),
                        ((F.floor(F.col("id") / 700) + 0.5) * 0.001).alias("long"),
                        F.when(F.col("id") % 5 == 0, "brake").otherwise("accelerate").alias("event"),
                        (F.col("id") % 11 + F.col("copies")).cast("int").alias("bus_id"),
                        F.col("copies").cast("string").alias("operator"))
    ranks = ranked_cells(onsets)
    order = Window.partitionBy("event").orderBy(F.desc("onsets"), "cell_lat", "cell_long")
    checked = ranks.withColumn("expected", F.row_number().over(order))
    row = checked.agg(F.count("*").alias("cells"), F.count_if(F.col("rank") != F.col("expected")).alias("wrong"),
                      F.count_if((F.col("buses") != F.col("onsets")) | (F.col("operators") != F.col("onsets"))
                                 ).alias("miscounted")).first()
    assert (row.cells, row.wrong, row.miscounted) == (500_000, 0, 0)
