"""A curated table brought up to date equals curating everything anew; folders of files equal the tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetspark.plans.curation import CurationRun
from fleetspark.plans.updates import curated_table, logs_named_in, update_curated_table
from fleetspark.tables import read_table

COLUMNS = ["source_file", "shift_id", "datetime", "operator", "depot", "speed", "gps_speed", "harsh_braking_unique"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_updates_equal_curating_anew(spark, data_dir, scratch):
    files, rosters, depots = (read_table(spark, os.path.join(data_dir, "sf0.001"), name)
                              for name in ("log_files", "rosters", "depots"))
    names = sorted(r.path for r in files.select("path").collect())
    table = os.path.join(scratch, "table")
    changes = [
        (files.where(F.col("path") != names[0]), rosters, depots),  # a log arrives later
        (files, rosters.where("roster_row_id % 3 > 0"), depots),  # it came, and shifts are gone
        (files.where(F.col("path") != names[-1]), rosters, depots.withColumn("depot_name", F.lit("renamed"))),
    ]
    for number, (logs, shifts, places) in enumerate(changes, 1):
        done = update_curated_table(logs, shifts, places, table)
        got = curated_table(spark, table)
        assert rows(got) == rows(CurationRun(logs, shifts, places).curated)
        assert done.written > 0 and got.agg(F.max("run")).first()[0] in (number, None)
        assert sum(update_curated_table(logs, shifts, places, table)[:2]) == 0
    assert len(os.listdir(os.path.join(table, "rows"))) == len(changes)


def test_logs_are_not_moved_to_be_chosen(spark):
    files = spark.createDataFrame([("a", b"1"), ("b", b"2"), ("c", b"3")], "path string, content binary")
    named = spark.createDataFrame([("a",), ("c",), ("c",)], "source_file string").localCheckpoint()
    chosen = logs_named_in(files, named)
    assert sorted(r.path for r in chosen.collect()) == ["a", "c"]
    assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
