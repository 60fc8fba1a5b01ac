"""The whole curation over the small tables: keys, invariants and partition independence."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetspark.plans import curated, reports
from fleetspark.plans.inputs import curation_run
from fleetspark.sources import logs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_curated_key_unique_and_stages_only_remove(spark, folder):
    run = curation_run(spark, folder)
    key = ["source_file", "shift_id", "ts"]
    stages = [run.traces, run.forward, run.false_zeros_removed, run.short_zeros_removed, run.cleaned]
    previous = None
    for stage in stages:
        k = set(keys(stage, key))
        assert len(k) == stage.count()
        if previous is not None:
            assert k <= previous
        previous = k
    cur = run.curated
    assert cur.count() == cur.select("source_file", "shift_id", "datetime").distinct().count()
    assert cur.where(F.col("map_grouping").isNull() | F.col("gps_speed").isNull()).count() == 0


def test_fault_rates_count_the_rows_each_stage_removed(spark, folder):
    run = curation_run(spark, folder)
    stages = [run.traces, run.forward, run.false_zeros_removed, run.short_zeros_removed, run.cleaned]
    left = [Counter(r.source_file for r in stage.select("source_file").collect()) for stage in stages]
    for r in reports.sensor_fault_rates(spark, folder).collect():
        n = [c[r.source_file] for c in left]
        assert (r.traced_rows, r.final_rows) == (n[0], n[4])
        assert (r.first_rows, r.false_zero_rows, r.short_zero_rows, r.cleaned_rows) == tuple(
            before - after for before, after in zip(n, n[1:]))


def test_result_does_not_depend_on_partitioning(spark, folder):
    cols = ["source_file", "shift_id", "datetime", "speed", "gps_speed", "harsh_acceleration_unique"]
    first = keys(curated.curate_logs(spark, folder), cols)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = keys(curated.curate_logs(spark, folder), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again


def test_onsets_are_curated_onset_rows(spark, folder):
    cur = curated.curate_logs(spark, folder)
    onsets = curated.harsh_event_onsets(spark, folder)
    assert onsets.count() == cur.where("harsh_acceleration_unique OR harsh_braking_unique").count()
    both = onsets.join(cur.where("harsh_acceleration_unique").select(
        "source_file", "shift_id", F.col("datetime").alias("ts")), ["source_file", "shift_id", "ts"])
    assert both.where(F.col("event") != "Harsh Acceleration").count() == 0


def test_traces_parse_the_logs_once(spark, folder, capsys):
    curation_run(spark, folder).traces.explain()
    assert capsys.readouterr().out.count("Generate posexplode") == 1


def test_second_rules_parse_the_logs_once_for_each_side(spark, folder, capsys):
    curated.curate_logs_v2(spark, folder).explain()
    assert capsys.readouterr().out.count("Generate posexplode") == 2


def test_more_logs_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(logs, "PARTITION_BYTES", 10)
    files = spark.createDataFrame([("a", bytearray(300)), ("b", bytearray(500))], "path string, content binary")
    assert logs.cluster_by_file(files).rdd.getNumPartitions() == 80


def test_cleaned_traces_stay_in_as_many_partitions_as_the_logs(spark, data_dir):
    run = curation_run(spark, os.path.join(data_dir, "sf0.001"))
    assert run.cleaned.rdd.getNumPartitions() == run.partitions > 1
