"""Jobs that write files and tables."""

import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.operators.enrich import CURATED_COLUMNS
from fleetspark.plans import curated
from fleetspark.plans.inputs import curation_run
from fleetspark.sources.sinks import _writer, curated_write


def test_curation_refuses_an_existing_output_folder(spark, data_dir, scratch):
    with pytest.raises(FileExistsError):
        curated.curate_logs(spark, os.path.join(data_dir, "sf0.001"), scratch)
    assert os.listdir(scratch) == []


def test_a_log_sent_again_keeps_both_results(spark, data_dir, scratch):
    rows = curation_run(spark, os.path.join(data_dir, "sf0.001")).curated.limit(5).withColumns(
        {"operator": F.lit("7"), "source_file": F.lit("landing/day1/log.txt")})
    again = rows.withColumn("source_file", F.lit("landing/day2/log.txt"))
    listed = curated_write(rows.unionByName(again), scratch).collect()
    assert sorted((r.source_file, r.file_name, r.row_count) for r in listed) == [
        (f"landing/day{d}/log.txt", "log-7-vlogdata.csv", 5) for d in (1, 2)]
    for d in (1, 2):
        with open(os.path.join(scratch, f"landing/day{d}/log-7-vlogdata.csv")) as f:
            assert len(f.readlines()) == 6


def test_files_are_written_from_the_batch_itself(scratch):
    batch = pa.RecordBatch.from_pydict({"path": [f"{n}.csv" for n in range(20)], "__data": ["é" * 500_000] * 20})
    assert list(_writer(scratch)([])) == []  # loads what the writer imports
    tracemalloc.start()
    assert [out.column("bytes").to_pylist() for out in _writer(scratch)([batch])] == [[1_000_000] * 20]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000 and os.path.getsize(os.path.join(scratch, "19.csv")) == 1_000_000
