"""Keeping a curated table up to date by curating again only what changed.

Curated rows of one log file and shift depend on nothing but that file, that
shift and its depot.  The table therefore stores a digest of these inputs for
every such pair.  A run compares the digests with those of the present inputs
and curates the pairs that differ.

``pairs/run=<n>`` lists the pairs after run ``n`` and is written last, so a run
that broke off leaves nothing to see; ``rows/load=<id>`` holds the rows that one
run wrote and is never changed.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import CURRENT, CurationRules
from fleetspark.operators.enrich import depot_lookup
from fleetspark.operators.roster import SHIFT_COLUMNS, roster_for_logs
from fleetspark.plans.curation import CurationRun
from fleetspark.session import path_exists, stored

PAIR = ["source_file", "shift_id"]
FILES = "source_file string, file_digest string, dates array<date>"
PAIRS = "source_file string, shift_id long, digest string, load string, written_in int"


class Update(NamedTuple):
    """What a run did: pairs written anew, removed and left as they were."""

    written: int
    removed: int
    kept: int


def _latest_run(spark: SparkSession, table: str) -> int:
    if not path_exists(spark, f"{table}/pairs"):
        return 0
    return spark.read.schema(f"{PAIRS}, run int").parquet(f"{table}/pairs").agg(F.max("run")).first()[0] or 0


def _state(spark: SparkSession, table: str, name: str, schema: str, run: int) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/{name}/run={run}") if run else spark.createDataFrame([], schema)


def logs_named_in(files: DataFrame, named: DataFrame) -> DataFrame:
    """The log files whose path is a ``source_file`` of ``named``.

    The names go to the logs: whole files are neither moved nor sorted for it.
    """
    names = F.broadcast(named.select("source_file").distinct())
    return files.join(names, F.col("path") == F.col("source_file"), "left_semi")


def update_curated_table(files: DataFrame, rosters: DataFrame, depots: DataFrame, table: str,
                         rules: CurationRules = CURRENT) -> Update:
    """Bring ``table`` (a folder, made if absent) up to the present logs, rosters and depots.

    A log is parsed only if it is new or changed, or if one of its shifts is.
    Without any change nothing is written.
    """
    spark = files.sparkSession
    last = _latest_run(spark, table)
    known = _state(spark, table, "files", FILES, last)
    digests = stored(files.select(F.col("path").alias("source_file"), F.sha2(
        F.concat(F.encode("file_name", "utf-8"), F.encode(F.lit("\n"), "utf-8"), "content"), 256).alias("file_digest")))
    same_log = known.join(digests, ["source_file", "file_digest"], "left_semi")
    new_log = digests.join(same_log, "source_file", "left_anti")
    dates = CurationRun(logs_named_in(files, new_log), rosters, depots, rules).dates
    dates = dates.groupBy("source_file").agg(F.array_sort(F.collect_list("log_date")).alias("dates"))
    logs = stored(same_log.select("source_file", "file_digest", "dates").unionByName(
        new_log.join(dates, "source_file", "left").select("source_file", "file_digest", "dates")))

    whole = CurationRun(files, rosters, depots, rules)
    log_dates = logs.select("source_file", F.explode("dates").alias("log_date"))
    pairs = depot_lookup(roster_for_logs(whole.file_buses, log_dates, whole.shifts), depots).join(
        logs.select("source_file", "file_digest"), "source_file")
    made_of = F.to_json(F.struct("file_digest", *SHIFT_COLUMNS, "depot_name", "division"))
    pairs = stored(pairs.select("source_file", *SHIFT_COLUMNS, F.sha2(made_of, 256).alias("digest")))

    before = _state(spark, table, "pairs", PAIRS, last)
    kept = before.join(pairs, [*PAIR, "digest"], "left_semi")
    changed = stored(pairs.join(before, [*PAIR, "digest"], "left_anti"))
    counts = Update(changed.count(), before.join(pairs, PAIR, "left_anti").count(), kept.count())
    if last and not counts.written and not counts.removed and new_log.isEmpty() and known.count() == logs.count():
        return counts

    load = uuid.uuid4().hex
    run = CurationRun(logs_named_in(files, changed), rosters, depots, rules)
    run.pairs = changed.select("source_file", *SHIFT_COLUMNS)
    run.curated.write.parquet(f"{table}/rows/load={load}")
    logs.write.parquet(f"{table}/files/run={last + 1}")
    (kept.unionByName(changed.select(*PAIR, "digest", F.lit(load).alias("load"), F.lit(last + 1).alias("written_in")))
     .write.parquet(f"{table}/pairs/run={last + 1}"))
    return counts


def curated_table(spark: SparkSession, table: str) -> DataFrame:
    """The curated rows of ``table`` as of its latest run; ``run`` is the run that wrote them."""
    pairs = _state(spark, table, "pairs", PAIRS, _latest_run(spark, table))
    rows = spark.read.parquet(f"{table}/rows")
    return rows.join(pairs.select(*PAIR, "load", F.col("written_in").alias("run")), [*PAIR, "load"]).select(
        *[c for c in rows.columns if c != "load"], "run")
