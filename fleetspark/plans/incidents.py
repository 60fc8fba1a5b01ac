"""Reports on harsh events that look beyond one bus: places where they pile up and buses close by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import places
from fleetspark.plans.curated import harsh_onsets
from fleetspark.plans.curation import CurationRun
from fleetspark.plans.inputs import curation_run


def harsh_event_clusters(spark: SparkSession, folder: str, radius_m: float = 100.0, min_events: int = 3) -> DataFrame:
    """Places where harsh events pile up, of any shape and not cut by a map grid."""
    return places.event_clusters(harsh_onsets(curation_run(spark, folder).curated), radius_m, min_events)


def onsets_and_sightings(run: CurationRun) -> tuple[DataFrame, DataFrame]:
    """The run's harsh event onsets and its per-second records, each with the ``bus`` in the file's name."""
    buses = run.file_buses.select("source_file", F.col("bus_regex").alias("bus"))
    return (harsh_onsets(run.curated).join(buses, "source_file"),
            run.per_second.select("source_file", "ts", "lat", "long").join(buses, "source_file"))


def buses_near_event(spark: SparkSession, folder: str, radius_m: float = 100.0, seconds: int = 5) -> DataFrame:
    """Other buses that were close by when a harsh event began."""
    return places.near_buses(*onsets_and_sightings(curation_run(spark, folder)), radius_m, seconds)
