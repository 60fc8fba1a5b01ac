"""The curation pipeline: landed logs + rosters + depots -> curated per-second table.

``CurationRun`` builds every intermediate stage of one lazy plan once, so jobs
and reports that need several stages (for example the per-stage removal
counts) share a single plan.  Only one shuffle moves log data: the raw files
are clustered by path before they are exploded into lines, and every later
window (file order, per-second dedup, shift traces) runs inside those
partitions.  Rosters and depots are small dimension inputs joined to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.config import CURRENT, CurationRules
from fleetspark.operators import cleaning, enrich, motion, parse, roster, timeline
from fleetspark.session import stored
from fleetspark.sources.logs import apparent_dates, cluster_by_file, log_lines, partition_count
from fleetspark.sources.rosters import roster_scan

TRACE_COLUMNS = ("source_file", "shift_id", "ts", "line_no", "bus_id", "operator", "route", "depot_code",
                 "lat", "long", "heading", "speed_mph")
SHIFT_FACTS = ("bus_id", "operator", "route", "depot_code")
CLEAN_COLUMNS = TRACE_COLUMNS + motion.MEASURE_COLUMNS


def clean_and_detect(trace: DataFrame, rules: CurationRules = CURRENT, partitions: int | None = None) -> DataFrame:
    """Two cleaning passes around repeated measurement.

    measure; gated spikes; stale fixes; GPS outliers; measure; ungated spikes;
    stale fixes; GPS outliers; measure.  Within a pass the droppers use that
    pass's measurements while neighbours are the rows surviving each step.

    What is the same on all rows of a shift goes through the many windows as one value.
    """
    df = trace.select(*[c for c in trace.columns if c not in SHIFT_FACTS], F.struct(*SHIFT_FACTS).alias("__shift"))
    df = motion.measure(df, rules, partitions)
    for gated in (True, False):
        df = cleaning.drop_speed_spikes(df, gated=gated, delta=rules.spike_delta_mph, span=rules.spike_span)
        df = cleaning.drop_stale_fixes(df)
        df = cleaning.drop_gps_outliers(df, rules.gps_outlier_factor, rules.gps_outlier_delta_mph,
                                        rules.gps_outliers_braking_only)
        df = motion.measure(df, rules, partitions)
    kept = [c for c in trace.columns if c not in motion.MEASURE_COLUMNS]
    return df.select(*[F.col("__shift")[c].alias(c) if c in SHIFT_FACTS else c for c in kept], *motion.MEASURE_COLUMNS)


def finish_curated(measured: DataFrame, depots: DataFrame) -> DataFrame:
    """Depot lookup, division flags, hour buckets and labels; the 34 curated columns plus lineage."""
    df = enrich.depot_lookup(measured, depots)
    df = enrich.division_flags(df)
    df = enrich.hour_buckets(df)
    df = enrich.event_labels(df)
    out = df.select(
        "lat", "long", "heading", F.col("ts").alias("datetime"), "operator", "route",
        F.col("depot_name").alias("depot"), "division", F.col("depot_code").alias("utsdepot"), "bus_id",
        F.col("speed_mph").alias("speed"), *motion.MEASURE_COLUMNS[:9],
        "harsh_acceleration", "harsh_acceleration_unique", "harsh_braking", "harsh_braking_unique",
        *enrich.DIVISION_COLUMNS, "datetime_hour", F.col("hour_of_day").alias("hour_of_the_day"),
        "map_grouping", "map_grouping_unique", "source_file", "shift_id")
    doubles = [f.name for f in out.schema.fields if f.dataType.typeName() == "double"]
    return out.na.fill(0.0, subset=doubles)


@dataclass
class CurationRun:
    """All stages of the current curation over one set of inputs."""

    files: DataFrame  # path, file_name, modified_at, content
    rosters: DataFrame  # landed roster rows
    depots: DataFrame | None = None
    rules: CurationRules = CURRENT
    cluster: bool = True
    checkpoint: bool = False  # store the shift traces once, for jobs that read several later stages
    pairs: DataFrame | None = None  # log files and their shifts, where others than ``file_shifts`` are wanted

    # -- logs ---------------------------------------------------------------
    @cached_property
    def partitions(self) -> int | None:
        return partition_count(self.files) if self.cluster else None

    @cached_property
    def clustered(self) -> DataFrame:
        return cluster_by_file(self.files, partitions=self.partitions) if self.cluster else self.files

    @cached_property
    def lines(self) -> DataFrame:
        return log_lines(self.clustered, with_fields=True)

    @cached_property
    def prompt_free(self) -> DataFrame:
        return parse.drop_prompt_lines(self.lines)

    @cached_property
    def records(self) -> DataFrame:
        return parse.log_parse(self.prompt_free)

    @cached_property
    def timed(self) -> DataFrame:
        """Records with a valid time; ``whole`` says whether all of their columns are filled."""
        return roster.with_whole(parse.event_time(self.records).where("ts IS NOT NULL"))

    @cached_property
    def snapped(self) -> DataFrame:
        return timeline.snap_seconds(self.timed, self.rules.snap_mode)

    @cached_property
    def per_second(self) -> DataFrame:
        return timeline.dedup_lowest_speed(self.snapped)

    @cached_property
    def dates(self) -> DataFrame:
        return timeline.log_dates(self.per_second)

    @cached_property
    def file_buses(self) -> DataFrame:
        return parse.bus_id_from_name(self.files)

    # -- rosters ------------------------------------------------------------
    @cached_property
    def roster(self) -> DataFrame:
        return roster_scan(self.rosters)

    @cached_property
    def roster_clean(self) -> DataFrame:
        return roster.roster_clean(self.roster)

    @cached_property
    def roster_timed(self) -> DataFrame:
        return roster.shift_times(self.roster_clean)

    @cached_property
    def shifts(self) -> DataFrame:
        return roster.roster_shifts(self.roster_timed)

    @cached_property
    def file_shifts(self) -> DataFrame:
        return roster.roster_for_logs(self.file_buses, self.dates, self.shifts)

    # -- traces -------------------------------------------------------------
    @cached_property
    def judged(self) -> DataFrame:
        """Per-second records of the shifts, with ``whole``."""
        if self.pairs is not None:
            return roster.shift_interval_join(self.per_second, self.pairs)
        near = roster.roster_for_logs(self.file_buses, apparent_dates(self.clustered), self.shifts)
        return roster.rostered_records(self.per_second, near)

    @cached_property
    def tagged(self) -> DataFrame:
        return self.judged.drop(config.WHOLE)

    @cached_property
    def complete(self) -> DataFrame:
        return roster.drop_incomplete(self.judged).drop(config.WHOLE)

    @cached_property
    def traces(self) -> DataFrame:
        """Shift traces in mph.

        With ``checkpoint`` this stage is written to the shared checkpoint
        folder (keeping its partitioning by file): it cuts the lineage after
        the shift join, so a lost executor recomputes from here rather than
        from the raw files, and reports that count several later stages read
        it instead of recomputing the join.
        """
        df = motion.speed_to_mph(self.complete, self.rules.mph_factor, self.rules.mph_digits)
        df = df.select(*TRACE_COLUMNS)
        return stored(df) if self.checkpoint else df

    @cached_property
    def forward(self) -> DataFrame:
        return motion.forward_time_filter(self.traces)

    @cached_property
    def false_zeros_removed(self) -> DataFrame:
        return cleaning.drop_false_zeros(self.forward, self.rules.false_zero_jump_deg)

    @cached_property
    def short_zeros_removed(self) -> DataFrame:
        """Traces after the first cleaners (the input of the cleaning passes)."""
        return cleaning.drop_short_zeros(self.false_zeros_removed, self.rules.short_zero_max_len)

    @cached_property
    def measured(self) -> DataFrame:
        """Rows after the first cleaning stages with one measurement (the input of the cleaning passes)."""
        return motion.measure(self.short_zeros_removed, self.rules, self.partitions)

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_and_detect(self.short_zeros_removed, self.rules, self.partitions).select(*CLEAN_COLUMNS)

    @cached_property
    def curated(self) -> DataFrame:
        if self.depots is None:
            raise ValueError("the depot dimension is needed for curated output")
        return finish_curated(self.cleaned, self.depots)

    # -- ledger -------------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        """Over-long lines (stage 'parse') and records without a valid time (stage 'time')."""
        return parse.line_rejects(self.prompt_free)
