"""Depot, division, hour and label columns, and the published curated layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark import config


def division_column(division: str) -> str:
    """``division_`` plus the division lower-cased with spaces as underscores."""
    return "division_" + division.lower().replace(" ", "_")


DIVISION_COLUMNS = tuple(division_column(d) for d in config.DIVISIONS)


def depot_lookup(df: DataFrame, depots: DataFrame, code_col: str = "depot_code") -> DataFrame:
    """Add ``depot_name`` and ``division`` by exact (case-sensitive) depot code; null when unknown.

    Spark broadcasts the depots from their measured size.
    """
    dim = depots.select(F.col("depot_code").alias("__code"), "depot_name", "division").dropDuplicates(["__code"])
    return df.join(dim, F.col(code_col) == F.col("__code"), "left").drop("__code")


def division_flags(df: DataFrame, divisions=config.DIVISIONS, division_col: str = "division") -> DataFrame:
    """One boolean per division: the row's division equals it exactly (all false when unknown)."""
    return df.withColumns({division_column(d): F.coalesce(F.col(division_col) == F.lit(d), F.lit(False))
                           for d in divisions})


def hour_buckets(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``datetime_hour`` (``ts`` truncated to the hour, no zone) and ``hour_of_day``."""
    from fleetspark.functions.timecols import hour_floor

    return df.withColumns({"datetime_hour": hour_floor(F.col(ts_col)),
                           "hour_of_day": F.hour(F.col(ts_col)).cast("int")})


def label(acc: Column, brk: Column) -> Column:
    """'Harsh Acceleration' when ``acc``, else 'Harsh Braking' when ``brk``, else the text 'None'."""
    return (F.when(F.coalesce(acc, F.lit(False)), F.lit(config.LABEL_ACCELERATION))
            .when(F.coalesce(brk, F.lit(False)), F.lit(config.LABEL_BRAKING))
            .otherwise(F.lit(config.LABEL_NONE)))


def event_labels(df: DataFrame) -> DataFrame:
    """Add ``map_grouping`` (from the flags) and ``map_grouping_unique`` (from the onsets)."""
    return df.withColumns({
        "map_grouping": label(F.col("harsh_acceleration"), F.col("harsh_braking")),
        "map_grouping_unique": label(F.col("harsh_acceleration_unique"), F.col("harsh_braking_unique")),
    })


# The 34 published curated columns (snake_case names) in order, with the
# published header text of each.
CURATED_HEADERS = (
    ("lat", "Lat"), ("long", "Long"), ("heading", "Heading"), ("datetime", "DateTime"),
    ("operator", "Operator"), ("route", "Route"), ("depot", "Depot"), ("division", "Division"),
    ("utsdepot", "UTSDepot"), ("bus_id", "Bus_ID"), ("speed", "Speed"),
    ("acceleration", "Acceleration"), ("g_force", "G_Force"), ("g_force_g", "G_Force_g"),
    ("haversine", "Haversine"), ("vincenty", "Vincenty"), ("gps_speed", "GPS Speed"),
    ("gps_acceleration", "GPS_Acceleration"), ("gps_g_force", "GPS_G_Force"),
    ("gps_g_force_g", "GPS_G_Force_g"), ("harsh_acceleration", "Harsh Acceleration"),
    ("harsh_acceleration_unique", "Harsh Acceleration Unique"), ("harsh_braking", "Harsh Braking"),
    ("harsh_braking_unique", "Harsh Braking Unique"),
    ("division_north_shore", "division_north_shore"), ("division_harbor", "division_harbor"),
    ("division_midtown", "division_midtown"), ("division_east_valley", "division_east_valley"),
    ("division_west_valley", "division_west_valley"), ("division_island", "division_island"),
    ("datetime_hour", "datetime_hour"), ("hour_of_the_day", "Hour of the Day"),
    ("map_grouping", "map_grouping"), ("map_grouping_unique", "map_grouping_unique"),
)
CURATED_COLUMNS = tuple(c for c, _ in CURATED_HEADERS)
GPS_COLUMNS = ("haversine", "vincenty", "gps_speed", "gps_acceleration", "gps_g_force", "gps_g_force_g")
LAYOUTS = {
    34: CURATED_COLUMNS,
    28: tuple(c for c in CURATED_COLUMNS if c not in GPS_COLUMNS),
    11: ("lat", "long", "heading", "speed", "datetime", "operator", "acceleration", "depot",
         "division", "utsdepot", "bus_id"),
}
LINEAGE = ("source_file", "shift_id")


def curated_project(curated: DataFrame, layout: int = 28, lineage: bool = True) -> DataFrame:
    """Project curated rows to the 34, 28 or 11 column layout (lineage columns follow)."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout}; choose one of {sorted(LAYOUTS)}")
    cols = list(LAYOUTS[layout]) + (list(LINEAGE) if lineage else [])
    return curated.select(*cols)
