"""Daily operator rosters.

Rosters land as one CSV per service day named ``roster_<yyyy-MM-dd>.csv``;
the landing table holds their rows as text with the file name and row order.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROSTER_TEXT_COLUMNS = (
    "bus", "operator", "route", "uts_depot", "scheduled_po", "scheduled_pi",
    "actual_po", "actual_pi", "unscheduled_po",
)


def roster_date(roster_file) -> F.Column:
    """The service date in a roster file name ``roster_<yyyy-MM-dd>.csv``, else null."""
    text = F.regexp_extract(roster_file, r"^roster_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv\z", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def roster_scan(rosters: DataFrame) -> DataFrame:
    """Roster rows with ``service_date`` from their file name; other files are skipped.

    Text columns are copied unchanged; repeated rows stay.
    """
    return (rosters.select("roster_row_id", roster_date(F.col("roster_file")).alias("service_date"),
                           "row_no", *ROSTER_TEXT_COLUMNS)
            .where("service_date IS NOT NULL"))


ROSTER_FIELDS = ("roster_row_id", "row_no", *ROSTER_TEXT_COLUMNS)


def _read_rosters(batches):
    csv.field_size_limit(2**31 - 1)
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
            header = [name.strip() for name in next(lines, [])]
            rows = [dict(zip(header, (value or None for value in line))) for line in lines if line]
            yield pd.DataFrame([[row.get(name) for name in ROSTER_FIELDS] for row in rows], columns=ROSTER_FIELDS,
                               dtype=object).assign(roster_file=path.rsplit("/", 1)[-1])


def landed_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of headed roster CSV files into the layout of the landing table.

    Columns are found by name, spaces around the names aside.  An empty field
    is null; every other value stays as it is.  A file is one service day.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path", "content")
    rows = files.mapInPandas(_read_rosters, ", ".join(f"{name} string" for name in (*ROSTER_FIELDS, "roster_file")))
    return rows.withColumns({name: F.col(name).try_cast("bigint") for name in ("roster_row_id", "row_no")})
