"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from fleetspark.plans import archives, audits, rosters
from fleetspark.plans.oracle import ORACLE_SQL

FUNCS = {
    "roster_scan": rosters.roster_scan, "roster_clean": rosters.roster_clean,
    "archive_catalog": archives.archive_catalog, "catalog_date_range": archives.catalog_date_range,
    "split_extra_days": archives.split_extra_days, "fleet_scan": archives.fleet_scan,
    "fleet_semi_join": archives.fleet_semi_join, "distinct_errors": audits.distinct_errors,
}
TABLES = ("rosters", "log_archives", "fleet_lists", "run_messages")


def norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, data_dir, sf, name):
    folder = os.path.join(data_dir, sf)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    df = FUNCS[name](spark, folder)
    assert canon(df.collect()) == canon(expected)
