"""DuckDB statements of what some queries return, over the input tables registered as views."""

from fleetspark.plans.archives import (ARCHIVE_CATALOG_SQL, CATALOG_DATE_RANGE_SQL, FLEET_SCAN_SQL,
                                       FLEET_SEMI_JOIN_SQL, SPLIT_EXTRA_DAYS_SQL)
from fleetspark.plans.audits import DISTINCT_ERRORS_SQL
from fleetspark.plans.rosters import ROSTER_CLEAN_SQL, ROSTER_SCAN_SQL

ORACLE_SQL: dict[str, str] = {
    "roster_scan": ROSTER_SCAN_SQL,
    "roster_clean": ROSTER_CLEAN_SQL,
    "archive_catalog": ARCHIVE_CATALOG_SQL,
    "catalog_date_range": CATALOG_DATE_RANGE_SQL,
    "split_extra_days": SPLIT_EXTRA_DAYS_SQL,
    "fleet_scan": FLEET_SCAN_SQL,
    "fleet_semi_join": FLEET_SEMI_JOIN_SQL,
    "distinct_errors": DISTINCT_ERRORS_SQL,
}
