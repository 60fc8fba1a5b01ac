"""Raw-log audit queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark import config
from fleetspark.operators import audit
from fleetspark.session import fresh_subdir
from fleetspark.sources.logs import log_lines
from fleetspark.sources.sinks import REPORT_CSV, write_audit_reports
from fleetspark.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_lines(read_table(spark, folder, "log_files"))


def audit_field_count(spark: SparkSession, folder: str, n: int = config.LOG_FIELD_COUNT) -> DataFrame:
    """Raw lines without exactly ``n`` fields."""
    return audit.audit_field_count(_lines(spark, folder), n)


def audit_date_prefix(spark: SparkSession, folder: str, prefix: str = audit.DEFAULT_PREFIX) -> DataFrame:
    """Raw lines too short or not starting with ``prefix``, the expected year and month."""
    return audit.audit_date_prefix(_lines(spark, folder), prefix)


def audit_prompt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines starting with the modem prompt."""
    return audit.audit_prompt_lines(_lines(spark, folder))


def audit_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Field-count findings as an escaped report, written as CSV (nothing written without findings)."""
    rows = audit.audit_report_rows(audit.audit_field_count(_lines(spark, folder)))
    target = out or fresh_subdir(spark, "audit-report")
    if not rows.isEmpty():
        (rows.withColumnRenamed("file", "File").withColumnRenamed("line_number", "Line Number")
         .withColumnRenamed("line_content", "Line Content")
         .write.mode("overwrite").options(**REPORT_CSV).csv(target))
    return rows


def audit_logs(spark: SparkSession, folder: str, out: str | None = None, n: int = config.LOG_FIELD_COUNT,
               prefix: str = audit.DEFAULT_PREFIX) -> DataFrame:
    """All three audits in one pass; one escaped CSV report per audit that has findings."""
    findings = audit.audit_all(_lines(spark, folder), n, prefix)
    write_audit_reports(findings, out or fresh_subdir(spark, "audit-logs"))
    return findings


def character_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct character in the landed logs with its count."""
    return audit.character_census(_lines(spark, folder))


def distinct_errors(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Sorted distinct lines of the named run logs (default: all error logs)."""
    return audit.distinct_errors(read_table(spark, folder, "run_messages"), names)


# Reference statement (DuckDB, input tables registered as views) of the sorted distinct error lines.
DISTINCT_ERRORS_SQL = """
SELECT line, CAST(row_number() OVER (ORDER BY line COLLATE "C") AS INTEGER) AS rank
FROM (SELECT DISTINCT line FROM run_messages WHERE starts_with(log_name, 'failed_files_')) d
"""
