"""Raw-log audits: find lines that would trip the parser, and report them readably.

Audits read ``log_lines`` rows (prompt lines included) and return the
offending rows unchanged, so they can share one scan of the landed logs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark import config
from fleetspark.functions.text import escape_invisible, pipe_count
from fleetspark.operators.ranking import ordered_position

AUDITS = ("field_count", "date_prefix", "prompt")
DEFAULT_PREFIX = "2024-04-"


def field_count_flag(n: int = config.LOG_FIELD_COUNT):
    return pipe_count(F.col("line")) != n - 1


def date_prefix_flag(prefix: str = DEFAULT_PREFIX):
    return (F.octet_length("line") < 10) | ~F.col("line").startswith(prefix)


def prompt_flag():
    return F.col("line").startswith(">")


def audit_field_count(lines: DataFrame, n: int = config.LOG_FIELD_COUNT) -> DataFrame:
    """Lines (terminator included) without exactly ``n - 1`` pipes."""
    return lines.where(field_count_flag(n))


def audit_date_prefix(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Lines shorter than 10 bytes (UTF-8, terminator included) or not starting with ``prefix``."""
    return lines.where(date_prefix_flag(prefix))


def audit_prompt_lines(lines: DataFrame) -> DataFrame:
    """Lines starting with the modem prompt '>'."""
    return lines.where(prompt_flag())


def audit_report_rows(findings: DataFrame) -> DataFrame:
    """Findings as report rows ``file, line_number, line_content`` with invisible characters written out."""
    return findings.select(F.col("source_file").alias("file"), F.col("line_no").alias("line_number"),
                           escape_invisible(F.col("line")).alias("line_content"))


def audit_all(lines: DataFrame, n: int = config.LOG_FIELD_COUNT, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All three audits in one pass: ``audit, file, line_number, line_content``.

    Each line is tested once against the three rules; a line found by two
    audits appears once per audit.
    """
    flags = F.array(
        F.when(field_count_flag(n), F.lit("field_count")),
        F.when(date_prefix_flag(prefix), F.lit("date_prefix")),
        F.when(prompt_flag(), F.lit("prompt")),
    )
    hits = lines.select("source_file", "line_no", "line", F.explode(F.array_compact(flags)).alias("audit"))
    return hits.select("audit", F.col("source_file").alias("file"), F.col("line_no").alias("line_number"),
                       escape_invisible(F.col("line")).alias("line_content"))


def _count_code_points(batches):
    for pdf in batches:
        text = "".join(pdf["line"].tolist())
        if not text:
            continue
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        values, counts = np.unique(codes, return_counts=True)
        yield pd.DataFrame({"code_point": values.astype("int32"),
                            "character": [chr(int(v)) for v in values],
                            "occurrences": counts.astype("int64")})


def character_census(lines: DataFrame) -> DataFrame:
    """Every distinct code point in the lines with its total count: ``code_point, character, occurrences``.

    Each task counts its own batches with numpy (partial counts), so only one
    small row per distinct character and task is shuffled.
    """
    partial = lines.select("line").mapInPandas(_count_code_points,
                                               "code_point int, character string, occurrences long")
    return partial.groupBy("code_point", "character").agg(F.sum("occurrences").alias("occurrences"))


def distinct_errors(messages: DataFrame, names: list[str] | None = None,
                    prefix: str = "failed_files_") -> DataFrame:
    """Distinct message lines of the chosen run logs, with their 1-based rank in code-point order."""
    chosen = (messages.where(F.col("log_name").isin(names)) if names is not None
              else messages.where(F.col("log_name").startswith(prefix)))
    return ordered_position(chosen.select("line").distinct(), [F.col("line")], out="rank")
