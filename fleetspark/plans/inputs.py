"""Loading the service's input tables from one folder into a curation run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetspark.config import CURRENT, CurationRules
from fleetspark.plans.curation import CurationRun
from fleetspark.tables import read_table


def curation_run(spark: SparkSession, folder: str, rules: CurationRules = CURRENT,
                 cluster: bool = True) -> CurationRun:
    """A curation run over ``log_files``, ``rosters`` and ``depots`` of ``folder``.

    Row-wise stages need no clustering by file; pass ``cluster=False`` for them.
    """
    return CurationRun(read_table(spark, folder, "log_files"), read_table(spark, folder, "rosters"),
                       read_table(spark, folder, "depots"), rules, cluster)
