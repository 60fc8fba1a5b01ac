"""fleetspark: bus telemetry curation and driver-safety analytics on Apache Spark.

Raw on-board logs (landed text files or zipped archives on a log server) are
decoded, audited, parsed and aligned to one row per second, matched to the
operator shifts of the daily rosters, cleaned of speed and GPS sensor faults,
measured (acceleration, GPS speed, g-force) and scanned for harsh acceleration
and braking.  Every step is a ``DataFrame -> DataFrame`` function, so the whole
fleet runs as one lazy Spark plan.

Sub-packages:

* ``sources``    readers and writers (logs, archives, rosters, fleet lists, curated CSV, SQL tables)
* ``functions``  column expressions (geodesy, rounding, time snapping, text escaping)
* ``operators``  relational building blocks (parsing, timeline, roster, motion, cleaning, enrich, audit)
* ``plans``      end-to-end jobs and reports built from the operators
* ``streaming``  Structured Streaming versions of the ingestion and curation jobs
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks (Pandas UDFs, mapInPandas)
    run on executors that have no installed copy of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
