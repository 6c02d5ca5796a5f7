"""fleetpulse: Spark-native analytics over public-transport vehicle-position reports.

A vehicle sends a JSON report (position, line, delay, last stop, ...) every few
seconds.  This package decodes those reports from a live feed, from stored
capture files or from a decoded archive, and answers questions about the fleet
with the same meaning in batch and in Structured Streaming.

Layout:

* ``sources``    reading archives, feeds and capture files; decoding JSON.
* ``functions``  column expressions (predicates, time arithmetic, geometry).
* ``operators``  reusable DataFrame -> DataFrame building blocks
                 (newest state per vehicle, skew-safe sequence operators,
                 top-k, graph traversal).
* ``plans``      the analytic queries, composed from operators.
* ``streaming``  long-running jobs with checkpointed state and sinks.
* ``jobs``       one function per query taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
