"""fareline: monthly taxi-trip ingestion, quality checks and revenue models on Spark.

The package is organised the way the data flows:

* ``sources``   -- reading landed monthly batches, the typed legacy CSV release,
                   the partitioned fact table, the audit log and JDBC targets.
* ``functions`` -- column expressions shared by every model (durations, NaN handling, ...).
* ``operators`` -- ``DataFrame -> DataFrame`` transformations: staging, enrichment,
                   marts, data-quality reports, analytics and learning jobs.
* ``plans``     -- end-to-end jobs that wire sources, operators and sinks together;
                   each takes a SparkSession and the folder holding the input tables.
* ``streaming`` -- Structured Streaming versions of ingestion and the daily mart.
"""

__all__ = ["schemas", "session"]
