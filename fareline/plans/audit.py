"""Jobs over the existing load audit log (``ingestion_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import audit
from fareline.sources.tables import landed_periods, landed_trips, read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingestion_log")


NORMALIZE_AUDIT_STATUS_SQL = "SELECT id, lower(status) AS status FROM ingestion_log"


def normalize_audit_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit status labels lower-cased as the audit writer stores them."""
    return audit.normalize_status(_log(spark, tables_dir))


AUDIT_LATEST_STATUS_SQL = """WITH r AS (
    SELECT *,
           row_number() OVER (PARTITION BY table_name, year, month
                              ORDER BY loaded_at DESC NULLS LAST, id DESC) AS rn,
           count(*) OVER (PARTITION BY table_name, year, month) AS attempts,
           count(*) FILTER (WHERE lower(trim(status)) = 'success')
               OVER (PARTITION BY table_name, year, month) AS successes
    FROM ingestion_log
)
SELECT table_name, year, month, id AS latest_id, rows_loaded, loaded_at,
       lower(trim(status)) AS status, attempts, successes
FROM r WHERE rn = 1"""


def audit_latest_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest recorded load status of each table and period."""
    return audit.latest_status(_log(spark, tables_dir))


PENDING_MONTHS_SQL = """WITH landed AS (
    SELECT batch_year AS year, batch_month AS month, count(*) AS landed_rows
    FROM trip_records GROUP BY 1, 2
),
ok AS (
    SELECT DISTINCT year, month FROM ingestion_log
    WHERE table_name = 'yellow_taxi' AND lower(trim(status)) = 'success'
),
failed AS (
    SELECT year, month, count(*) AS n FROM ingestion_log
    WHERE table_name = 'yellow_taxi' AND lower(trim(status)) = 'failed'
    GROUP BY 1, 2
)
SELECT l.year, l.month, l.landed_rows, CAST(coalesce(f.n, 0) AS BIGINT) AS failed_attempts
FROM landed l
LEFT JOIN failed f ON l.year = f.year AND l.month = f.month
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.year = l.year AND ok.month = l.month)"""


def pending_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batches the audit log shows were never loaded successfully."""
    counts = landed_periods(landed_trips(spark, tables_dir))
    return audit.pending_months(counts, _log(spark, tables_dir))


AUDIT_RECONCILIATION_SQL = """WITH s AS (
    SELECT year, month, rows_loaded,
           row_number() OVER (PARTITION BY year, month
                              ORDER BY loaded_at DESC NULLS LAST, id DESC) AS rn
    FROM ingestion_log
    WHERE table_name = 'yellow_taxi' AND lower(trim(status)) = 'success'
),
landed AS (
    SELECT batch_year, batch_month, count(*) AS landed_rows FROM trip_records GROUP BY 1, 2
)
SELECT s.year, s.month, s.rows_loaded AS audited_rows, l.landed_rows,
       l.landed_rows - s.rows_loaded AS difference,
       l.landed_rows - s.rows_loaded = 0 AS matches
FROM s JOIN landed l ON s.year = l.batch_year AND s.month = l.batch_month
WHERE s.rn = 1"""


def audit_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited row counts of successful loads against the landed batches."""
    counts = landed_periods(landed_trips(spark, tables_dir))
    return audit.audit_reconciliation(counts, _log(spark, tables_dir))
