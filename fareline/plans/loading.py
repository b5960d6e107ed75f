"""Loading jobs: monthly ingestion, catch-up, forced reload, partition writes and
fact-table reads, with the audit log the loads keep.

Each job works in a fresh warehouse below the shared checkpoint folder whose audit log
starts as a copy of the existing ``ingestion_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.conform import conform_batch, stamp_period
from fareline.plans.quality import DEFAULT_PERIOD, month_range
from fareline.plans.sql import (
    CONFORMED_COLUMNS,
    LOADED_FACT,
    PASSING_BATCHES,
    PUBLISHER_COLUMN_LIST,
)
from fareline.plans.warehouse import (
    Warehouse,
    check_month,
    ingest_periods,
    landed_period_list,
    landed_to_fact,
)
from fareline.schemas import FACT_PERIOD, FACT_TABLE_NAME, LANDED_PERIOD
from fareline.session import new_run_dir
from fareline.sources.audit_log import (
    append_audit_rows,
    create_audit_log,
    read_audit_log,
    seed_audit_log,
)
from fareline.sources.fact_table import read_fact_table, write_partitions
from fareline.sources.tables import landed_batch, landed_trips, read_table


def new_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A fresh warehouse whose audit log starts from the existing ``ingestion_log``."""
    wh = Warehouse(new_run_dir(spark, label))
    seed_audit_log(spark, wh.audit_path, read_table(spark, tables_dir, "ingestion_log"))
    return wh


def partition_rows(spark: SparkSession, wh: Warehouse, year: int, month: int) -> DataFrame:
    """The stored rows of one fact partition (only its folder is read)."""
    return read_fact_table(spark, wh.fact_path, (year, month))


def ingest_month(spark: SparkSession, tables_dir: str, wh: Warehouse, year: int,
                 month: int) -> DataFrame:
    """Load one landed month once (validated, all or nothing, audited); return its partition."""
    check_month(month)
    ingest_periods(spark, landed_trips(spark, tables_dir), [(year, month)], wh)
    return partition_rows(spark, wh, year, month)


INGEST_MONTH_SQL = f"""
SELECT {CONFORMED_COLUMNS}, CAST(2025 AS INTEGER) AS data_year, CAST(3 AS INTEGER) AS data_month
FROM trip_records
WHERE batch_year = 2025 AND batch_month = 3
  AND EXISTS (SELECT 1 FROM ({PASSING_BATCHES}) p WHERE p.year = 2025 AND p.month = 3)"""


def ingest_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the March 2025 batch into an empty fact table and return its partition."""
    wh = new_warehouse(spark, tables_dir, "ingest-month")
    return ingest_month(spark, tables_dir, wh, *DEFAULT_PERIOD)


LOAD_PENDING_MONTHS_SQL = f"""WITH c AS ({PASSING_BATCHES}),
landed AS (SELECT DISTINCT batch_year AS year, batch_month AS month FROM trip_records)
SELECT l.year, l.month, CASE WHEN c.n IS NULL THEN 'failed' ELSE 'success' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows_loaded
FROM landed l LEFT JOIN c ON l.year = c.year AND l.month = c.month"""


def load_pending_months(spark: SparkSession, tables_dir: str, wh: Warehouse) -> DataFrame:
    """Load, oldest first, every landed month absent from the fact table; return the
    audit rows this run appended (year, month, status, rows_loaded)."""
    landed = landed_trips(spark, tables_dir)
    create_audit_log(spark, wh.audit_path)
    before = read_audit_log(spark, wh.audit_path).agg(F.max("id")).first()[0] or 0
    ingest_periods(spark, landed, landed_period_list(landed), wh)
    return (read_audit_log(spark, wh.audit_path).where(F.col("id") > before)
            .select("year", "month", "status", "rows_loaded"))


def load_pending_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch an empty fact table up with every landed month."""
    return load_pending_months(spark, tables_dir, new_warehouse(spark, tables_dir, "catch-up"))


FORCE_RELOAD_MONTH_SQL = INGEST_MONTH_SQL


def force_reload_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load March 2025, then force-reload it twice: the partition holds the batch once."""
    wh = new_warehouse(spark, tables_dir, "force-reload")
    landed = landed_trips(spark, tables_dir)
    ingest_periods(spark, landed, [DEFAULT_PERIOD], wh)
    for _ in range(2):
        ingest_periods(spark, landed, [DEFAULT_PERIOD], wh, force=True)
    return partition_rows(spark, wh, *DEFAULT_PERIOD)


WRITE_MONTH_PARTITION_SQL = """
SELECT batch_year AS data_year, batch_month AS data_month, count(*) AS row_count
FROM trip_records GROUP BY 1, 2"""


def write_month_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed batch to its partition (unvalidated), then March 2025 again;
    return the stored row count of each partition."""
    wh = Warehouse(new_run_dir(spark, "partitions"))
    landed = landed_trips(spark, tables_dir)
    write_partitions(landed_to_fact(landed), wh.fact_path)
    write_partitions(landed_to_fact(landed.where(
        (F.col(LANDED_PERIOD[0]) == DEFAULT_PERIOD[0])
        & (F.col(LANDED_PERIOD[1]) == DEFAULT_PERIOD[1]))), wh.fact_path)
    return (read_fact_table(spark, wh.fact_path).groupBy(*FACT_PERIOD)
            .agg(F.count(F.lit(1)).alias("row_count")))


SCAN_FACT_TABLE_SQL = LOADED_FACT


def scan_fact_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every passing landed batch, then read all months back with the fixed schema."""
    wh = new_warehouse(spark, tables_dir, "fact-scan")
    landed = landed_trips(spark, tables_dir)
    ingest_periods(spark, landed, landed_period_list(landed), wh)
    return read_fact_table(spark, wh.fact_path)


COUNT_LOADED_ROWS_SQL = f"""
SELECT year, month, n AS rows_read, n AS rows_written FROM ({PASSING_BATCHES}) p"""


def count_loaded_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and rows written per loaded month, counted during the load itself."""
    wh = new_warehouse(spark, tables_dir, "counted-load")
    landed = landed_trips(spark, tables_dir)
    attempts = ingest_periods(spark, landed, landed_period_list(landed), wh)
    rows = [(a.year, a.month, a.rows_read, a.rows_loaded) for a in attempts
            if a.status == "success"]
    return spark.createDataFrame(
        rows, "year int, month int, rows_read bigint, rows_written bigint")


# Candidate periods for the loaded-month probe: every month of 2024 and 2025.
PROBE_FIRST = (2024, 1)
PROBE_MONTHS = 24

IS_MONTH_LOADED_SQL = """WITH c AS (
    SELECT CAST(2024 + i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month
    FROM range(24) t(i)
)
SELECT c.year, c.month,
       EXISTS (SELECT 1 FROM trip_records t
               WHERE t.batch_year = c.year AND t.batch_month = c.month) AS loaded
FROM c"""


def loaded_flags(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each candidate (year, month): whether the fact table holds any row of it.

    Only the partition columns of the fact table are read."""
    present = fact.select(F.col(FACT_PERIOD[0]).alias("year"),
                          F.col(FACT_PERIOD[1]).alias("month")).distinct() \
        .withColumn("_present", F.lit(True))
    return candidates.join(present, ["year", "month"], "left").select(
        "year", "month", F.coalesce("_present", F.lit(False)).alias("loaded"))


def is_month_loaded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which months of 2024 and 2025 the fact table (the landed batches) holds."""
    fact = landed_trips(spark, tables_dir).select(
        F.col(LANDED_PERIOD[0]).alias(FACT_PERIOD[0]), F.col(LANDED_PERIOD[1]).alias(FACT_PERIOD[1]))
    return loaded_flags(fact, month_range(spark, PROBE_FIRST, PROBE_MONTHS))


CREATE_AUDIT_TABLE_SQL = "SELECT * FROM ingestion_log"


def create_audit_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the audit log where one exists already: it is left untouched."""
    wh = new_warehouse(spark, tables_dir, "audit-create")
    create_audit_log(spark, wh.audit_path)
    return read_audit_log(spark, wh.audit_path)


def append_audit_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one attempt (yellow_taxi, 2025-08, 123456 rows, SUCCESS) to the log."""
    wh = new_warehouse(spark, tables_dir, "audit-append")
    append_audit_rows(spark, wh.audit_path, [(FACT_TABLE_NAME, 2025, 8, 123456, "SUCCESS")])
    return read_audit_log(spark, wh.audit_path)


CONFORM_BATCH_SQL = f"SELECT {CONFORMED_COLUMNS} FROM trip_records"


def conform_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row coerced by name to the fact table's columns and types."""
    return conform_batch(landed_trips(spark, tables_dir))


STAMP_PERIOD_SQL = f"""
SELECT {PUBLISHER_COLUMN_LIST}, CAST(2025 AS INTEGER) AS data_year,
       CAST(3 AS INTEGER) AS data_month
FROM trip_records WHERE batch_year = 2025 AND batch_month = 3"""


def stamp_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The March 2025 batch stamped with its load period."""
    batch = landed_batch(landed_trips(spark, tables_dir), *DEFAULT_PERIOD)
    return stamp_period(batch, *DEFAULT_PERIOD)


SCAN_MONTHLY_BATCH_SQL = f"""
SELECT {PUBLISHER_COLUMN_LIST} FROM trip_records WHERE batch_year = 2025 AND batch_month = 3"""


def scan_monthly_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The March 2025 batch as delivered."""
    return landed_batch(landed_trips(spark, tables_dir), *DEFAULT_PERIOD)
