"""Reports over the load audit log.

Status labels were written in mixed case and sometimes padded; comparisons trim and
lower-case them.  The latest attempt of a group is the one with the greatest
``loaded_at`` (a NULL time is oldest), ties going to the greatest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.schemas import FACT_TABLE_NAME, LANDED_PERIOD

SUCCESS = "success"
FAILED = "failed"


def normalized_status(col: str = "status") -> Column:
    return F.lower(F.trim(F.col(col)))


def normalize_status(log: DataFrame) -> DataFrame:
    """``id`` and the status lower-cased as the audit writer stores it (spaces kept)."""
    return log.select("id", F.lower("status").alias("status"))


def latest_status(log: DataFrame) -> DataFrame:
    """Per (table, year, month): the latest attempt's values, attempt and success counts."""
    latest = F.max(F.struct("loaded_at", "id", "rows_loaded", "status"))
    return (log.groupBy("table_name", "year", "month")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts"),
                 F.count_if(normalized_status() == SUCCESS).alias("successes"))
            .select("table_name", "year", "month",
                    F.col("_l.id").alias("latest_id"),
                    F.col("_l.rows_loaded").alias("rows_loaded"),
                    F.col("_l.loaded_at").alias("loaded_at"),
                    F.lower(F.trim(F.col("_l.status"))).alias("status"),
                    "attempts", "successes"))


def _fact_attempts(log: DataFrame, status: str) -> DataFrame:
    return log.where((F.col("table_name") == FACT_TABLE_NAME) & (normalized_status() == status))


def pending_months(landed_counts: DataFrame, log: DataFrame) -> DataFrame:
    """Landed periods with no successful fact-table load in the log, with their landed
    rows and failed attempts.  ``landed_counts``: batch_year, batch_month, landed_rows."""
    by, bm = LANDED_PERIOD
    landed = landed_counts.select(F.col(by).alias("year"), F.col(bm).alias("month"),
                                  "landed_rows")
    ok = _fact_attempts(log, SUCCESS).select("year", "month").distinct()
    failed = (_fact_attempts(log, FAILED).groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("failed_attempts")))
    return (landed.join(ok, ["year", "month"], "left_anti")
            .join(failed, ["year", "month"], "left")
            .select("year", "month", "landed_rows",
                    F.coalesce("failed_attempts", F.lit(0)).cast("bigint")
                    .alias("failed_attempts")))


def audit_reconciliation(landed_counts: DataFrame, log: DataFrame) -> DataFrame:
    """Rows the latest successful load recorded versus the rows of the landed batch."""
    by, bm = LANDED_PERIOD
    latest = (_fact_attempts(log, SUCCESS).groupBy("year", "month")
              .agg(F.max(F.struct("loaded_at", "id", "rows_loaded")).alias("_l"))
              .select("year", "month", F.col("_l.rows_loaded").alias("audited_rows")))
    landed = landed_counts.select(F.col(by).alias("year"), F.col(bm).alias("month"),
                                  "landed_rows")
    diff = F.col("landed_rows") - F.col("audited_rows")
    return latest.join(landed, ["year", "month"], "inner").select(
        "year", "month", "audited_rows", "landed_rows", diff.alias("difference"),
        (diff == 0).alias("matches"))
