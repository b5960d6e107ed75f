"""Load-validation and data-quality jobs over the landed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import quality
from fareline.operators.drift import DRIFT_AMOUNTS, DRIFT_CODES, batch_drift
from fareline.plans.sql import CHECK_COUNTS
from fareline.schemas import LANDED_PERIOD, PUBLISHER_FIELDS
from fareline.sources.tables import landed_batch, landed_periods, landed_trips

DEFAULT_PERIOD = (2025, 3)

VALIDATION_GATE_SQL = f"""WITH a AS ({CHECK_COUNTS}),
f AS (
    SELECT *, CASE WHEN n = 0 THEN 'empty'
                   WHEN CAST(pickup_nulls AS DOUBLE) / n > 0.5
                       THEN 'null_ratio:tpep_pickup_datetime'
                   WHEN CAST(fare_missing AS DOUBLE) / n > 0.5 THEN 'null_ratio:fare_amount'
                   WHEN in_period = 0 THEN 'period' END AS failure
    FROM a
)
SELECT year, month, failure IS NULL AS passed, failure FROM f"""


def validation_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed batch through the ordered load checks: passed, first failing check."""
    return quality.batch_checks(landed_trips(spark, tables_dir)).select(
        "year", "month", "passed", "failure")


CHECK_NULL_RATIO_SQL = f"""WITH a AS ({CHECK_COUNTS})
SELECT year, month, CAST(pickup_nulls AS DOUBLE) / n AS pickup_null_share,
       CAST(fare_missing AS DOUBLE) / n AS fare_missing_share,
       CAST(pickup_nulls AS DOUBLE) / n <= 0.5 AND CAST(fare_missing AS DOUBLE) / n <= 0.5
           AS passed
FROM a"""


def check_null_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: shares of missing pickups and fares, passing at no more than half."""
    checks = quality.batch_checks(landed_trips(spark, tables_dir))
    limit = quality.MAX_NULL_SHARE
    return checks.select("year", "month", "pickup_null_share", "fare_missing_share",
                         ((F.col("pickup_null_share") <= limit)
                          & (F.col("fare_missing_share") <= limit)).alias("passed"))


CHECK_PERIOD_SQL = f"""WITH a AS ({CHECK_COUNTS})
SELECT year, month, in_period AS in_period_rows, in_period > 0 AS passed FROM a"""


def check_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: pickups inside the batch's own month; at least one passes."""
    checks = quality.batch_checks(landed_trips(spark, tables_dir))
    return checks.select("year", "month", "in_period_rows",
                         (F.col("in_period_rows") > 0).alias("passed"))


# Candidate periods for the not-empty check: every month from 2025-01 to 2026-01.
CANDIDATE_FIRST = (2025, 1)
CANDIDATE_MONTHS = 13

CHECK_NOT_EMPTY_SQL = """WITH c AS (
    SELECT CAST(2025 + i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month
    FROM range(13) t(i)
),
n AS (SELECT batch_year, batch_month, count(*) AS row_count FROM trip_records GROUP BY 1, 2)
SELECT c.year, c.month, CAST(coalesce(n.row_count, 0) AS BIGINT) AS row_count,
       coalesce(n.row_count, 0) > 0 AS passed
FROM c LEFT JOIN n ON c.year = n.batch_year AND c.month = n.batch_month"""


def month_range(spark: SparkSession, first: tuple[int, int], months: int) -> DataFrame:
    """``months`` consecutive (year, month) periods starting at ``first``."""
    base = first[0] * 12 + first[1] - 1
    idx = F.col("id") + base
    return spark.range(months).select((F.floor(idx / 12)).cast("int").alias("year"),
                                      (idx % 12 + 1).cast("int").alias("month"))


def check_not_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the candidate periods; an empty batch fails."""
    by, bm = LANDED_PERIOD
    counts = landed_periods(landed_trips(spark, tables_dir)).select(
        F.col(by).alias("year"), F.col(bm).alias("month"), "landed_rows")
    candidates = month_range(spark, CANDIDATE_FIRST, CANDIDATE_MONTHS)
    rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    return candidates.join(counts, ["year", "month"], "left").select(
        "year", "month", rows.alias("row_count"), (rows > 0).alias("passed"))


VALIDATE_MONTH_SQL = """
SELECT CAST(2025 AS INTEGER) AS year, CAST(3 AS INTEGER) AS month, count(*) AS row_count,
       '' AS missing_columns,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL)
            AS DOUBLE) / count(*) END AS pickup_null_share,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE fare_amount IS NULL
            OR isnan(fare_amount)) AS DOUBLE) / count(*) END AS fare_missing_share,
       count(*) FILTER (WHERE year(tpep_pickup_datetime) = 2025
                          AND month(tpep_pickup_datetime) = 3) AS in_period_rows,
       count(*) > 0
           AND count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) <= 0.5 * count(*)
           AND count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount))
               <= 0.5 * count(*)
           AND count(*) FILTER (WHERE year(tpep_pickup_datetime) = 2025
                                  AND month(tpep_pickup_datetime) = 3) > 0 AS passed
FROM trip_records WHERE batch_year = 2025 AND batch_month = 3"""


def validate_month(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    """Validation report of one landed batch; nothing is written."""
    batch = landed_batch(landed_trips(spark, tables_dir), year, month)
    return quality.validation_report(batch, year, month).drop("failure")


def validate_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report of the March 2025 batch."""
    return validate_month(spark, tables_dir, *DEFAULT_PERIOD)


def _profile_select(name: str, dtype: T.DataType) -> str:
    numeric = isinstance(dtype, T.NumericType)
    floating = isinstance(dtype, T.DoubleType)
    zero = "CAST(0 AS BIGINT)"
    return f"""
SELECT batch_year AS year, batch_month AS month, '{name}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "{name}" IS NULL) AS nulls,
       {f'count(*) FILTER (WHERE isnan("{name}"))' if floating else zero} AS nans,
       {f'count(*) FILTER (WHERE "{name}" < 0)' if numeric else zero} AS negatives,
       {f'count(*) FILTER (WHERE "{name}" = 0)' if numeric else zero} AS zeros
FROM trip_records GROUP BY 1, 2"""


# One block per publisher column, stacked.
BATCH_QUALITY_PROFILE_SQL = "\nUNION ALL".join(_profile_select(n, t) for n, t in PUBLISHER_FIELDS)


def batch_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, NaN, negative and zero counts per landed batch and column."""
    return quality.quality_profile(landed_trips(spark, tables_dir))


TRIP_ANOMALY_REPORT_SQL = """WITH t AS (
    SELECT batch_year, batch_month, tpep_pickup_datetime,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us,
           CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist,
           CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare
    FROM trip_records
)
SELECT batch_year, batch_month, count(*) AS rows,
       count(*) FILTER (WHERE us < 0) AS negative_duration,
       count(*) FILTER (WHERE us > 86400000000) AS over_24h,
       count(*) FILTER (WHERE dist = 0) AS zero_distance,
       count(*) FILTER (WHERE dist < 0) AS negative_distance,
       count(*) FILTER (WHERE dist > 0 AND us > 0
                          AND dist / (us / 3600000000.0::DOUBLE) > 100) AS over_100mph,
       count(*) FILTER (WHERE fare <= 0) AS non_positive_fare,
       count(*) FILTER (WHERE fare IS NULL) AS missing_fare,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS missing_pickup
FROM t
GROUP BY 1, 2"""


def trip_anomaly_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible trips per landed batch."""
    return quality.anomaly_report(landed_trips(spark, tables_dir))


AMOUNT_RECONCILIATION_SQL = """WITH t AS (
    SELECT batch_year, batch_month,
           coalesce(fare_amount IS NOT NULL AND NOT isnan(fare_amount)
               AND extra IS NOT NULL AND NOT isnan(extra)
               AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
               AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
               AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
               AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
               AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
               AND Airport_fee IS NOT NULL AND NOT isnan(Airport_fee)
               AND cbd_congestion_fee IS NOT NULL AND NOT isnan(cbd_congestion_fee)
               AND total_amount IS NOT NULL AND NOT isnan(total_amount), false) AS checked,
           abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
               + improvement_surcharge + congestion_surcharge + Airport_fee
               + cbd_congestion_fee)) AS diff
    FROM trip_records
)
SELECT batch_year, batch_month, count(*) AS rows,
       count(*) FILTER (WHERE checked) AS rows_checked,
       count(*) FILTER (WHERE checked AND diff > 0.005) AS mismatched,
       CASE WHEN count(*) FILTER (WHERE checked) > 0
            THEN coalesce(max(CASE WHEN checked AND diff > 0.005 THEN diff END), 0.0)
       END AS max_abs_diff
FROM t
GROUP BY 1, 2"""


def amount_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: trips whose total disagrees with the sum of its components."""
    return quality.amount_reconciliation(landed_trips(spark, tables_dir))


OUT_OF_PERIOD_TRIPS_SQL = """
SELECT batch_year, batch_month,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips,
       CAST((year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime))
            - (batch_year * 12 + batch_month) AS INTEGER) AS months_off
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND NOT (year(tpep_pickup_datetime) = batch_year AND month(tpep_pickup_datetime) = batch_month)
GROUP BY 1, 2, 3, 4, 6"""


def out_of_period_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: trips picked up outside the batch's month, by the month they fall in."""
    return quality.out_of_period(landed_trips(spark, tables_dir))


LATE_TRIP_LAG_DISTRIBUTION_SQL = """
SELECT batch_year, batch_month,
       CAST(date_diff('day', CAST(tpep_pickup_datetime AS DATE),
                      make_date(batch_year, batch_month, 1)) AS INTEGER) AS lag_days,
       count(*) AS trips
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND CAST(tpep_pickup_datetime AS DATE) < make_date(batch_year, batch_month, 1)
GROUP BY 1, 2, 3"""


def late_trip_lag_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days before its batch's month each early-dated trip was picked up."""
    return quality.late_trip_lag(landed_trips(spark, tables_dir))


VENDOR_DATA_QUALITY_TREND_SQL = """WITH t AS (
    SELECT batch_year, batch_month, VendorID, tpep_pickup_datetime, fare_amount,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us,
           CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist
    FROM trip_records
)
SELECT batch_year, batch_month, VendorID, count(*) AS rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS DOUBLE) / count(*)
           AS missing_pickup_share,
       CAST(count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS DOUBLE)
           / count(*) AS missing_fare_share,
       CAST(count(*) FILTER (WHERE us < 0) AS DOUBLE) / count(*) AS reversed_share,
       CAST(count(*) FILTER (WHERE dist > 0 AND us > 0
                               AND dist / (us / 3600000000.0::DOUBLE) > 100) AS DOUBLE)
           / count(*) AS over_100mph_share
FROM t
GROUP BY 1, 2, 3"""


def vendor_data_quality_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and batch: shares of missing, reversed and implausible records."""
    return quality.vendor_quality(landed_trips(spark, tables_dir))


def _drift_values(columns: list[str], kind: str) -> str:
    return " UNION ALL ".join(f"SELECT batch_year AS year, batch_month AS month, '{c}' AS column_name, '{kind}' AS kind, "
                              f"CAST({c} AS DOUBLE) AS value FROM trip_records" for c in columns)


BATCH_DRIFT_REPORT_SQL = f"""WITH v AS (
    SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value)
    FROM ({_drift_values(DRIFT_AMOUNTS, "amount")} UNION ALL {_drift_values(DRIFT_CODES, "code")})
),
p AS (
    SELECT year, month, lag(year) OVER w AS y0, lag(month) OVER w AS m0
    FROM (SELECT DISTINCT year, month FROM v) WINDOW w AS (ORDER BY year, month)
),
c AS (
    SELECT year, month, column_name, kind, value, sum(n) AS n, sum(b) AS b
    FROM (SELECT v.*, 1 AS n, 0 AS b FROM v JOIN p USING (year, month) WHERE y0 IS NOT NULL
          UNION ALL
          SELECT v.* REPLACE (p.year AS year, p.month AS month), 0, 1 FROM v JOIN p ON v.year = y0 AND v.month = m0)
    GROUP BY ALL
),
s AS (
    SELECT *, n / nullif(sum(n) OVER k, 0) AS pn, b / nullif(sum(b) OVER k, 0) AS pb,
           sum(n) OVER o / nullif(sum(n) OVER k, 0) AS cn, sum(b) OVER o / nullif(sum(b) OVER k, 0) AS cb
    FROM c WHERE value IS NOT NULL
    WINDOW k AS (PARTITION BY year, month, column_name), o AS (PARTITION BY year, month, column_name ORDER BY value)
),
d AS (
    SELECT year, month, column_name, CASE WHEN kind = 'code' THEN sum(abs(pn - pb)) / 2 ELSE max(abs(cn - cb)) END AS shift
    FROM s GROUP BY year, month, column_name, kind
),
m AS (
    SELECT year, month, column_name, CAST(coalesce(sum(b) FILTER (WHERE value IS NULL), 0) / sum(b) AS DOUBLE) AS missing_before,
           CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / sum(n) AS DOUBLE) AS missing_now
    FROM c GROUP BY 1, 2, 3
)
SELECT m.*, CAST(d.shift AS DOUBLE) AS shift FROM m LEFT JOIN d USING (year, month, column_name)"""


def batch_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each batch's values have shifted from the batch before, per column."""
    return batch_drift(landed_trips(spark, tables_dir))
