"""Trip models over the landed batches read as the fact table.

``trip_records`` is read as the loaded fact table: every batch, the batch period as
the load period.  The jobs here return the staging view, the enriched view, the two
marts, a preview, the quarantine of dropped rows and the not-null data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.marts import daily_revenue, location_summary
from fareline.operators.quality import not_null_tests
from fareline.operators.staging import enrich_trips, stage_trips, staging_rejects
from fareline.plans.sql import ENRICHED_CTE, MEAN_DURATION, STAGED_CTE
from fareline.session import new_run_dir
from fareline.sources.tables import landed_as_fact, landed_trips


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed batches viewed as the fact table."""
    return landed_as_fact(landed_trips(spark, tables_dir))


def staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_trips(fact_rows(spark, tables_dir))


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_trips(staged_rows(spark, tables_dir))


STAGED_TRIPS_SQL = f"WITH {STAGED_CTE}\nSELECT * FROM staged"


def staged_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips for modelling (``stg_yellow_taxi``)."""
    return staged_rows(spark, tables_dir)


ENRICHED_TRIPS_SQL = f"""WITH {ENRICHED_CTE}
SELECT * EXCLUDE (duration_us) FROM enriched"""


def enriched_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips with duration, revenue per mile, tipped flag, hour and weekday."""
    return enriched_rows(spark, tables_dir)


DAILY_REVENUE_SQL = f"""WITH {ENRICHED_CTE}
SELECT
    CAST(pickup_datetime AS DATE) AS pickup_date,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_trip_distance,
    {MEAN_DURATION} AS avg_trip_duration_minutes,
    sum(tip_amount) AS total_tips
FROM enriched
GROUP BY 1
ORDER BY 1 NULLS LAST"""


def daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue mart: trips, revenue, averages and tips per pickup date."""
    return daily_revenue(enriched_rows(spark, tables_dir))


PICKUP_LOCATION_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}
SELECT
    pickup_location_id,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_trip_distance,
    {MEAN_DURATION} AS avg_trip_duration_minutes
FROM enriched
GROUP BY 1
ORDER BY total_trips DESC, pickup_location_id NULLS LAST"""


def pickup_location_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup location mart, busiest location first."""
    return location_summary(enriched_rows(spark, tables_dir))


def trip_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five trip records, unchanged, for a quick look (the scan stops early)."""
    return landed_trips(spark, tables_dir).limit(5)


SELECT_VENDOR_COLUMN_SQL = "SELECT VendorID FROM trip_records"


def select_vendor_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor code of every trip record (the scan reads that one column)."""
    return landed_trips(spark, tables_dir).select("VendorID")


STAGING_REJECTS_QUARANTINE_SQL = """
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
    CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
    CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END
        AS improvement_surcharge,
    CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
    CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END
        AS congestion_surcharge,
    CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS Airport_fee,
    CASE WHEN isnan(cbd_congestion_fee) THEN NULL ELSE cbd_congestion_fee END
        AS cbd_congestion_fee,
    batch_year, batch_month,
    CASE
        WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'fare_missing'
        WHEN fare_amount <= 0 THEN 'fare_not_positive'
        WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'distance_missing'
        ELSE 'distance_not_positive'
    END AS reason
FROM trip_records
WHERE NOT coalesce(fare_amount > 0 AND NOT isnan(fare_amount)
                   AND trip_distance > 0 AND NOT isnan(trip_distance), false)"""


def staging_rejects_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows staging drops, with the reason, stored in a quarantine table and read back."""
    landed = landed_trips(spark, tables_dir)
    path = new_run_dir(spark, "quarantine") + "/staging_rejects"
    staging_rejects(landed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RUN_NOT_NULL_TESTS_SQL = f"""WITH {STAGED_CTE},
counts AS (
    SELECT
        count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
        count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
        count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
        count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
        count(*) FILTER (WHERE pickup_location_id IS NULL) AS pickup_location_id,
        count(*) FILTER (WHERE dropoff_location_id IS NULL) AS dropoff_location_id
    FROM staged
)
SELECT column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts UNPIVOT (failures FOR column_name IN
    (vendor_id, pickup_datetime, fare_amount, trip_distance, pickup_location_id,
     dropoff_location_id))"""


def run_not_null_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six not-null data tests on staging: failing rows per column and a status."""
    return not_null_tests(staged_rows(spark, tables_dir))
