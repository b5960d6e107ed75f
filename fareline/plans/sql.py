"""Reference SQL fragments (DuckDB dialect) used by the jobs' reference queries.

Each job module keeps its own complete reference query as a top-level constant; these
fragments are the common ``WITH`` clauses they start from: the staged and enriched
trip models over the landed ``trip_records`` table read as the fact table."""



def staged_cte(source: str) -> str:
    """Staged trips over a fact relation: positive fare and distance (NaN counts as
    missing), NaN shown as NULL."""
    return STAGED_TEMPLATE.replace("{source}", source)


STAGED_TEMPLATE = """
staged AS (
    SELECT
        VendorID AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
        trip_distance,
        PULocationID AS pickup_location_id,
        DOLocationID AS dropoff_location_id,
        payment_type,
        fare_amount,
        CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
        CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END
            AS congestion_surcharge
    FROM {source}
    WHERE fare_amount > 0 AND NOT isnan(fare_amount)
      AND trip_distance > 0 AND NOT isnan(trip_distance)
)"""

STAGED_CTE = staged_cte("trip_records")

# Enriched trips: staged columns plus duration, revenue per mile, tipped, hour, weekday.
ENRICHED_TAIL = """,
enriched AS (
    SELECT
        *,
        date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0::DOUBLE
            AS trip_duration_minutes,
        CASE WHEN trip_distance > 0 THEN total_amount / trip_distance ELSE 0.0 END
            AS revenue_per_mile,
        tip_amount > 0 AS tipped_amount,
        CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(pickup_datetime) AS INTEGER) AS pickup_day_of_week,
        date_diff('microsecond', pickup_datetime, dropoff_datetime) AS duration_us
    FROM staged
)"""
ENRICHED_CTE = STAGED_CTE + ENRICHED_TAIL


def enriched_cte(source: str) -> str:
    return staged_cte(source) + ENRICHED_TAIL


# Mean trip duration in minutes from the exact sum of microseconds.
MEAN_DURATION = ("CAST(sum(duration_us) AS DOUBLE) / 60000000.0::DOUBLE"
                 " / nullif(count(duration_us), 0)")


# The twenty publisher columns conformed to the fact table: NaN and empty text as NULL.
CONFORMED_COLUMNS = """
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    PULocationID, DOLocationID, payment_type,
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
        AS cbd_congestion_fee"""

# The twenty publisher columns as delivered.
PUBLISHER_COLUMN_LIST = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
    DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
    cbd_congestion_fee"""

# Per landed batch: rows, missing pickups, missing fares and in-period pickups.
CHECK_COUNTS = """
    SELECT batch_year AS year, batch_month AS month, count(*) AS n,
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS pickup_nulls,
           count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS fare_missing,
           count(*) FILTER (WHERE year(tpep_pickup_datetime) = batch_year
                              AND month(tpep_pickup_datetime) = batch_month) AS in_period
    FROM trip_records
    GROUP BY 1, 2"""

# Landed batches that pass the load checks.
PASSING_BATCHES = f"""
    SELECT year, month, n FROM ({CHECK_COUNTS}) c
    WHERE n > 0 AND pickup_nulls <= 0.5 * n AND fare_missing <= 0.5 * n AND in_period > 0"""

# The fact table a full catch-up load produces: passing batches, conformed and stamped.
LOADED_FACT = f"""
    SELECT {CONFORMED_COLUMNS},
           t.batch_year AS data_year, t.batch_month AS data_month
    FROM trip_records t
    JOIN ({PASSING_BATCHES}) p ON t.batch_year = p.year AND t.batch_month = p.month"""
