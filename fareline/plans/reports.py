"""Analytics reports over the landed trips (read as the fact table) and the zone lookup.

Each job reads only the columns it needs; filters on bare columns reach the Parquet
scan.  The reference SQL beside each job states the same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import analytics, zones as zone_ops
from fareline.operators.fleet import peak_under_way
from fareline.operators.marts import daily_revenue
from fareline.operators.sharing import publishable_trips, shared_rides
from fareline.plans.models import enriched_rows, fact_rows, staged_rows
from fareline.plans.sql import ENRICHED_CTE, MEAN_DURATION, STAGED_CTE
from fareline.sources.tables import landed_trips, read_table

STAGED_WHERE = ("fare_amount > 0 AND NOT isnan(fare_amount)"
                " AND trip_distance > 0 AND NOT isnan(trip_distance)")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


HOURLY_DEMAND_BY_WEEKDAY_SQL = f"""WITH {ENRICHED_CTE}
SELECT pickup_day_of_week, pickup_hour, count(*) AS trips, avg(fare_amount) AS avg_fare,
       {MEAN_DURATION} AS avg_trip_duration_minutes,
       CAST(count(*) FILTER (WHERE tipped_amount) AS DOUBLE)
           / nullif(count(tipped_amount), 0) AS tipped_share
FROM enriched
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2"""


def hourly_demand_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand profile per weekday and pickup hour."""
    return analytics.hourly_demand_by_weekday(enriched_rows(spark, tables_dir))


PAYMENT_TYPE_MIX_BY_MONTH_SQL = f"""WITH {STAGED_CTE},
agg AS (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
           CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
           payment_type, count(*) AS trips, sum(total_amount) AS total_revenue,
           sum(tip_amount) AS total_tips
    FROM staged WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY pickup_year, pickup_month)
    AS trip_share
FROM agg"""


def payment_type_mix_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mix of payment types."""
    return analytics.payment_type_mix_by_month(staged_rows(spark, tables_dir))


TIP_RATE_BY_LOCATION_SQL = f"""WITH {STAGED_CTE}
SELECT pickup_location_id, count(*) AS card_trips,
       CAST(count(*) FILTER (WHERE tip_amount > 0) AS DOUBLE)
           / nullif(count(tip_amount), 0) AS tipped_share,
       avg(CASE WHEN tip_amount IS NOT NULL THEN 100 * tip_amount / fare_amount END)
           AS avg_tip_pct
FROM staged WHERE payment_type = 1
GROUP BY 1"""


def tip_rate_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipping of card trips per pickup location."""
    return analytics.tip_rate_by_location(staged_rows(spark, tables_dir))


VENDOR_MONTHLY_SUMMARY_SQL = """
SELECT batch_year, batch_month, VendorID, count(*) AS trips,
       sum(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS total_revenue,
       CAST(count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) IN ('Y', 'N')), 0)
           AS stored_forward_share
FROM trip_records
GROUP BY 1, 2, 3"""


def vendor_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and landed batch: trips, revenue and store-and-forward share."""
    return analytics.vendor_monthly_summary(landed_trips(spark, tables_dir))


MONTHLY_REVENUE_TREND_SQL = f"""WITH {STAGED_CTE},
m AS (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
           CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
           count(*) AS trips, sum(total_amount) AS total_revenue
    FROM staged WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.pickup_year, a.pickup_month, a.trips, a.total_revenue,
       b.total_revenue AS prev_revenue,
       CASE WHEN b.total_revenue IS NOT NULL AND b.total_revenue <> 0
            THEN 100 * (a.total_revenue - b.total_revenue) / b.total_revenue END AS change_pct
FROM m a
LEFT JOIN m b ON a.pickup_year * 12 + a.pickup_month = b.pickup_year * 12 + b.pickup_month + 1"""


def monthly_revenue_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup month with the change from the previous month."""
    return analytics.monthly_revenue_trend(staged_rows(spark, tables_dir))


DAILY_REVENUE_ROLLING_7D_SQL = f"""WITH {STAGED_CTE},
d AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
           sum(total_amount) AS total_revenue
    FROM staged WHERE pickup_datetime IS NOT NULL
    GROUP BY 1
)
SELECT a.pickup_date, a.total_trips, a.total_revenue,
       CAST(sum(b.total_trips) AS BIGINT) AS rolling_7d_trips,
       sum(b.total_revenue) AS rolling_7d_revenue
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY 1, 2, 3"""


def daily_revenue_rolling_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with trailing seven-day totals."""
    return analytics.daily_revenue_rolling_7d(daily_revenue(enriched_rows(spark, tables_dir)))


TOP_PICKUP_LOCATIONS_PER_DAY_SQL = f"""WITH {STAGED_CTE},
d AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_location_id,
           count(*) AS trips, sum(total_amount) AS total_revenue
    FROM staged
    WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS INTEGER) AS rank
    FROM d
)
SELECT * FROM r WHERE rank <= 5"""


def top_pickup_locations_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest pickup locations of each day, ties kept."""
    return analytics.top_pickup_locations_per_day(staged_rows(spark, tables_dir))


BUSIEST_HOUR_PER_LOCATION_SQL = f"""WITH {ENRICHED_CTE},
h AS (
    SELECT pickup_location_id, pickup_hour, count(*) AS trips
    FROM enriched
    WHERE pickup_hour IS NOT NULL AND pickup_location_id IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, pickup_hour)
               AS rn,
           sum(trips) OVER (PARTITION BY pickup_location_id) AS total_trips
    FROM h
)
SELECT pickup_location_id, pickup_hour AS busiest_hour, trips,
       CAST(total_trips AS BIGINT) AS total_trips
FROM r WHERE rn = 1"""


def busiest_hour_per_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest pickup hour of each location."""
    return analytics.busiest_hour_per_location(enriched_rows(spark, tables_dir))


FARE_PER_MILE_BY_DISTANCE_BAND_SQL = f"""WITH {ENRICHED_CTE}
SELECT CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
            WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10'
            WHEN trip_distance < 20 THEN '10-20' ELSE '20+' END AS band,
       count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(revenue_per_mile) AS avg_revenue_per_mile,
       {MEAN_DURATION} AS avg_trip_duration_minutes
FROM enriched
GROUP BY 1"""


def fare_per_mile_by_distance_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares and revenue per mile by distance band."""
    return analytics.fare_per_mile_by_distance_band(enriched_rows(spark, tables_dir))


TRIP_DURATION_HISTOGRAM_SQL = f"""WITH {ENRICHED_CTE},
b AS (
    SELECT CAST(CASE WHEN duration_us < 0 THEN -5
                     WHEN duration_us >= 10800000000 THEN 180
                     ELSE floor(duration_us / 300000000.0::DOUBLE) * 5 END AS INTEGER)
               AS bucket_start
    FROM enriched WHERE duration_us IS NOT NULL
)
SELECT bucket_start, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM b
GROUP BY 1"""


def trip_duration_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip durations in five-minute buckets."""
    return analytics.trip_duration_histogram(enriched_rows(spark, tables_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = """WITH a AS (
    SELECT batch_year, batch_month,
           CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END
               AS passenger_count,
           count(*) AS trips
    FROM trip_records
    GROUP BY 1, 2, 3
)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY batch_year, batch_month)
    AS share
FROM a"""


def passenger_count_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger counts per landed batch, missing values included."""
    return analytics.passenger_count_distribution(landed_trips(spark, tables_dir))


RATE_CODE_SUMMARY_SQL = f"""
SELECT CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
       count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_trip_distance,
       sum(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS total_revenue
FROM trip_records
WHERE {STAGED_WHERE}
GROUP BY 1"""


def rate_code_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and distance per rate code on staged trips."""
    return analytics.rate_code_summary(fact_rows(spark, tables_dir))


PICKUP_LOCATION_DAILY_COUNTS_SQL = f"""WITH {STAGED_CTE}
SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance
FROM staged WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2"""


def pickup_location_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup location and day."""
    return analytics.pickup_location_daily_counts(staged_rows(spark, tables_dir))


SURCHARGE_DAILY_TOTALS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END)
           AS congestion_total,
       sum(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END) AS airport_fee_total,
       sum(CASE WHEN isnan(cbd_congestion_fee) THEN NULL ELSE cbd_congestion_fee END)
           AS cbd_fee_total,
       count(*) FILTER (WHERE cbd_congestion_fee > 0 AND NOT isnan(cbd_congestion_fee))
           AS cbd_trips
FROM trip_records
WHERE {STAGED_WHERE} AND tpep_pickup_datetime IS NOT NULL
GROUP BY 1"""


def surcharge_daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily surcharge totals over staged trips."""
    return analytics.surcharge_daily_totals(fact_rows(spark, tables_dir))


LANDED_COLUMN_LIST = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
    DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
    cbd_congestion_fee, batch_year, batch_month"""

DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT {LANDED_COLUMN_LIST}, count(*) AS copies
FROM trip_records
GROUP BY ALL
HAVING count(*) >= 2"""


def duplicate_trip_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records delivered more than once, with their number of copies."""
    return analytics.duplicate_groups(landed_trips(spark, tables_dir))


DEDUPLICATED_TRIPS_SQL = f"SELECT DISTINCT {LANDED_COLUMN_LIST} FROM trip_records"


def deduplicated_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct trip record."""
    return analytics.deduplicate(landed_trips(spark, tables_dir))


BOROUGH_REVENUE_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}
SELECT z.borough, count(*) AS total_trips, sum(e.total_amount) AS total_revenue,
       avg(e.fare_amount) AS avg_fare, avg(e.trip_distance) AS avg_trip_distance,
       {MEAN_DURATION} AS avg_trip_duration_minutes
FROM enriched e LEFT JOIN zones z ON e.pickup_location_id = z.location_id
GROUP BY 1"""


def borough_revenue_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue summary per pickup borough through the zone lookup."""
    return zone_ops.borough_revenue_summary(staged_rows(spark, tables_dir),
                                            _zones(spark, tables_dir))


ZONE_PAIR_FLOWS_SQL = f"""WITH {STAGED_CTE},
p AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
           sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance
    FROM staged GROUP BY 1, 2
)
SELECT p.pickup_location_id, p.dropoff_location_id, pz.zone AS pickup_zone,
       dz.zone AS dropoff_zone, p.trips, p.total_revenue, p.avg_trip_distance
FROM p
LEFT JOIN zones pz ON p.pickup_location_id = pz.location_id
LEFT JOIN zones dz ON p.dropoff_location_id = dz.location_id"""


def zone_pair_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix with zone names."""
    return zone_ops.zone_pair_flows(staged_rows(spark, tables_dir), _zones(spark, tables_dir))


REVENUE_ROLLUP_BOROUGH_ZONE_SQL = f"""WITH {STAGED_CTE},
j AS (
    SELECT z.borough, z.zone, s.total_amount
    FROM staged s LEFT JOIN zones z ON s.pickup_location_id = z.location_id
)
SELECT CASE grouping(borough, zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END
           AS level,
       borough, zone, count(*) AS trips, sum(total_amount) AS total_revenue
FROM j
GROUP BY ROLLUP (borough, zone)"""


def revenue_rollup_borough_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at zone, borough and overall levels."""
    return zone_ops.revenue_rollup_borough_zone(staged_rows(spark, tables_dir),
                                                _zones(spark, tables_dir))


UNKNOWN_LOCATION_TRIPS_SQL = """WITH sides AS (
    SELECT batch_year, batch_month, 'pickup' AS side, PULocationID AS location_id
    FROM trip_records
    UNION ALL
    SELECT batch_year, batch_month, 'dropoff' AS side, DOLocationID AS location_id
    FROM trip_records
),
r AS (
    SELECT s.batch_year, s.batch_month, s.side,
           CASE WHEN s.location_id IS NULL THEN 'null_id'
                WHEN z.location_id IS NULL THEN 'no_zone'
                WHEN z.borough IS NULL OR lower(trim(z.borough)) = 'unknown'
                    THEN 'unknown_borough' END AS reason
    FROM sides s LEFT JOIN zones z ON s.location_id = z.location_id
)
SELECT batch_year, batch_month, side, reason, count(*) AS trips
FROM r WHERE reason IS NOT NULL
GROUP BY 1, 2, 3, 4"""


def unknown_location_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup or dropoff location is missing, unknown or of unknown borough."""
    return zone_ops.unknown_location_trips(landed_trips(spark, tables_dir),
                                           _zones(spark, tables_dir))


AIRPORT_PICKUP_SUMMARY_SQL = f"""
SELECT t.PULocationID AS pickup_location_id,
       CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       z.zone, count(*) AS trips, avg(t.fare_amount) AS avg_fare,
       avg(t.trip_distance) AS avg_trip_distance,
       sum(CASE WHEN isnan(t.Airport_fee) THEN NULL ELSE t.Airport_fee END) AS airport_fee_total
FROM trip_records t
JOIN zones z ON t.PULocationID = z.location_id AND z.service_zone = 'Airports'
WHERE {STAGED_WHERE} AND t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4"""


def airport_pickup_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pickups at airport locations with fares and airport fees."""
    return zone_ops.airport_pickup_summary(fact_rows(spark, tables_dir),
                                           _zones(spark, tables_dir))


ZONE_DAILY_NET_FLOW_SQL = f"""WITH {STAGED_CTE},
sides AS (
    SELECT pickup_location_id AS location_id, CAST(pickup_datetime AS DATE) AS day,
           1 AS pickup, 0 AS dropoff FROM staged
    UNION ALL
    SELECT dropoff_location_id, CAST(dropoff_datetime AS DATE), 0, 1 FROM staged
)
SELECT location_id, day, CAST(sum(pickup) AS BIGINT) AS pickups,
       CAST(sum(dropoff) AS BIGINT) AS dropoffs,
       CAST(sum(pickup) - sum(dropoff) AS BIGINT) AS net_flow
FROM sides WHERE location_id IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2"""


def zone_daily_net_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups minus dropoffs per location and day."""
    return analytics.zone_daily_net_flow(staged_rows(spark, tables_dir))


SPEED_BY_PICKUP_HOUR_SQL = f"""WITH {ENRICHED_CTE}
SELECT pickup_hour, count(*) AS trips,
       sum(trip_distance) / (CAST(sum(duration_us) AS DOUBLE) / 3600000000.0::DOUBLE) AS avg_mph
FROM enriched
WHERE pickup_hour IS NOT NULL AND trip_distance > 0 AND trip_distance <= 100
  AND trip_duration_minutes > 0 AND trip_duration_minutes <= 180
GROUP BY 1"""


def speed_by_pickup_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip speed per pickup hour, a congestion indicator."""
    return analytics.speed_by_pickup_hour(enriched_rows(spark, tables_dir))


LOADED_MONTH_GAPS_SQL = """WITH p AS (
    SELECT DISTINCT batch_year * 12 + batch_month - 1 AS i FROM trip_records
),
r AS (SELECT unnest(range(min(i), max(i) + 1)) AS i FROM p)
SELECT CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month
FROM r WHERE i NOT IN (SELECT i FROM p)"""


def loaded_month_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing between the first and last landed batch."""
    return analytics.month_gaps(landed_trips(spark, tables_dir), "batch_year", "batch_month")


PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {STAGED_CTE},
trips AS (SELECT pickup_datetime AS p, dropoff_datetime AS d FROM staged WHERE dropoff_datetime > pickup_datetime),
changes AS (
    SELECT p AS moment, 1 AS n FROM trips
    UNION ALL SELECT d, -1 FROM trips
    UNION ALL SELECT unnest(generate_series(date_trunc('day', min(p)), max(d), INTERVAL 1 DAY)), 0 FROM trips
),
under_way AS (SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips,
       arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM under_way GROUP BY 1 HAVING max(n) > 0"""


def peak_trips_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of trips under way at once on each day, to size the fleet."""
    return peak_under_way(staged_rows(spark, tables_dir))


PUBLISHABLE_TRIPS_SQL = """WITH t AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS day, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
           PULocationID AS p, DOLocationID AS d, pz.borough AS pb, dz.borough AS db,
           CASE WHEN isnan(trip_distance) THEN NULL ELSE trunc(trip_distance) END AS miles,
           CASE WHEN isnan(total_amount) THEN NULL ELSE trunc(total_amount) END AS dollars
    FROM (SELECT DISTINCT * FROM trip_records)
    LEFT JOIN zones pz ON pz.location_id = PULocationID LEFT JOIN zones dz ON dz.location_id = DOLocationID
),
one AS (SELECT *, count(*) OVER (PARTITION BY day, p, d) >= 10 AS d1 FROM t),
two AS (SELECT *, count(*) FILTER (WHERE NOT d1) OVER (PARTITION BY day, pb, db) >= 10 AS d2 FROM one),
three AS (SELECT *, count(*) FILTER (WHERE NOT d1 AND NOT d2) OVER (PARTITION BY month, pb, db) >= 10 AS d3 FROM two)
SELECT CAST(CASE WHEN d1 THEN 1 WHEN d2 THEN 2 ELSE 3 END AS INTEGER) AS detail, CASE WHEN d1 OR d2 THEN day ELSE month END AS pickup_from,
       CASE WHEN d1 THEN p END AS pickup_location_id, CASE WHEN d1 THEN d END AS dropoff_location_id,
       pb AS pickup_borough, db AS dropoff_borough, miles, dollars
FROM three WHERE d1 OR d2 OR d3"""


def publishable_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the trips in which nobody's trip can be singled out by its time and places."""
    return publishable_trips(analytics.deduplicate(landed_trips(spark, tables_dir)), _zones(spark, tables_dir))


SHARED_RIDE_POTENTIAL_SQL = f"""WITH t AS (
    SELECT PULocationID AS p, DOLocationID AS d, tpep_pickup_datetime AS moment FROM (SELECT DISTINCT * FROM trip_records)
    WHERE {STAGED_WHERE} AND tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
g AS (SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 10 MINUTE, true) AS apart FROM t WINDOW w AS (PARTITION BY p, d ORDER BY moment)),
s AS (SELECT *, sum(CAST(apart AS INTEGER)) OVER (PARTITION BY p, d ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM g),
n AS (SELECT p, d, session, count(*) AS n FROM s GROUP BY 1, 2, 3)
SELECT p AS pickup_location_id, d AS dropoff_location_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM n GROUP BY 1, 2 HAVING sum(n // 2) > 0"""


def shared_ride_potential_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Between which locations trips could have been shared, to see where pooled rides pay."""
    return shared_rides(analytics.deduplicate(landed_trips(spark, tables_dir)))
