"""Sketch, learning and graph jobs over the staged and enriched trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import nan_to_null
from fareline.operators import analytics, features, flow_graph, learning, sketches
from fareline.operators.feed import changed_totals, restated_months
from fareline.operators.staging import staging_predicate
from fareline.plans.models import enriched_rows, fact_rows, staged_rows
from fareline.plans.sql import ENRICHED_CTE, STAGED_CTE
from fareline.plans.warehouse import landed_period_list
from fareline.session import new_run_dir
from fareline.sources.tables import landed_trips, read_table

FARE_QUANTILES_BY_LOCATION_SQL = f"""WITH {STAGED_CTE},
s AS (
    SELECT pickup_location_id, fare_amount,
           count(fare_amount) OVER (PARTITION BY pickup_location_id) AS n,
           row_number() OVER (PARTITION BY pickup_location_id ORDER BY fare_amount) AS r
    FROM staged
)
SELECT pickup_location_id, count(*) AS trips,
       min(fare_amount) FILTER (WHERE r >= 0.5 * n) AS fare_p50,
       min(fare_amount) FILTER (WHERE r >= 0.9 * n) AS fare_p90,
       min(fare_amount) FILTER (WHERE r >= 0.99 * n) AS fare_p99
FROM s
GROUP BY 1"""


def fare_quantiles_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare quantiles per pickup location."""
    return sketches.fare_quantiles_by_location(staged_rows(spark, tables_dir))


DISTINCT_DROPOFFS_PER_PICKUP_APPROX_SQL = f"""WITH {STAGED_CTE}
SELECT pickup_location_id, count(*) AS trips,
       count(DISTINCT dropoff_location_id) AS distinct_dropoffs,
       count(DISTINCT CAST(pickup_datetime AS DATE)) AS active_days
FROM staged
GROUP BY 1"""


def distinct_dropoffs_per_pickup_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dropoff locations and active days per pickup location."""
    return sketches.distinct_dropoffs_per_pickup(staged_rows(spark, tables_dir))


FARE_DISTANCE_REGRESSION_SQL = f"""WITH {ENRICHED_CTE},
p AS (
    SELECT trip_distance AS x1, trip_duration_minutes AS x2, fare_amount AS y
    FROM enriched
    WHERE fare_amount IS NOT NULL AND trip_duration_minutes IS NOT NULL
      AND trip_distance > 0 AND trip_distance <= 100
      AND trip_duration_minutes > 0 AND trip_duration_minutes <= 180
),
m AS (
    SELECT count(*) AS rows_used, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           var_pop(x1) AS s11, var_pop(x2) AS s22, var_pop(y) AS syy,
           covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y
    FROM p
),
b AS (
    SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
              (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2
    FROM m
)
SELECT rows_used, my - b1 * m1 - b2 * m2 AS intercept, b1 AS per_mile, b2 AS per_minute,
       (b1 * s1y + b2 * s2y) / syy AS r2
FROM b"""


def fare_distance_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit fare on distance and duration; store the coefficients and read them back."""
    path = new_run_dir(spark, "fare-model") + "/coefficients"
    learning.fare_regression(enriched_rows(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tip_given_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tip classifier on card trips; report train and held-out metrics."""
    rows = learning.tip_training_rows(enriched_rows(spark, tables_dir),
                                      read_table(spark, tables_dir, "zones"))
    return learning.tip_model_metrics(spark, rows, new_run_dir(spark, "tip-model") + "/model")


def pickup_zone_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster pickup locations by their weekly hourly demand profile."""
    return learning.zone_clusters(enriched_rows(spark, tables_dir),
                                  read_table(spark, tables_dir, "zones"))


def loaded_day_range(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    """First and last calendar day of the landed batch months."""
    periods = landed_period_list(landed_trips(spark, tables_dir))
    (fy, fm), (ly, lm) = periods[0], periods[-1]
    after = dt.date(ly + (lm == 12), lm % 12 + 1, 1)
    return dt.date(fy, fm, 1), after - dt.timedelta(days=1)


def trip_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-week trips per pickup location and day from the whole loaded history, recent weeks first."""
    first_day, last_day = loaded_day_range(spark, tables_dir)
    return learning.demand_forecast(staged_rows(spark, tables_dir), first_day, last_day)


ZONE_FLOW_RANK_SQL = f"""WITH RECURSIVE {STAGED_CTE},
links AS (
    SELECT pickup_location_id AS src, dropoff_location_id AS dst, count(*) AS w
    FROM staged
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY 1, 2
),
outw AS (SELECT src, sum(w) AS out_trips FROM links GROUP BY 1),
inw AS (SELECT dst, sum(w) AS in_trips FROM links GROUP BY 1),
nodes AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
nn AS (SELECT count(*) AS n FROM nodes),
tr AS (SELECT l.src, l.dst, l.w / o.out_trips AS p FROM links l JOIN outw o USING (src)),
it(i, id, y) AS (
    SELECT 0, id, 1.0 / (SELECT n FROM nn) FROM nodes
    UNION ALL
    SELECT s.i + 1, nodes.id, 0.85 * coalesce(f.inflow, 0) + 1.0 / (SELECT n FROM nn)
    FROM nodes
    JOIN (SELECT max(i) AS i FROM it) s ON s.i < 300
    LEFT JOIN (SELECT tr.dst, sum(tr.p * it.y) AS inflow
               FROM tr JOIN it ON tr.src = it.id GROUP BY tr.dst) f ON f.dst = nodes.id
)
SELECT it.id AS location_id, it.y / sum(it.y) OVER () AS score,
       CAST(coalesce(o.out_trips, 0) AS BIGINT) AS out_trips,
       CAST(coalesce(n.in_trips, 0) AS BIGINT) AS in_trips
FROM it
LEFT JOIN outw o ON o.src = it.id
LEFT JOIN inw n ON n.dst = it.id
WHERE it.i = 300"""


def zone_flow_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pickup and dropoff locations weighted by trip counts."""
    return flow_graph.flow_rank(staged_rows(spark, tables_dir))


def rated_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips with their rate code and vendor (NaN read as NULL)."""
    fact = fact_rows(spark, tables_dir)
    return fact.where(staging_predicate()).select(
        F.col("VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        nan_to_null("RatecodeID").alias("RatecodeID"),
        "trip_distance", "fare_amount", nan_to_null("total_amount").alias("total_amount"))


def fare_outlier_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips whose fare per mile is outside the 1st-99th percentile band of their
    rate code, with the band."""
    staged = rated_staged_rows(spark, tables_dir)
    return sketches.fare_outliers(staged, sketches.fare_per_mile_bounds(staged))


ZONE_SERVICE_GAP_HOURS_SQL = f"""WITH {STAGED_CTE},
b AS (
    SELECT min(make_date(batch_year, batch_month, 1)) AS first_day,
           CAST(max(make_date(batch_year, batch_month, 1) + INTERVAL 1 MONTH
                    - INTERVAL 1 DAY) AS DATE) AS last_day
    FROM trip_records
),
t AS (
    SELECT pickup_location_id AS loc, CAST(pickup_datetime AS DATE) AS day,
           CAST(hour(pickup_datetime) AS INTEGER) AS hr
    FROM staged, b
    WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
      AND CAST(pickup_datetime AS DATE) BETWEEN b.first_day AND b.last_day
),
per_hour AS (SELECT loc, day, hr, count(*) AS n FROM t GROUP BY 1, 2, 3),
days AS (
    SELECT CAST(g.d AS DATE) AS day
    FROM b, generate_series(CAST(b.first_day AS TIMESTAMP), CAST(b.last_day AS TIMESTAMP),
                            INTERVAL 1 DAY) g(d)
),
slots AS (SELECT loc, dayofweek(day) AS dow, hr, sum(n) AS total FROM per_hour GROUP BY 1, 2, 3),
nd AS (SELECT dayofweek(day) AS dow, count(*) AS ndays FROM days GROUP BY 1),
busy AS (
    SELECT s.loc, s.dow, s.hr, CAST(s.total AS DOUBLE) / nd.ndays AS expected
    FROM slots s JOIN nd USING (dow)
    WHERE CAST(s.total AS DOUBLE) / nd.ndays >= 3
),
cand AS (SELECT h.loc, d.day, h.hr, h.expected FROM busy h JOIN days d ON dayofweek(d.day) = h.dow)
SELECT c.loc AS pickup_location_id, CAST(c.day AS TIMESTAMP) + to_hours(c.hr) AS gap_hour,
       c.expected AS expected_pickups
FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM per_hour p WHERE p.loc = c.loc AND p.day = c.day AND p.hr = c.hr)"""


def zone_service_gap_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without pickups at locations that are usually busy at that weekday-hour."""
    first_day, last_day = loaded_day_range(spark, tables_dir)
    return analytics.service_gap_hours(staged_rows(spark, tables_dir), first_day, last_day)


TRIP_MODEL_FEATURES_SQL = f"""WITH {STAGED_CTE},
t AS (SELECT *, CAST(pickup_datetime AS DATE) AS day FROM staged
      WHERE payment_type = 1 AND pickup_datetime IS NOT NULL AND tip_amount IS NOT NULL),
per_day AS (SELECT pickup_location_id AS loc, day, count(*) AS n, count(*) FILTER (WHERE tip_amount > 0) AS tips
            FROM t WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2),
history AS (SELECT a.loc, a.day, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS n, sum(b.tips) AS tips
            FROM per_day a LEFT JOIN per_day b ON a.loc = b.loc AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2),
f AS (
    SELECT t.*, h.n AS prior_trips, CAST(h.tips / nullif(h.n, 0) AS DOUBLE) AS prior_tip_share,
           sqrt(pow(p.east_miles - d.east_miles, 2) + pow(p.north_miles - d.north_miles, 2)) AS straight_miles
    FROM t LEFT JOIN history h ON t.pickup_location_id = h.loc AND t.day = h.day
    LEFT JOIN zone_places p ON p.location_id = t.pickup_location_id
    LEFT JOIN zone_places d ON d.location_id = t.dropoff_location_id
)
SELECT pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, fare_amount, straight_miles,
       trip_distance / nullif(straight_miles, 0) AS detour_ratio, prior_trips, prior_tip_share, tip_amount > 0 AS tipped
FROM f"""


def trip_model_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table of the tip model: distances and each pickup location's earlier tips."""
    return features.trip_model_features(staged_rows(spark, tables_dir), read_table(spark, tables_dir, "zone_places"))


ZONE_MODEL_FEATURES_SQL = f"""WITH {STAGED_CTE},
z AS (SELECT * FROM zone_places WHERE east_miles IS NOT NULL AND north_miles IS NOT NULL),
n AS (SELECT z.*, (SELECT count(*) FROM staged WHERE pickup_location_id = z.location_id) AS pickups FROM z),
reach AS (
    SELECT pickup_location_id AS loc, avg(sqrt(pow(p.east_miles - d.east_miles, 2) + pow(p.north_miles - d.north_miles, 2))) AS miles
    FROM staged JOIN z p ON p.location_id = pickup_location_id JOIN z d ON d.location_id = dropoff_location_id GROUP BY 1
),
nearby AS (
    SELECT a.location_id AS loc, sum(b.pickups / (1 + sqrt(pow(a.east_miles - b.east_miles, 2) + pow(a.north_miles - b.north_miles, 2)))) AS demand
    FROM n a, n b GROUP BY 1
),
by_hour AS (SELECT pickup_location_id AS loc, dayofweek(pickup_datetime) * 24 + hour(pickup_datetime) AS h, count(*) AS n
            FROM staged WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
week AS (
    SELECT l.loc, list(coalesce(b.n, 0) / l.total ORDER BY i) AS profile
    FROM (SELECT loc, sum(n) AS total FROM by_hour GROUP BY 1) l CROSS JOIN range(168) r(i)
    LEFT JOIN by_hour b ON b.loc = l.loc AND b.h = i GROUP BY 1
)
SELECT n.location_id, n.pickups, reach.miles AS mean_reach_miles, nearby.demand AS nearby_demand, week.profile AS week_profile
FROM n JOIN nearby ON nearby.loc = location_id LEFT JOIN reach ON reach.loc = location_id LEFT JOIN week ON week.loc = location_id"""


def zone_model_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand, reach, surroundings and weekly profile of each location, for clustering."""
    return features.zone_model_features(staged_rows(spark, tables_dir), read_table(spark, tables_dir, "zone_places"))


NEAR_DUPLICATE_TRIPS_SQL = """WITH f AS (
    SELECT trip_id, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total,
           row_number() OVER (PARTITION BY trip_id ORDER BY sent_at NULLS FIRST, delivery_id) AS r
    FROM trip_feed WHERE trip_id IS NOT NULL
)
SELECT trip_id, count(*) AS versions, count(DISTINCT total) AS amounts,
       arg_min(total, r) FILTER (WHERE total IS NOT NULL) AS first_total,
       arg_max(total, r) FILTER (WHERE total IS NOT NULL) AS last_total, last_total - first_total AS change
FROM f GROUP BY 1 HAVING count(DISTINCT total) > 1"""


def near_duplicate_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that were sent again with another total, and by how much it changed."""
    return changed_totals(read_table(spark, tables_dir, "trip_feed"))


MONTH_CLOSE_RESTATEMENT_SQL = """WITH v AS (
    SELECT trip_id, sent_at, delivery_id, coalesce(voided, false) AS voided, date_trunc('month', tpep_pickup_datetime) AS month,
           CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END AS total
    FROM trip_feed WHERE trip_id IS NOT NULL
),
m AS (SELECT DISTINCT trip_id, month FROM v WHERE month IS NOT NULL),
r AS (
    SELECT m.month AS close_month, v.*, row_number() OVER (PARTITION BY m.trip_id, m.month ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) AS r_now,
           sent_at IS NULL OR sent_at < m.month + INTERVAL 1 MONTH AS early,
           row_number() OVER (PARTITION BY m.trip_id, m.month, sent_at IS NULL OR sent_at < m.month + INTERVAL 1 MONTH
                              ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) AS r_then
    FROM m JOIN v USING (trip_id)
),
t AS (
    SELECT close_month, trip_id, coalesce(bool_or(r_now = 1 AND month = close_month AND NOT voided), false) AS open,
           coalesce(bool_or(early AND r_then = 1 AND month = close_month AND NOT voided), false) AS closed,
           max(total) FILTER (WHERE r_now = 1) AS total, max(total) FILTER (WHERE early AND r_then = 1) AS old
    FROM r GROUP BY 1, 2
)
SELECT CAST(close_month AS DATE) AS month, count(*) FILTER (WHERE closed) AS closed_trips,
       round(coalesce(sum(old) FILTER (WHERE closed), 0), 2) AS closed_revenue,
       round(coalesce(sum(total) FILTER (WHERE open AND NOT closed), 0), 2) AS late_revenue,
       round(coalesce(sum(old) FILTER (WHERE closed AND NOT open), 0), 2) AS lost_revenue,
       round(coalesce(sum(total - old) FILTER (WHERE open AND closed), 0), 2) AS corrected_revenue,
       count(*) FILTER (WHERE open) AS current_trips, round(coalesce(sum(total) FILTER (WHERE open), 0), 2) AS current_revenue
FROM t WHERE open OR closed GROUP BY 1"""


def month_close_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue has changed since its books were closed, and through what."""
    return restated_months(read_table(spark, tables_dir, "trip_feed"))
