"""Approximate per-location statistics with mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary merged from
every task), which aggregates partially in each task, so memory per group stays
bounded however many trips a location (such as the hot airport zone) holds.

Distinct dropoffs and active days are counted exactly: both value domains are
bounded (locations, calendar days), so the distinct pairs shuffled are few, while a
HyperLogLog sketch undercounts small groups by more than 5% whenever two values share
a register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import pickup_date, row_count
from fareline.operators.lookup import bounded_broadcast
from fareline.session import checkpoint_root

# Rank error of the quantile summary is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
FARE_QUANTILES = (0.5, 0.9, 0.99)


def fare_quantiles_by_location(staged: DataFrame) -> DataFrame:
    """Trips and approximate median, 90th and 99th percentile fare per pickup location."""
    q = F.percentile_approx("fare_amount", list(FARE_QUANTILES), QUANTILE_ACCURACY)
    return (staged.groupBy("pickup_location_id")
            .agg(row_count().alias("trips"), q.alias("_q"))
            .select("pickup_location_id", "trips",
                    F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"),
                    F.col("_q")[2].alias("fare_p99")))


def distinct_dropoffs_per_pickup(staged: DataFrame) -> DataFrame:
    """Trips, distinct dropoff locations and distinct active pickup days per pickup
    location (NULL values are not counted as distinct values)."""
    return staged.groupBy("pickup_location_id").agg(
        row_count().alias("trips"),
        F.count_distinct("dropoff_location_id").alias("distinct_dropoffs"),
        F.count_distinct(pickup_date("pickup_datetime")).alias("active_days"))


OUTLIER_QUANTILES = (0.01, 0.99)


def fare_per_mile_bounds(staged: DataFrame) -> DataFrame:
    """Per rate code (NULL its own value): approximate 1st and 99th percentiles of fare
    per mile over staged trips (distance is always positive there)."""
    per_mile = F.col("fare_amount") / F.col("trip_distance")
    q = F.percentile_approx(per_mile, list(OUTLIER_QUANTILES), QUANTILE_ACCURACY)
    return (staged.groupBy("RatecodeID").agg(q.alias("_q"), row_count().alias("trips"))
            .select("RatecodeID", "trips", F.col("_q")[0].alias("low_per_mile"),
                    F.col("_q")[1].alias("high_per_mile")))


def fare_outliers(staged: DataFrame, bounds: DataFrame) -> DataFrame:
    """Staged trips whose fare per mile lies outside their rate code's band.

    The bounds table has one row per rate code.  It is stored first, so the size check and
    the join don't compute the quantiles again; then it is broadcast and the trips are never
    shuffled."""
    checkpoint_root(staged.sparkSession)
    side = bounded_broadcast(bounds.select(F.col("RatecodeID").alias("b_rate"),
                                           "low_per_mile", "high_per_mile").checkpoint())
    per_mile = F.col("fare_amount") / F.col("trip_distance")
    joined = staged.join(side, staged["RatecodeID"].eqNullSafe(side["b_rate"]), "inner")
    return (joined.withColumn("fare_per_mile", per_mile)
            .where((F.col("fare_per_mile") < F.col("low_per_mile"))
                   | (F.col("fare_per_mile") > F.col("high_per_mile")))
            .drop("b_rate"))
