"""Reports that attach the pickup/dropoff zone lookup.

The lookup is tiny (one row per location) and its ``location_id`` is unique, so it is
broadcast after a size check and joined without a shuffle of the trips.  Where a
report groups by location anyway, trips are aggregated per location first and only
the aggregated rows meet the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import mean_duration_minutes, nan_to_null, row_count
from fareline.operators.lookup import join_lookup, zone_columns
from fareline.operators.staging import staging_predicate
from fareline.schemas import LANDED_PERIOD




def borough_revenue_summary(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare, distance and duration per pickup borough (as stored;
    a NULL or unmatched location or a NULL borough gives the NULL borough row)."""
    joined = join_lookup(staged, zone_columns(zones, "z_", "borough"),
                         "pickup_location_id", "z_location_id")
    return joined.groupBy(F.col("z_borough").alias("borough")).agg(
        row_count().alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        mean_duration_minutes("pickup_datetime", "dropoff_datetime")
        .alias("avg_trip_duration_minutes"))


def zone_pair_flows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per (pickup, dropoff) location pair, with both
    zone names; pairs are aggregated before the names are attached."""
    pairs = staged.groupBy("pickup_location_id", "dropoff_location_id").agg(
        row_count().alias("trips"), F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"))
    named = join_lookup(pairs, zone_columns(zones, "pu_", "zone"),
                        "pickup_location_id", "pu_location_id")
    named = join_lookup(named, zone_columns(zones, "do_", "zone"),
                        "dropoff_location_id", "do_location_id")
    return named.select("pickup_location_id", "dropoff_location_id",
                        F.col("pu_zone").alias("pickup_zone"),
                        F.col("do_zone").alias("dropoff_zone"),
                        "trips", "total_revenue", "avg_trip_distance")


def revenue_rollup_borough_zone(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (borough, zone), per borough and overall.

    Trips are aggregated per location first, so the rollup triples only those few rows.
    ``level`` tells rollup rows from data whose borough or zone is NULL."""
    located = staged.groupBy("pickup_location_id").agg(
        row_count().alias("trips"), F.sum("total_amount").alias("total_revenue"))
    joined = join_lookup(located, zone_columns(zones, "z_", "borough", "zone"),
                         "pickup_location_id", "z_location_id")
    gid = F.grouping_id()
    rolled = joined.rollup(F.col("z_borough").alias("borough"),
                           F.col("z_zone").alias("zone")).agg(
        gid.alias("_gid"), F.sum("trips").alias("trips"),
        F.sum("total_revenue").alias("total_revenue"))
    level = (F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "borough", "zone", "trips", "total_revenue")


UNKNOWN_BOROUGH = "unknown"


def unknown_location_trips(landed: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per batch, side and reason whose location is missing (``null_id``), absent
    from the lookup (``no_zone``) or of unknown borough (``unknown_borough``).

    Trips are first counted per batch, side and location id; only those counts meet
    the lookup."""
    by, bm = LANDED_PERIOD
    sides = landed.select(by, bm, F.inline(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")),
    )))
    per_id = sides.groupBy(by, bm, "side", "location_id").agg(row_count().alias("trips"))
    lookup = zones.select(F.col("location_id").alias("z_location_id"),
                          F.col("borough").alias("z_borough"), F.lit(True).alias("z_found"))
    joined = join_lookup(per_id, lookup, "location_id", "z_location_id")
    borough = F.col("z_borough")
    reason = (F.when(F.col("location_id").isNull(), "null_id")
               .when(F.col("z_found").isNull(), "no_zone")
               .when(borough.isNull() | (F.lower(F.trim(borough)) == UNKNOWN_BOROUGH),
                     "unknown_borough"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(by, bm, "side", "reason")
            .agg(F.sum("trips").cast("bigint").alias("trips")))


AIRPORT_SERVICE_ZONE = "Airports"


def airport_pickup_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, mean fare and distance and airport fees for staged pickups at
    locations whose service zone is exactly ``Airports``."""
    airports = zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select(
        F.col("location_id").alias("a_location_id"), F.col("zone").alias("zone"))
    ts = F.col("tpep_pickup_datetime")
    trips = fact.where(staging_predicate() & ts.isNotNull())
    joined = join_lookup(trips, airports, "PULocationID", "a_location_id", how="inner")
    return (joined.groupBy(F.col("PULocationID").alias("pickup_location_id"),
                           F.year(ts).alias("pickup_year"), F.month(ts).alias("pickup_month"),
                           "zone")
            .agg(row_count().alias("trips"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.sum(nan_to_null("Airport_fee")).alias("airport_fee_total"))
            .select("pickup_location_id", "pickup_year", "pickup_month", "zone", "trips",
                    "avg_fare", "avg_trip_distance", "airport_fee_total"))
