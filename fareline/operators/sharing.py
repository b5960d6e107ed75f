"""Trips for outside use, and trips that could have shared a ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import nan_to_null, pickup_date
from fareline.operators.lookup import bounded_broadcast, join_lookup, zone_columns
from fareline.operators.staging import staging_predicate
from fareline.session import checkpoint_root

LEAST_ALIKE = 10
SHARED_WAIT_MINUTES = 10


def publishable_trips(trips: DataFrame, zones: DataFrame, least_alike: int = LEAST_ALIKE) -> DataFrame:
    """Trips at the finest detail at which ``least_alike`` of them look alike: 1, same day and
    locations; 2, same day and boroughs; 3, same month and boroughs.  Null is a value like any
    other.  Trips that no finer detail published count at the next; what is left is withheld.

    The details are chosen on counts per day and pair of locations; the trips take them over
    in one join."""
    place = ["day", "pickup_location_id", "dropoff_location_id"]
    whole = lambda c: F.when(F.col(c) < 0, F.ceil(c)).otherwise(F.floor(c)).cast("double")
    trips = trips.select(pickup_date("tpep_pickup_datetime").alias("day"), F.col("PULocationID").alias("pickup_location_id"),
                         F.col("DOLocationID").alias("dropoff_location_id"), nan_to_null("trip_distance").alias("miles"),
                         nan_to_null("total_amount").alias("dollars"))
    cells = trips.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    for side in ("pickup", "dropoff"):
        named = zone_columns(zones, f"{side}_zone_", "borough").withColumnRenamed(f"{side}_zone_borough", f"{side}_borough")
        cells = join_lookup(cells, named, f"{side}_location_id", f"{side}_zone_location_id")
    boroughs = ["pickup_borough", "dropoff_borough"]
    cells = cells.withColumn("month", F.trunc("day", "month")).withColumn("detail", F.when(F.col("n") >= least_alike, 1))
    for detail, time in ((2, "day"), (3, "month")):
        left = F.sum(F.when(F.col("detail").isNull(), F.col("n"))).over(Window.partitionBy(time, *boroughs))
        cells = cells.withColumn("_left", left).withColumn(
            "detail", F.coalesce("detail", F.when(F.col("_left") >= least_alike, detail))).drop("_left")
    checkpoint_root(trips.sparkSession)
    cells = cells.where("detail is not null").drop("n").withColumnsRenamed({c: f"_{c}" for c in place}).checkpoint()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    exact = F.col("detail") == 1
    return trips.join(bounded_broadcast(cells), same[0] & same[1] & same[2]).select(
        "detail", F.when(F.col("detail") < 3, F.col("day")).otherwise(F.col("month")).alias("pickup_from"),
        *[F.when(exact, F.col(c)).alias(c) for c in place[1:]], *boroughs, whole("miles").alias("miles"), whole("dollars").alias("dollars"))


def shared_rides(trips: DataFrame, minutes: int = SHARED_WAIT_MINUTES) -> DataFrame:
    """Per pickup and dropoff location with such trips: all trips, and the most pairs of trips
    that could have shared a ride, picked up at most ``minutes`` apart, no trip in two pairs.

    Trips that follow each other that closely form a session; pairing neighbours leaves at most
    one trip of a session over, and no trip can share outside its own."""
    route = [F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")]
    known = staging_predicate() & F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    session = F.session_window("tpep_pickup_datetime", f"{minutes} minutes")
    sessions = trips.where(known).groupBy(*route, session).agg(F.count(F.lit(1)).alias("n"))
    routes = sessions.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_pairs"))
    return routes.where("shared_pairs > 0")
