"""Feature tables for models: tips of single trips, and clusters of locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import pickup_date, pickup_day_of_week, pickup_hour, share
from fareline.operators.lookup import bounded_broadcast
from fareline.session import checkpoint_root

CARD = 1
HISTORY_DAYS = 28
HOURS_PER_WEEK = 168


def _miles(east: str, north: str, other_east: str, other_north: str) -> Column:
    return F.sqrt(F.pow(F.col(east) - F.col(other_east), 2) + F.pow(F.col(north) - F.col(other_north), 2))


def _centres(places: DataFrame) -> DataFrame:
    """Locations whose centre is known."""
    return places.where("location_id is not null and east_miles is not null and north_miles is not null")


def _with_centre(trips: DataFrame, centres: DataFrame, location: str, prefix: str) -> DataFrame:
    known = centres.select(F.col("location_id").alias(f"{prefix}id"), F.col("east_miles").alias(f"{prefix}east"),
                           F.col("north_miles").alias(f"{prefix}north"))
    return trips.join(bounded_broadcast(known), F.col(location) == F.col(f"{prefix}id"), "left")


def tip_history(card_trips: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Per pickup location and day with trips: the trips on the ``days`` days before, and how
    many of them gave a tip.  Trips of the same or a later day never count.

    The trips are summed per location and day first, so the window holds one row per day."""
    daily = (card_trips.where("pickup_location_id is not null")
             .groupBy("pickup_location_id", pickup_date("pickup_datetime").alias("day"))
             .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("tip_amount") > 0).alias("tips")))
    before = Window.partitionBy("pickup_location_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return daily.select("pickup_location_id", "day", F.coalesce(F.sum("trips").over(before), F.lit(0)).alias("prior_trips"),
                        F.sum("tips").over(before).alias("prior_tips"))


def trip_model_features(staged: DataFrame, places: DataFrame) -> DataFrame:
    """One row per card trip with pickup time and tip: distances between its locations and how
    often trips from its pickup location gave a tip in the four weeks before its day."""
    card = staged.where((F.col("payment_type") == CARD) & F.col("pickup_datetime").isNotNull() & F.col("tip_amount").isNotNull())
    checkpoint_root(staged.sparkSession)
    history = tip_history(card).withColumnRenamed("pickup_location_id", "_location").checkpoint()
    centres = _centres(places)
    trips = _with_centre(_with_centre(card, centres, "pickup_location_id", "_p_"), centres, "dropoff_location_id", "_d_")
    trips = trips.join(bounded_broadcast(history), (F.col("pickup_location_id") == F.col("_location"))
                       & (pickup_date("pickup_datetime") == F.col("day")), "left")
    miles = _miles("_p_east", "_p_north", "_d_east", "_d_north")
    return trips.withColumn("straight_miles", miles).select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "fare_amount", "straight_miles",
        F.when(F.col("straight_miles") > 0, F.col("trip_distance") / F.col("straight_miles")).alias("detour_ratio"),
        "prior_trips", share(F.col("prior_tips"), F.col("prior_trips")).alias("prior_tip_share"),
        (F.col("tip_amount") > 0).alias("tipped"))


def zone_model_features(staged: DataFrame, places: DataFrame) -> DataFrame:
    """One row per location with a known centre: its pickups, how far they go on average, the
    pickups around it (each location's pickups divided by one plus the miles to it) and the
    shares of its pickups by hour of the week, from Sunday 0:00.

    The trips are summed by pair of locations and hour of the week once; distances are
    computed between locations, never between trips."""
    checkpoint_root(staged.sparkSession)
    hour = pickup_day_of_week("pickup_datetime") * 24 + pickup_hour("pickup_datetime")
    flows = (staged.where("pickup_location_id is not null")
             .groupBy("pickup_location_id", "dropoff_location_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    centres = _centres(places)
    pairs = flows.groupBy("pickup_location_id", "dropoff_location_id").agg(F.sum("n").alias("n"))
    pairs = _with_centre(_with_centre(pairs, centres, "pickup_location_id", "_p_"), centres, "dropoff_location_id", "_d_")
    miles = _miles("_p_east", "_p_north", "_d_east", "_d_north")
    reach = pairs.groupBy("pickup_location_id").agg(
        F.sum("n").alias("pickups"), share(F.sum(F.col("n") * miles), F.sum(F.when(miles.isNotNull(), F.col("n")))).alias("mean_reach_miles"))

    hourly = flows.where("hour is not null").groupBy("pickup_location_id", "hour").agg(F.sum("n").alias("n"))
    weeks = hourly.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"), F.sum("n").alias("timed"))
    week = F.transform(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)), lambda h: F.coalesce(F.col("by_hour")[h], F.lit(0)) / F.col("timed"))
    weeks = weeks.select(F.col("pickup_location_id").alias("_week_of"), week.alias("week_profile"))

    zones = (centres.join(reach, F.col("location_id") == F.col("pickup_location_id"), "left")
             .join(weeks, F.col("location_id") == F.col("_week_of"), "left")
             .withColumn("pickups", F.coalesce("pickups", F.lit(0))))
    # One row that lists all locations: as many as the lookup has.
    everywhere = F.broadcast(zones.agg(F.array_sort(F.collect_list(F.struct("location_id", "east_miles", "north_miles", "pickups"))).alias("zones")))
    away = lambda z: F.sqrt(F.pow(z["east_miles"] - F.col("east_miles"), 2) + F.pow(z["north_miles"] - F.col("north_miles"), 2))
    nearby = F.aggregate("zones", F.lit(0.0), lambda total, z: total + z["pickups"] / (1 + away(z)))
    return zones.crossJoin(everywhere).select("location_id", "pickups", "mean_reach_miles", nearby.alias("nearby_demand"), "week_profile")
