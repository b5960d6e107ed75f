"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.running import running_sums
from fareline.session import checkpoint_root


def peak_under_way(staged: DataFrame) -> DataFrame:
    """Per calendar day the greatest number of trips under way at one instant, and the first
    such instant: ``day, peak_trips, peak_at``.

    A trip is under way from its pickup up to, but not including, its dropoff; trips without
    both times, or with a dropoff at or before the pickup, never are.  Days without a trip
    under way have no row.  Trips become changes of the number under way, summed per instant;
    the number is the changes' running sum, hour by hour.  Every midnight between the first
    and the last change counts as an instant, since trips may run past it."""
    trips = staged.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    change = lambda time, n: F.struct(F.col(time).alias("at"), F.lit(n).cast("bigint").alias("trips"))
    changes = (trips.select(F.inline(F.array(change("pickup_datetime", 1), change("dropoff_datetime", -1))))
               .groupBy("at").agg(F.sum("trips").alias("trips")))
    checkpoint_root(staged.sparkSession)
    changes = changes.checkpoint()
    days = changes.agg(F.min("at").cast("date").alias("first"), F.max("at").cast("date").alias("last"))
    midnights = days.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("trips"))
    instants = changes.union(midnights).groupBy("at").agg(F.sum("trips").alias("trips"))
    hour = F.struct(F.col("at").cast("date").alias("day"), F.hour("at").alias("hour"))
    under_way = running_sums(instants.withColumn("hour", hour), [], "hour", "at", ["trips"])
    peak = F.min(F.struct((-F.col("trips")).alias("less"), "at"))
    return (under_way.groupBy(F.col("hour.day").alias("day")).agg(peak.alias("peak")).where("peak.less < 0")
            .select("day", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))
