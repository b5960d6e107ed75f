"""Pickups per location and hour from a live stream, closed after a lateness bound.

Event time is the pickup time.  Each hour window is emitted once the watermark (the
latest pickup seen, less a day and the lateness bound) passes its end; rows arriving later for
a closed hour are dropped, so state stays bounded.  Pickups dated after the end of
their batch's month (plus a day) are treated as clock errors and ignored, because a
single far-future pickup would otherwise close every hour at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import duration_micros, ntz_literal
from fareline.schemas import LANDED_PERIOD
from fareline.streaming.ingest import landed_file_stream

EPOCH = dt.datetime(1970, 1, 1)
LATENESS_HOURS = 2
# Pickups up to a day past their batch's month are admitted and may run ahead of all
# on-time ones by that much, so the watermark waits for it besides the lateness bound.
STRAY_HOURS = 24


def _epoch() -> Column:
    return ntz_literal(EPOCH)


def event_time(ntz: str) -> Column:
    """The zone-less pickup time as an event-time instant (the same wall clock in UTC)."""
    return F.timestamp_micros(duration_micros(_epoch(), F.col(ntz)))


def plausible_pickups(trips: DataFrame) -> DataFrame:
    by, bm = LANDED_PERIOD
    month_end = F.date_add(F.add_months(F.make_date(by, bm, F.lit(1)), 1), 1)
    ts = F.col("tpep_pickup_datetime")
    return trips.where(ts.isNotNull() & (ts < month_end.cast("timestamp_ntz")))


def hourly_pickups(trips: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Watermarked count of pickups per (pickup location, hour)."""
    events = plausible_pickups(trips).select(
        event_time("tpep_pickup_datetime").alias("event_time"),
        F.col("PULocationID").alias("pickup_location_id"))
    counts = (events.withWatermark("event_time", f"{lateness_hours + STRAY_HOURS} hours")
              .groupBy(F.window("event_time", "1 hour"), "pickup_location_id")
              .agg(F.count(F.lit(1)).alias("pickups")))
    start_us = F.unix_micros(F.col("window.start"))
    return counts.select("pickup_location_id",
                         F.timestamp_add("MICROSECOND", start_us, _epoch()).alias("hour_start"),
                         "pickups")


def hourly_pickups_stream(spark: SparkSession, source_dir: str, output_path: str,
                          checkpoint_dir: str, files_per_trigger: int = 1,
                          lateness_hours: int = LATENESS_HOURS, available_now: bool = True):
    """Append closed hours to the Parquet table at ``output_path``."""
    stream = hourly_pickups(landed_file_stream(spark, source_dir, files_per_trigger),
                            lateness_hours)
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint_dir))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
