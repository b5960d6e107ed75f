"""The two stored marts: daily revenue and the pickup location summary.

Both are single-key aggregations over enriched trips.  Spark plans them as a partial
aggregation in every scan task followed by a final aggregation after the shuffle, so
a hot key (the airport zone holds about a tenth of all trips) ships one partial row
per task instead of its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import mean_duration_minutes, pickup_date


def _measures(with_tips: bool) -> list:
    cols = [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        mean_duration_minutes("pickup_datetime", "dropoff_datetime")
        .alias("avg_trip_duration_minutes"),
    ]
    if with_tips:
        cols.append(F.sum("tip_amount").alias("total_tips"))
    return cols


def daily_revenue(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """``mart_daily_revenue``: one row per pickup date, ascending with the NULL date
    last when ``ordered`` (a stored table has no order, so stores skip the sort)."""
    mart = (enriched.groupBy(pickup_date("pickup_datetime").alias("pickup_date"))
            .agg(*_measures(with_tips=True)))
    return mart.orderBy(F.asc_nulls_last("pickup_date")) if ordered else mart


def location_summary(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """``mart_borough_summary``: one row per pickup location, busiest first when
    ``ordered``; ties are broken by location id so the order is reproducible."""
    mart = enriched.groupBy("pickup_location_id").agg(*_measures(with_tips=False))
    if not ordered:
        return mart
    return mart.orderBy(F.desc("total_trips"), F.asc_nulls_last("pickup_location_id"))
