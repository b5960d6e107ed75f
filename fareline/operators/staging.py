"""Staging, enrichment and the quarantine of rows staging drops.

Staging keeps trips with a positive fare and a positive distance (NULL or NaN in
either drops the row), twelve columns, five renamed.  Enrichment appends duration,
revenue per mile, a tipped flag, pickup hour and weekday.  The quarantine keeps every
dropped row with its reason, so staged and quarantined rows account for each fact
row exactly once.

Every operator accepts fact rows as landed (NaN present) or as loaded (NaN stored
as NULL); NaN is turned into NULL on output.  The staging predicate is written on
the bare columns so that it reaches the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import (
    nan_to_null,
    pickup_day_of_week,
    pickup_hour,
    positive,
    revenue_per_mile,
    tipped,
    trip_duration_minutes,
)
from fareline.schemas import STAGING_COLUMNS


def staging_predicate() -> Column:
    """Fare and distance both positive; NULL or NaN in either fails."""
    return positive("fare_amount") & positive("trip_distance")


def _value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(name)
    return F.col(name)


def stage_trips(fact: DataFrame) -> DataFrame:
    """``stg_yellow_taxi``: kept rows, twelve columns in order, five renamed."""
    return fact.where(staging_predicate()).select(
        *[_value(fact, src).alias(dst) for src, dst in STAGING_COLUMNS])


def enrich_trips(staged: DataFrame) -> DataFrame:
    """``int_trips_enriched``: staging columns, then the five derived columns in order."""
    return staged.select(
        "*",
        trip_duration_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
        revenue_per_mile("total_amount", "trip_distance").alias("revenue_per_mile"),
        tipped("tip_amount").alias("tipped_amount"),
        pickup_hour("pickup_datetime").alias("pickup_hour"),
        pickup_day_of_week("pickup_datetime").alias("pickup_day_of_week"),
    )


def staging_rejects(fact: DataFrame) -> DataFrame:
    """Rows staging drops, all columns kept (NaN shown as NULL), plus the first reason.

    Reasons in order: ``fare_missing``, ``fare_not_positive``, ``distance_missing``,
    ``distance_not_positive``."""
    fare, dist = nan_to_null("fare_amount"), nan_to_null("trip_distance")
    reason = (F.when(fare.isNull(), "fare_missing")
               .when(fare <= 0, "fare_not_positive")
               .when(dist.isNull(), "distance_missing")
               .otherwise("distance_not_positive"))
    return fact.where(~F.coalesce(staging_predicate(), F.lit(False))).select(
        *[_value(fact, c).alias(c) for c in fact.columns], reason.alias("reason"))
