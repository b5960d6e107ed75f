"""Column expressions shared by the trip models."""

from fareline.functions.trips import (
    duration_micros,
    in_period,
    mean_duration_minutes,
    nan_to_null,
    ntz_literal,
    null_if_empty,
    pickup_date,
    pickup_day_of_week,
    pickup_hour,
    positive,
    row_count,
    revenue_per_mile,
    share,
    tipped,
    trip_duration_minutes,
)

__all__ = [
    "duration_micros", "in_period", "mean_duration_minutes", "nan_to_null", "ntz_literal", "null_if_empty",
    "pickup_date", "pickup_day_of_week", "pickup_hour", "positive", "revenue_per_mile",
    "row_count", "share", "tipped", "trip_duration_minutes",
]
