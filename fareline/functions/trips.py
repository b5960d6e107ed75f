"""Scalar and aggregate column expressions for trip records.

All expressions are built-in Spark functions, so they stay inside whole-stage code
generation.  Timestamps are ``timestamp_ntz``: no zone applies, so results never
depend on daylight saving or on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NULL for NaN, otherwise the value (NULL stays NULL)."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def null_if_empty(col: str | Column) -> Column:
    """NULL for an empty string, otherwise the text unchanged."""
    return F.nullif(_c(col), F.lit(""))


def positive(col: str | Column) -> Column:
    """``col > 0`` that treats NaN as missing (in Spark NaN compares greater than 0).

    The comparison on the bare column is what a Parquet scan can push down."""
    c = _c(col)
    return (c > 0) & ~F.isnan(c)


def duration_micros(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole microseconds from pickup to dropoff; negative when reversed.

    ``dropoff - pickup`` on ``timestamp_ntz`` values is a day-time interval computed
    without any zone; converting it through an exact decimal keeps every microsecond.
    (A timestamp difference function would reinterpret the values in the session time
    zone and gain or lose an hour across a daylight-saving change.)"""
    interval = _c(dropoff) - _c(pickup)
    return (interval.cast("decimal(38,6)") * F.lit(1_000_000)).cast("bigint")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time, whatever the
    session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trip_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Fractional wall-clock minutes from pickup to dropoff, negative values kept."""
    return duration_micros(pickup, dropoff) / F.lit(MICROS_PER_MINUTE)


def mean_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Aggregate: mean trip duration in minutes over trips with both times.

    The microseconds are summed exactly as a decimal (no overflow, no dependence on
    row order), then divided once, so every engine and partitioning gives one answer."""
    micros = duration_micros(pickup, dropoff)
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    n = F.count(micros)
    return F.when(n > 0, total / F.lit(MICROS_PER_MINUTE) / n)


def revenue_per_mile(total: str | Column, distance: str | Column) -> Column:
    """``total / distance`` for a positive distance, else 0."""
    d = _c(distance)
    return F.when(d > 0, _c(total) / d).otherwise(F.lit(0.0))


def tipped(tip: str | Column) -> Column:
    """Whether a tip was recorded (NULL for a NULL tip)."""
    return _c(tip) > 0


def pickup_hour(ts: str | Column) -> Column:
    return F.hour(_c(ts))


def pickup_day_of_week(ts: str | Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_c(ts)) - 1


def pickup_date(ts: str | Column) -> Column:
    return _c(ts).cast("date")


def in_period(ts: str | Column, year: str | Column | int, month: str | Column | int) -> Column:
    """Whether a timestamp falls in a calendar year and month (NULL never matches)."""
    y = F.lit(year) if isinstance(year, int) else _c(year)
    m = F.lit(month) if isinstance(month, int) else _c(month)
    c = _c(ts)
    return F.coalesce((F.year(c) == y) & (F.month(c) == m), F.lit(False))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.when(whole > 0, part.cast("double") / whole)


def row_count() -> Column:
    """Aggregate: number of rows, NULLs and repeats included."""
    return F.count(F.lit(1))
