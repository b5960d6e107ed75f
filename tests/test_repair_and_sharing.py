"""Repair of loaded months, database moves, month closes, publishable and shared trips."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.operators.feed import restated_months
from fareline.operators.sharing import publishable_trips, shared_rides
from fareline.schemas import FEED_SCHEMA
from tests.trips import frame, trip


def month(number, **more):
    return trip(month=number, pickup=f"2025-{number:02d}-03 08:00:00", **more)


def test_months_are_restated(spark):
    at = lambda text: text and dt.datetime.fromisoformat(text)

    def sent(n, trip_id, when, pickup, total, voided=None):
        return (n, trip_id, at(when), voided, 1, at(pickup), None, 1, 1, 1, 1.0, 1.0, None, total)

    # Made-up deliveries: corrected after the close, voided later, late, moved to the next month, corrected in time.
    rows = [sent(1, 1, "2025-01-05", "2025-01-04", 10.0), sent(2, 1, "2025-02-05", "2025-01-04", 12.5),
            sent(3, 2, None, "2025-01-10", 20.0), sent(4, 2, "2025-03-01", "2025-01-10", 20.0, True),
            sent(5, 3, "2025-02-01", "2025-01-31", 7.0),
            sent(6, 4, "2025-01-20", "2025-01-19", 5.0), sent(7, 4, "2025-02-20", "2025-02-19", 6.0),
            sent(8, 5, "2025-01-20", "2025-01-19", 1.0), sent(9, 5, "2025-01-31 23:59:59", "2025-01-19", 3.0), sent(10, None, None, "2025-01-01", 99.0)]
    got = {r.month.month: tuple(r)[1:] for r in restated_months(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert got == {1: (4, 38.0, 7.0, 25.0, 2.5, 3, 22.5), 2: (1, 6.0, 0.0, 0.0, 0.0, 1, 6.0)}


def test_trips_are_published_only_in_groups(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "location_id long, borough string")
    trips = [trip(pu=1, do=3, distance=1.9, total=-2.5)] * 10 + [trip(pu=2, do=3)] * 6 + [trip(pu=1, do=3, pickup="2025-03-09 01:00:00")] * 4
    trips += [trip(pu=None, do=9, pickup=None)] * 10 + [trip(pu=3, do=3)] * 9
    got = publishable_trips(frame(spark, trips), zones).groupBy("detail", "pickup_from", "pickup_location_id", "pickup_borough", "miles", "dollars").count()
    day = dt.date(2025, 3, 2)
    assert {tuple(r) for r in got.collect()} == {
        (1, day, 1, "A", 1.0, -2.0, 10), (3, day.replace(day=1), None, "A", 1.0, 12.0, 10), (1, None, None, None, 1.0, 12.0, 10)}


@pytest.mark.parametrize("times, pairs", [("08:00 08:08 08:16 08:24", 2), ("08:00 08:08 08:16", 1), ("08:00 08:10", 1), ("08:00 08:10:00.000001", 0),
                                          ("08:00 08:00 08:00 08:30 08:31 09:00", 2)])
def test_shared_rides(spark, times, pairs):
    found = shared_rides(frame(spark, [trip(pickup=f"2025-03-02 {t}") for t in times.split()])).select("trips", "shared_pairs").collect()
    assert [tuple(r) for r in found] == ([(len(times.split()), pairs)] if pairs else [])
