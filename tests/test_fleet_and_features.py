"""Trips under way, drift between batches and feature tables on small made-up batches."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fareline.operators.drift import batch_drift
from fareline.operators.features import trip_model_features, zone_model_features
from fareline.operators.fleet import peak_under_way
from fareline.operators.staging import stage_trips
from fareline.sources.tables import landed_as_fact
from tests.trips import NAN, frame, trip


def staged(spark, rows):
    return stage_trips(landed_as_fact(frame(spark, rows)))


def peaks(spark, *times):
    rows = [trip(pickup=f"2025-03-{p}" if p else None, dropoff=f"2025-03-{d}" if d else None) for p, d in times]
    return {r.day.day: (r.peak_trips, str(r.peak_at)[8:]) for r in peak_under_way(staged(spark, rows)).collect()}


def test_touching_reversed_and_overnight_trips(spark):
    assert peaks(spark, ("01 10:00", "01 11:00"), ("01 11:00", "01 12:00")) == {1: (1, "01 10:00:00")}
    assert peaks(spark, ("01 10:00", "01 10:00"), ("01 10:00", "01 09:00"), (None, "01 09:00"), ("01 09:00", None)) == {}
    overnight = peaks(spark, ("01 23:00", "04 00:00"), ("01 23:30", "02 00:30"), ("02 00:10", "02 00:20:00.000001"))
    assert overnight == {1: (2, "01 23:30:00"), 2: (3, "02 00:10:00"), 3: (1, "03 00:00:00")}


def test_peaks_match_counting_at_every_start(spark):
    draw = random.Random(1)
    at = lambda minute: dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minute)
    times = [(m := draw.randrange(4_000), m + draw.randint(1, 400)) for _ in range(300)]
    rows = [trip(pickup=at(p).isoformat(), dropoff=at(d).isoformat()) for p, d in times]
    best = {}
    for minute in sorted({p for p, _ in times} | {1440 * k for k in range(4)}):
        n = sum(p <= minute < d for p, d in times)
        if n > best.get(at(minute).date(), (0,))[0]:
            best[at(minute).date()] = (n, at(minute))
    assert {r.day: (r.peak_trips, r.peak_at) for r in peak_under_way(staged(spark, rows)).collect()} == best


def test_drift_between_batches(spark):
    rows = ([trip(month=1, fare=f, payment=1) for f in (1.0, 2.0, 3.0, 4.0)]
            + [trip(month=3, fare=f, payment=p, tip=None) for f, p in ((3.0, 1), (4.5, 2), (NAN, None), (None, 1))]
            + [trip(month=4, fare=9.0, tip=None)])
    got = {(r.month, r.column_name): r for r in batch_drift(frame(spark, rows)).collect()}
    assert len(got) == 18 and {month for month, _ in got} == {3, 4}
    fare = got[3, "fare_amount"]
    assert (fare.missing_before, fare.missing_now, fare.shift) == (0.0, 0.5, 0.5)
    assert got[3, "payment_type"].shift == pytest.approx(1 / 3)
    assert got[4, "fare_amount"].shift == 1.0 and got[4, "DOLocationID"].shift == 0.0
    assert got[3, "tip_amount"].shift is None and got[4, "tip_amount"].missing_before == 1.0
    assert batch_drift(frame(spark, rows[:2])).count() == 0


@pytest.fixture()
def places(spark):
    return spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 3.0, 4.0), (4, None, None)],
                                 "location_id long, east_miles double, north_miles double")


def test_history_ends_on_the_day_before(spark, places):
    day = lambda d, **more: trip(pickup=f"2025-03-{d:02d} 12:00:00", pu=1, do=2, distance=10.0, **more)
    rows = [day(1, tip=0.0), day(2), day(2), day(29), day(30), trip(pu=None, do=2), trip(pu=3, do=2, pickup="2025-03-30 00:00:00"),
            day(15, payment=2), day(15, tip=None)]
    got = [(r.pickup_datetime.day, r.pickup_location_id, r.straight_miles, r.detour_ratio, r.prior_trips, r.prior_tip_share)
           for r in trip_model_features(staged(spark, rows), places).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 1, 5.0, 2.0, 0, None), (2, 1, 5.0, 2.0, 1, 0.0), (2, 1, 5.0, 2.0, 1, 0.0), (29, 1, 5.0, 2.0, 3, 2 / 3),
        (30, 1, 5.0, 2.0, 3, 1.0), (2, None, None, None, None, None), (30, 3, 0.0, None, 0, None)], key=str)


def test_zone_features_match_the_double_loop(spark, places):
    rows = [trip(pu=1, do=2)] * 3 + [trip(pu=1, do=4), trip(pu=2, do=3, pickup="2025-03-03 05:00:00", dropoff=None), trip(pu=2, do=1, pickup=None)]
    got = {r.location_id: r for r in zone_model_features(staged(spark, rows), places).collect()}
    pickups = {1: 4, 2: 2, 3: 0}
    at = {1: (0, 0), 2: (3, 4), 3: (3, 4)}
    assert {k: r.pickups for k, r in got.items()} == pickups
    for a in at:
        assert got[a].nearby_demand == pytest.approx(sum(n / (1 + math.dist(at[a], at[b])) for b, n in pickups.items()))
    assert (got[1].mean_reach_miles, got[2].mean_reach_miles, got[3].mean_reach_miles) == (5.0, 2.5, None)
    assert got[3].week_profile is None and got[1].week_profile[8] == 1.0
    assert got[2].week_profile[24 + 5] == 1.0 and len(got[2].week_profile) == 168
