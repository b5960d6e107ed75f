"""Golden rows for staging, enrichment, both marts and the not-null tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.operators.marts import daily_revenue, location_summary
from fareline.operators.quality import not_null_tests
from fareline.operators.staging import enrich_trips, stage_trips, staging_rejects
from fareline.sources.tables import landed_as_fact
from tests.trips import GOLDEN, frame


@pytest.fixture()
def fact(spark):
    return landed_as_fact(frame(spark, GOLDEN))


def test_staging_keeps_positive_fares_and_distances(fact):
    staged = stage_trips(fact)
    assert staged.columns == ["vendor_id", "pickup_datetime", "dropoff_datetime",
                              "passenger_count", "trip_distance", "pickup_location_id",
                              "dropoff_location_id", "payment_type", "fare_amount",
                              "tip_amount", "total_amount", "congestion_surcharge"]
    assert staged.count() == 5


def test_enrichment_values(fact):
    rows = enrich_trips(stage_trips(fact)).orderBy("fare_amount").collect()
    got = [(r.trip_duration_minutes, r.revenue_per_mile, r.tipped_amount, r.pickup_hour,
            r.pickup_day_of_week) for r in rows]
    assert got == [
        (-5.0, 8.0, True, 12, 5),
        (None, 5.0, True, None, None),
        (10.5, 7.0, True, 8, 0),
        (120.0, 4.5, None, 1, 0),
        (30.0, 5.0, False, 23, 0),
    ]


def test_daily_mart(fact):
    rows = [tuple(r) for r in daily_revenue(enrich_trips(stage_trips(fact))).collect()]
    assert rows == [
        (dt.date(2025, 2, 28), 1, 8.0, 6.0, 1.0, -5.0, 1.0),
        (dt.date(2025, 3, 2), 2, 39.0, 15.0, 3.5, 20.25, 2.0),
        (dt.date(2025, 3, 9), 1, 18.0, 16.0, 4.0, 120.0, None),
        (None, 1, 10.0, 8.0, 2.0, None, 1.0),
    ]


def test_location_mart(fact):
    rows = {r.pickup_location_id: r for r in
            location_summary(enrich_trips(stage_trips(fact))).collect()}
    assert (rows[10].total_trips, rows[10].total_revenue, rows[10].avg_fare) == (3, 47.0, 12.0)
    assert rows[10].avg_trip_distance == pytest.approx(8 / 3)
    assert rows[10].avg_trip_duration_minutes == pytest.approx(35.5 / 3)
    assert (rows[20].total_trips, rows[20].avg_trip_duration_minutes) == (1, 120.0)
    assert rows[30].avg_trip_duration_minutes is None
    order = [r.total_trips for r in location_summary(enrich_trips(stage_trips(fact))).collect()]
    assert order == sorted(order, reverse=True)


def test_not_null_tests(fact):
    got = {r.column_name: (r.failures, r.status) for r in not_null_tests(stage_trips(fact)).collect()}
    assert got == {"vendor_id": (1, "fail"), "pickup_datetime": (1, "fail"),
                   "fare_amount": (0, "pass"), "trip_distance": (0, "pass"),
                   "pickup_location_id": (0, "pass"), "dropoff_location_id": (0, "pass")}


def test_quarantine_and_staging_partition_the_rows(fact):
    rejects = staging_rejects(fact)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["distance_not_positive", "fare_missing", "fare_not_positive"]
    assert rejects.count() + stage_trips(fact).count() == fact.count()
    nan_row = rejects.where("reason = 'fare_missing'").first()
    assert nan_row.fare_amount is None


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from fareline.functions import duration_micros, ntz_literal
    from fareline.streaming.hourly import event_time
    from tests.trips import trip

    # Made-up trips across the 2025 spring-forward night, one starting inside the gap.
    rows = GOLDEN + [trip(1, "2025-03-09 02:30:00", "2025-03-10 02:30:00", 3, 10,
                          fare=30, tip=3, total=35)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        enriched = enrich_trips(stage_trips(landed_as_fact(frame(spark, rows))))
        got = sorted((r.fare_amount, r.trip_duration_minutes) for r in enriched.collect())
        assert (16.0, 120.0) in got and (30.0, 1440.0) in got
        epoch = ntz_literal(dt.datetime(1970, 1, 1))
        day = spark.range(1).select(
            duration_micros(epoch, ntz_literal(dt.datetime(1970, 1, 2))).alias("us"))
        assert day.first().us == 86_400_000_000
        ev = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "t timestamp_ntz") \
            .select(F.unix_micros(event_time("t")).alias("us")).first().us
        assert ev == int(dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
