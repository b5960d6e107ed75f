"""The feed of single trips: current trips from a stream, and trips whose total changed."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fareline.operators.feed import changed_totals
from fareline.schemas import FEED_SCHEMA
from fareline.sources import parts
from fareline.streaming.corrections import (
    corrections_stream,
    current_trips,
    merge_deliveries,
    quarantined_deliveries,
)

START = dt.datetime(2025, 1, 1)


def delivery(n, trip_id, day, total, voided=None):
    """One made-up delivery, sent on a day (or at an unknown time)."""
    sent = None if day is None else START + dt.timedelta(days=day)
    return (n, trip_id, sent, voided, 1, START, START, 10, 20, 1, 1.0, total, None, total)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def deliveries():
    """Made-up deliveries of 40 trips, in no order of sending, some voided, some without a trip."""
    draw = random.Random(4)
    return [delivery(n, draw.choice([None, *range(40)]), draw.choice([None, 1, 2, 3, 90]), float(draw.randint(1, 4)),
                     draw.choice([None, False, False, True])) for n in range(300)]


def newest(rows):
    best = {}
    for r in rows:
        order = (r[2] is not None, r[2] or START, r[0])
        if r[1] is not None and order >= best.get(r[1], (order,))[0]:
            best[r[1]] = (order, r)
    return {trip: (r[0], r[13]) for trip, (_, r) in best.items() if not r[3]}


def found(spark, root):
    return {r.trip_id: (r.delivery_id, r.total_amount) for r in current_trips(spark, root).collect()}


@pytest.mark.parametrize("sizes", [[300], [1, 2, 3, 94, 200], [100, 100, 100]])
def test_current_trips_do_not_depend_on_the_batches(spark, scratch, deliveries, sizes):
    at = 0
    for size in sizes:
        # Each batch brings some of the deliveries before it once more.
        merge_deliveries(feed(spark, deliveries[max(0, at - 20):at + size]), scratch)
        at += size
        assert found(spark, scratch) == newest(deliveries[:at])
    lost = quarantined_deliveries(spark, scratch).collect()
    assert sorted(r.delivery_id for r in lost) == [r[0] for r in deliveries if r[1] is None]


def test_a_stopped_merge_is_taken_up_again(spark, scratch, deliveries, monkeypatch):
    source = f"{scratch}/landing"
    feed(spark, deliveries[:200]).coalesce(1).write.parquet(source)
    corrections_stream(spark, source, f"{scratch}/tables", f"{scratch}/checkpoint")
    feed(spark, deliveries[200:]).coalesce(1).write.mode("append").parquet(source)

    def stop(*_):
        raise RuntimeError("stopped between writing rows and listing them")

    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped between"):
        m.setattr(parts, "list_parts", stop)
        corrections_stream(spark, source, f"{scratch}/tables", f"{scratch}/checkpoint")
    assert found(spark, f"{scratch}/tables") == newest(deliveries[:200])
    corrections_stream(spark, source, f"{scratch}/tables", f"{scratch}/checkpoint")
    assert found(spark, f"{scratch}/tables") == newest(deliveries)
    assert quarantined_deliveries(spark, f"{scratch}/tables").count() == sum(r[1] is None for r in deliveries)


def test_parts_stay_few(spark, scratch):
    for n in range(12):
        merge_deliveries(feed(spark, [delivery(n, n, 1, 1.0)]), scratch)
    assert len(parts.part_paths(spark, f"{scratch}/trips")) <= 3
    assert current_trips(spark, scratch).count() == 12


def test_replaced_rows_may_come_from_the_table_itself(spark, scratch, monkeypatch):
    parts.replace_rows(spark.range(5), scratch)
    parts.replace_rows(parts.read_rows(spark, scratch).where("id > 1"), scratch)
    assert sorted(r.id for r in parts.read_rows(spark, scratch).collect()) == [2, 3, 4]

    def stop(*_):
        raise RuntimeError

    monkeypatch.setattr(parts, "list_parts", stop)
    with pytest.raises(RuntimeError):
        parts.replace_rows(spark.range(9), scratch)
    assert parts.read_rows(spark, scratch).count() == 3


def test_changed_totals_follow_the_order_of_sending(spark):
    nan = float("nan")
    rows = [delivery(5, 1, 3, 12.0), delivery(1, 1, 1, 10.0), delivery(9, 1, 5, None),  # changed
            delivery(2, 2, 1, 10.0), delivery(3, 2, 2, 11.0), delivery(4, 2, 3, 10.0),  # taken back
            delivery(6, 3, 1, 10.0), delivery(7, 3, 2, 10.0), delivery(8, 3, 2, nan),  # sent again unchanged
            delivery(10, 4, None, 7.0), delivery(11, 4, 1, 8.0, True), delivery(12, None, 1, 1.0), delivery(13, None, 1, 2.0)]
    got = {tuple(r) for r in changed_totals(feed(spark, rows)).collect()}
    assert got == {(1, 3, 2, 10.0, 12.0, 2.0), (2, 3, 2, 10.0, 10.0, 0.0), (4, 2, 2, 7.0, 8.0, 1.0)}
    assert {tuple(r) for r in changed_totals(feed(spark, rows[::-1]).repartition(5)).collect()} == got
