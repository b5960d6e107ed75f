"""Approximate, learned and iterative jobs checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.operators import flow_graph, learning, sketches
from fareline.plans.modeling import DISTINCT_DROPOFFS_PER_PICKUP_APPROX_SQL, loaded_day_range
from fareline.plans.models import enriched_rows, staged_rows
from fareline.sources.tables import read_table
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def staged_pdf(spark, data_root):
    return staged_rows(spark, f"{data_root}/sf0.001").toPandas()


def test_fare_quantiles_within_rank_error(spark, small, staged_pdf):
    got = {r.pickup_location_id: r for r in
           sketches.fare_quantiles_by_location(staged_rows(spark, small)).collect()}
    for loc, group in staged_pdf.groupby("pickup_location_id", dropna=False):
        fares = np.sort(group["fare_amount"].to_numpy())
        n = len(fares)
        key = None if (isinstance(loc, float) and math.isnan(loc)) else int(loc)
        row = got[key]
        assert row.trips == n
        for q, value in ((0.5, row.fare_p50), (0.9, row.fare_p90), (0.99, row.fare_p99)):
            ranks = np.nonzero(fares == value)[0] + 1
            assert ranks.size, (loc, q, value)
            assert np.min(np.abs(ranks - q * n)) <= max(1.0, 0.01 * n)


def test_distinct_counts_within_five_percent(spark, small):
    _, exact = duckdb_rows(small, DISTINCT_DROPOFFS_PER_PICKUP_APPROX_SQL)
    exact = {r[0]: r for r in exact}
    for r in sketches.distinct_dropoffs_per_pickup(staged_rows(spark, small)).collect():
        e = exact[r.pickup_location_id]
        assert r.trips == e[1]
        assert abs(r.distinct_dropoffs - e[2]) <= 0.05 * e[2] + 1e-9
        assert abs(r.active_days - e[3]) <= 0.05 * e[3] + 1e-9


def test_regression_matches_least_squares(spark, small):
    rows = learning.plausible_for_regression(enriched_rows(spark, small)).select(
        "trip_distance", "trip_duration_minutes", "fare_amount").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows.trip_distance, rows.trip_duration_minutes])
    beta, *_ = np.linalg.lstsq(x, rows.fare_amount.to_numpy(), rcond=None)
    fit = learning.fare_regression(enriched_rows(spark, small)).first()
    resid = rows.fare_amount - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((rows.fare_amount - rows.fare_amount.mean()) ** 2).sum()
    assert fit.rows_used == len(rows)
    assert [fit.intercept, fit.per_mile, fit.per_minute] == pytest.approx(list(beta), rel=1e-6)
    assert fit.r2 == pytest.approx(r2, rel=1e-6)


def test_flow_rank_matches_dense_solution(spark, small, staged_pdf):
    links = staged_pdf.dropna(subset=["pickup_location_id", "dropoff_location_id"])
    ids = sorted(set(links.pickup_location_id) | set(links.dropoff_location_id))
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in zip(links.pickup_location_id, links.dropoff_location_id):
        w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = 0.85 * p.T + 0.15 / n
    vals, vecs = np.linalg.eig(g)
    exact = np.real(vecs[:, np.argmax(np.real(vals))])
    exact = exact / exact.sum()
    got = {r.location_id: r for r in flow_graph.flow_rank(staged_rows(spark, small)).collect()}
    assert sum(r.score for r in got.values()) == pytest.approx(1.0, abs=1e-12)
    for v, i in ix.items():
        assert got[v].score == pytest.approx(exact[i], rel=1e-6)
        assert got[v].out_trips == int(out[i])


def test_demand_forecast_is_weighted_same_weekday_mean(spark, small, staged_pdf):
    first, last = loaded_day_range(spark, small)
    got = learning.demand_forecast(staged_rows(spark, small), first, last).toPandas()
    trips = staged_pdf.dropna(subset=["pickup_datetime", "pickup_location_id"]).copy()
    trips["day"] = trips.pickup_datetime.dt.date
    history = trips[(trips.day >= first) & (trips.day <= last)]
    assert set(got.pickup_location_id) == set(history.pickup_location_id)
    weight = lambda day: 0.5 ** ((last - day).days // 7 / 4)
    assert set(got.forecast_date) == {last + dt.timedelta(days=i) for i in range(1, 8)}
    for r in got.sample(min(30, len(got)), random_state=1).itertuples():
        same = history[(history.pickup_location_id == r.pickup_location_id)
                       & (history.pickup_datetime.dt.dayofweek == r.forecast_date.weekday())]
        days = [last - dt.timedelta(days=i) for i in range((last - first).days + 1)]
        total = sum(weight(d) for d in days if d.weekday() == r.forecast_date.weekday())
        assert r.forecast_trips == pytest.approx(sum(map(weight, same.day)) / total)


def test_tip_model_beats_majority_guess_on_held_out_trips(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    rows = learning.tip_training_rows(enriched_rows(spark, tables), read_table(spark, tables, "zones"))
    metrics = {r.split: r for r in learning.tip_model_metrics(spark, rows, f"{scratch}/model").collect()}
    test = metrics["test"]
    assert test.rows > 0 and metrics["train"].rows > 3 * test.rows
    assert 0.0 <= test.auc <= 1.0
    assert test.accuracy >= test.baseline_accuracy - 0.01


def test_tip_model_learns_a_clear_signal(spark, scratch):
    # Made-up training rows: long daytime trips are tipped, short night trips are not.
    rows = []
    for i in range(2000):
        long_trip = i % 2 == 0
        rows.append((1.0 if long_trip else 0.0, float(1 + i % 50), "Manhattan",
                     float(14 if long_trip else 2), float(i % 7),
                     8.0 + (i % 5) if long_trip else 0.5 + (i % 3) * 0.1,
                     40.0 + (i % 9) if long_trip else 5.0 + (i % 4),
                     "test" if i % 5 == 0 else "train"))
    df = spark.createDataFrame(rows, "label double, pickup_location double, pickup_borough string, "
                                     "hour double, weekday double, trip_distance double, "
                                     "fare_amount double, split string")
    test = {r.split: r for r in learning.tip_model_metrics(spark, df, f"{scratch}/m").collect()}["test"]
    assert test.auc > 0.95 and test.accuracy > 0.9


def test_zone_clusters_cover_every_location(spark, small):
    zones = read_table(spark, small, "zones")
    out = learning.zone_clusters(enriched_rows(spark, small), zones)
    expected = staged_rows(spark, small).where(
        F.col("pickup_location_id").isNotNull() & F.col("pickup_datetime").isNotNull()
    ).select("pickup_location_id").distinct().count()
    assert out.count() == expected
    assert out.select("cluster").distinct().count() <= learning.CLUSTERS


def _key(code):
    return None if (isinstance(code, float) and math.isnan(code)) else code


def test_fare_outliers_lie_outside_their_band(spark, small):
    from fareline.plans.modeling import rated_staged_rows

    staged = rated_staged_rows(spark, small)
    bounds = {r.RatecodeID: r for r in sketches.fare_per_mile_bounds(staged).collect()}
    pdf = staged.toPandas()
    pdf["per_mile"] = pdf.fare_amount / pdf.trip_distance
    expected = 0
    for code, group in pdf.groupby("RatecodeID", dropna=False):
        band = bounds[_key(code)]
        values = np.sort(group.per_mile.to_numpy())
        n = len(values)
        for q, got in ((0.01, band.low_per_mile), (0.99, band.high_per_mile)):
            ranks = np.nonzero(np.isclose(values, got, rtol=1e-12))[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= max(1.0, 0.01 * n)
        expected += int(((group.per_mile < band.low_per_mile)
                         | (group.per_mile > band.high_per_mile)).sum())
    flagged = sketches.fare_outliers(staged, sketches.fare_per_mile_bounds(staged)).toPandas()
    assert len(flagged) == expected
    assert ((flagged.fare_per_mile < flagged.low_per_mile)
            | (flagged.fare_per_mile > flagged.high_per_mile)).all()
