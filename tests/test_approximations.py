"""Approximate reports checked against exact answers computed from the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablepipes.plans import clickstream, trips


def test_daily_distinct_users_within_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    approx = {r[0]: r[1] for r in clickstream.approx_daily_distinct_users(spark, folder).collect()}
    timeline = clickstream.event_timeline(spark, folder)
    exact = {r[0]: r[1] for r in timeline.groupBy(F.to_date("timestamp")).agg(F.count_distinct("user_id")).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(1, 0.05 * n)


def _rank_ok(values, q, value, accuracy=1000):
    n = len(values)
    below = sum(v < value for v in values)
    at_most = sum(v <= value for v in values)
    slack = n / accuracy + 1
    return below - slack <= q * n <= at_most + slack


def test_trip_minute_quantiles_have_bounded_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = trips.approx_trip_time_quantiles(spark, folder).collect()
    table = spark.read.parquet(f"{folder}/trips.parquet").select(
        F.to_date("tpep_pickup_datetime").alias("day"),
        F.timestamp_diff("MINUTE", "tpep_pickup_datetime", "tpep_dropoff_datetime").alias("m"))
    by_day = {}
    for r in table.collect():
        by_day.setdefault(r.day, []).append(r.m)
    assert {r[0] for r in result} == set(by_day)
    for r in result:
        values = by_day[r.pickup_day]
        assert r.total_trips == len(values)
        for q, v in [(0.5, r.p50_minutes), (0.9, r.p90_minutes)]:
            assert _rank_ok(values, q, v), (r, q)


def test_session_length_quantiles_are_real_lengths_near_their_rank(spark, data_root):
    import math
    folder = os.path.join(data_root, "sf0.001")
    result = clickstream.approx_session_time_quantiles(spark, folder).collect()
    sessions = clickstream.sessionized_events(spark, folder).groupBy("session").agg(
        F.min("timestamp").alias("s"), F.max("timestamp").alias("e")).collect()
    by_day = {}
    for r in sessions:
        by_day.setdefault(r.s.date(), []).append((r.e - r.s).total_seconds())
    assert {r.day for r in result} == set(by_day)
    for r in result:
        lengths = sorted(by_day[r.day])
        n = len(lengths)
        assert r.sessions == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in [(0.5, r.p50_seconds), (0.95, r.p95_seconds)]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (r, q)
