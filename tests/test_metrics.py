"""Minute and hourly metrics against brute-force computations."""

from __future__ import annotations

import math
import random

from conftest import utc
from pyspark.sql import types as T

from telemetra.operators.metrics import (
    closed_gold,
    closed_windows,
    hourly_from_events,
    hourly_from_metrics,
    minute_metrics,
    touched_hours,
)

SILVER = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("feature", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


def _silver(spark, rows):
    return spark.createDataFrame([(t, f, r, lat, "web", "US") for t, f, r, lat in rows], SILVER)


def test_boundary_event_belongs_to_later_window(spark):
    df = _silver(spark, [(utc(2026, 3, 2, 10, 1, 0), "search", "NA", 5), (utc(2026, 3, 2, 10, 0, 59, 999999), "search", "NA", 7)])
    got = sorted((r["window_start"], r["events_count"]) for r in minute_metrics(df).collect())
    assert got == [(utc(2026, 3, 2, 10, 0), 1), (utc(2026, 3, 2, 10, 1), 1)]


def test_null_and_exact_text_groups(spark):
    t = utc(2026, 3, 2, 10, 0, 30)
    df = _silver(spark, [(t, "search", "NA", 1), (t, "Search", "NA", 1), (t, "cart ", "NA", 1), (t, None, "NA", 1), (t, None, None, 1)])
    groups = {(r["feature"], r["region"]) for r in minute_metrics(df).collect()}
    assert groups == {("search", "NA"), ("Search", "NA"), ("cart ", "NA"), (None, "NA"), (None, None)}


def test_p95_is_the_value_at_rank_ceil_095n(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g, n in enumerate([1, 2, 5, 19, 20, 21, 40, 137, 600]):
        values = [rng.randint(0, 5000) for _ in range(n)]
        feature = f"f{g}"
        for v in values:
            rows.append((utc(2026, 3, 2, 10, 0, rng.randint(0, 59)), feature, "NA", v))
        expected[feature] = (sorted(values)[math.ceil(0.95 * n) - 1], sum(values) / n, n)
    got = {r["feature"]: (r["p95_latency_ms"], r["avg_latency_ms"], r["events_count"]) for r in minute_metrics(_silver(spark, rows).repartition(4)).collect()}
    for feature, (p95, mean, n) in expected.items():
        assert got[feature][0] == p95
        assert math.isclose(got[feature][1], mean)
        assert got[feature][2] == n


def test_weighted_and_unweighted_hourly(spark):
    rows = [(utc(2026, 3, 2, 10, 5, 0), "cart", "EU", 100)] + [(utc(2026, 3, 2, 10, 6, s), "cart", "EU", v) for s, v in [(0, 150), (1, 200), (2, 250)]]
    gold = minute_metrics(_silver(spark, rows))
    weighted = hourly_from_metrics(gold).collect()[0]
    unweighted = hourly_from_metrics(gold, weighted=False).collect()[0]
    assert (weighted["event_count"], weighted["avg_latency_ms"]) == (4, 175.0)
    assert (unweighted["event_count"], unweighted["avg_latency_ms"]) == (2, 150.0)
    assert weighted["window_start"] == utc(2026, 3, 2, 10) and weighted["window_end"] == utc(2026, 3, 2, 11)


def test_hourly_from_gold_equals_hourly_from_events(spark):
    rng = random.Random(3)
    rows = [
        (utc(2026, 3, 2, rng.randint(0, 5), rng.randint(0, 59), rng.randint(0, 59)), rng.choice(["a", "b", None]), rng.choice(["x", "y"]), rng.randint(0, 900))
        for _ in range(2000)
    ]
    silver = _silver(spark, rows)
    a = {(r[0], r[2], r[3]): (r[4], round(r[5], 9)) for r in hourly_from_metrics(minute_metrics(silver)).collect()}
    b = {(r[0], r[2], r[3]): (r[4], round(r[5], 9)) for r in hourly_from_events(silver).collect()}
    assert a == b


def test_closed_windows_from_gold_equal_from_silver(spark):
    rows = [(utc(2026, 3, 2, 10, m, s), "a", "x", 1) for m in range(0, 30, 3) for s in (0, 30)]
    rows.append((utc(2026, 3, 2, 10, 31, 0), "b", "x", 1))
    silver = _silver(spark, rows)
    gold = minute_metrics(silver)
    a = sorted(r["window_start"] for r in closed_windows(gold, silver).collect())
    b = sorted(r["window_start"] for r in closed_gold(gold).collect())
    assert a == b
    assert max(a) == utc(2026, 3, 2, 10, 18)


def test_touched_hours():
    def hours(start, end):
        return [h.replace(tzinfo=None) for h in touched_hours(start, end)]

    assert hours("2026-03-02T09:15:00Z", "2026-03-02T11:20:00Z") == [utc(2026, 3, 2, h) for h in (9, 10, 11)]
    assert hours("2026-03-02T09:00:00Z", "2026-03-02T09:00:00Z") == [utc(2026, 3, 2, 9)]
    assert hours("2026-03-02T10:30:00+02:00", "2026-03-02T08:30:00Z") == [utc(2026, 3, 2, 8)]
    assert touched_hours("2026-03-02T10:00:00Z", "2026-03-02T09:00:00Z") == []
