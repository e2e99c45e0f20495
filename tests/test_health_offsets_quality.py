"""Freshness, consumer offsets, arrival lateness and message outcomes."""

from __future__ import annotations

from datetime import timedelta

import pytest
from conftest import TOPIC, event_json, messages, utc
from pyspark.sql import types as T

from telemetra.operators.events import ingest_bronze, refine_silver
from telemetra.operators.health import StaleDataError, assert_healthy, freshness, layer_health
from telemetra.operators.offsets import advance_offsets, partition_lag, pending_messages
from telemetra.operators.quality import late_arrival_profile, late_beyond_watermark, outcome_counts, quarantine

NOW = utc(2026, 3, 3, 0, 30)
TIMES = T.StructType([T.StructField("event_time", T.TimestampType())])


@pytest.mark.parametrize(
    "latest, status",
    [
        (NOW - timedelta(minutes=15), "healthy"),
        (NOW - timedelta(minutes=15, seconds=1), "stale"),
        (NOW + timedelta(minutes=3), "healthy"),
        (None, "empty"),
    ],
)
def test_freshness_status(spark, latest, status):
    table = spark.createDataFrame([(latest,)] if latest else [], TIMES)
    row = freshness(table, "gold", "event_time", 15, NOW).collect()[0]
    assert row["status"] == status and row["layer"] == "gold"
    if latest:
        assert row["age_minutes"] == pytest.approx((NOW - latest).total_seconds() / 60)


def test_layer_health_reports_every_layer_and_raises(spark):
    fresh = spark.createDataFrame([(NOW,)], TIMES)
    empty = spark.createDataFrame([], TIMES)
    report = layer_health([("bronze", fresh, "event_time"), ("silver", empty, "event_time")], 15, NOW)
    assert [r["status"] for r in report.collect()] == ["healthy", "empty"]
    with pytest.raises(StaleDataError):
        assert_healthy(report)


def _offsets(spark, rows):
    schema = "partition bigint, topic string, next_offset bigint, committed_at timestamp"
    return spark.createDataFrame([(p, TOPIC, n, NOW) for p, n in rows], schema)


def test_lag_and_pending_messages(spark):
    msgs = messages(spark, [(p, o, NOW, event_json(event_id=f"{p}-{o}")) for p in (0, 1, 2) for o in range(10)])
    offsets = _offsets(spark, [(0, 4), (1, 25), (9, 3)])
    lag = {r["partition"]: (r["end_offset"], r["committed_offset"], r["lag"]) for r in partition_lag(msgs, offsets, TOPIC).collect()}
    assert lag == {0: (10, 4, 6), 1: (10, 25, 0), 2: (10, 0, 10)}
    pending = pending_messages(msgs, offsets)
    got = sorted((r["partition"], r["offset"]) for r in pending.collect())
    assert got == [(0, o) for o in range(4, 10)] + [(2, o) for o in range(10)]
    advanced = {r["partition"]: r["next_offset"] for r in advance_offsets(offsets, pending).collect()}
    assert advanced == {0: 10, 1: 25, 2: 10, 9: 3}


def _brute_late(rows):
    """rows: (partition, offset, arrival, event_time or None when invalid)."""
    out, seen = [], None
    for p, o, arrival, t in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if t is None:
            continue
        if seen is not None and t <= seen - timedelta(minutes=10):
            out.append((p, o, (seen - t).total_seconds()))
        seen = t if seen is None else max(seen, t)
    return sorted(out)


def test_late_beyond_watermark_matches_brute_force(spark):
    base = utc(2026, 3, 2, 10, 0)
    plan = [(0, 0, 0, 0), (1, 0, 0, 30), (0, 1, 1, 2), (1, 1, 2, -15), (0, 2, 2, -9), (2, 0, 130, 200), (2, 1, 131, 189),
            (2, 2, 131, 190), (0, 3, 190, None), (1, 2, 191, 100), (1, 3, 250, 205)]
    rows, expected_rows = [], []
    for p, o, arrive_min, event_min in plan:
        arrival = base + timedelta(minutes=arrive_min)
        if event_min is None:
            payload = event_json(event_id=f"{p}-{o}", latency=-1)
            t = None
        else:
            t = base + timedelta(minutes=event_min)
            payload = event_json(event_id=f"{p}-{o}", ts=t.isoformat())
        rows.append((p, o, arrival, payload))
        expected_rows.append((p, o, arrival, t))
    got = sorted((r["partition"], r["offset"], r["behind_seconds"]) for r in late_beyond_watermark(ingest_bronze(messages(spark, rows))).collect())
    assert got == _brute_late(expected_rows)
    assert got


def test_outcome_counts_add_up(spark):
    t = utc(2026, 3, 2, 10, 0)
    rows = [
        (0, 0, t, event_json(event_id="a")),
        (0, 1, t + timedelta(hours=1), event_json(event_id="a")),
        (0, 2, t, "{bad"),
        (1, 0, t, event_json(event_id="b", latency=-1)),
        (1, 1, t, event_json(event_id="b")),
    ]
    msgs = messages(spark, rows)
    counts = {(r["hour"].hour, r["outcome"]): r["messages"] for r in outcome_counts(ingest_bronze(msgs)).collect()}
    assert counts == {(10, "accepted"): 2, (11, "duplicate"): 1, (10, "unparseable"): 1, (10, "bad_latency"): 1}
    assert sum(counts.values()) == msgs.count()
    assert refine_silver(ingest_bronze(msgs)).count() == counts[(10, "accepted")]


def test_late_arrival_profile(spark):
    t = utc(2026, 3, 2, 10, 0)
    rows = [
        (0, 0, t + timedelta(minutes=11), event_json(event_id="a", ts=t.isoformat())),
        (0, 1, t + timedelta(minutes=5), event_json(event_id="b", ts=t.isoformat())),
        (0, 2, t - timedelta(minutes=4), event_json(event_id="c", ts=t.isoformat())),
    ]
    silver = refine_silver(ingest_bronze(messages(spark, rows)))
    row = late_arrival_profile(silver).collect()[0]
    assert (row["hour"], row["events"], row["late_events"], row["max_lateness_s"]) == (t, 3, 1, 660.0)


def test_late_rows_are_found_across_ranges_and_bursts(spark):
    base = utc(2026, 3, 2, 10, 0)
    rows, plan = [], []
    # Made-up arrivals: a burst of 300 messages in one second, then stragglers.
    for i in range(300):
        arrival = base + timedelta(microseconds=i)
        plan.append((0, i, arrival, base + timedelta(minutes=i % 40)))
    for j in range(20):
        arrival = base + timedelta(minutes=2, seconds=j)
        plan.append((1, j, arrival, base + timedelta(minutes=j)))
    for p, o, arrival, t in plan:
        rows.append((p, o, arrival, event_json(event_id=f"{p}-{o}", ts=t.isoformat())))
    bronze = ingest_bronze(messages(spark, rows))
    for ranges in (1, 3, 16):
        got = sorted((r["partition"], r["offset"], r["behind_seconds"]) for r in late_beyond_watermark(bronze, ranges=ranges).collect())
        assert got == _brute_late(plan), ranges


def test_per_message_outcomes_agree_with_counts(spark):
    from conftest import DATA_DIR
    from pyspark.sql import functions as F

    from telemetra.functions.timeutil import epoch_bucket
    from telemetra.operators.quality import message_outcomes
    from telemetra.plans import layers

    bronze = layers.bronze(spark, str(DATA_DIR / "sf0.001"))
    labelled = message_outcomes(bronze).groupBy(epoch_bucket(F.col("msg_timestamp"), 3600).alias("hour"), "outcome").count()
    a = sorted(tuple(r) for r in labelled.collect())
    b = sorted(tuple(r) for r in outcome_counts(bronze).collect())
    assert a == b


def test_quarantine_parses_each_payload_once(spark, capsys):
    quarantine(messages(spark, [(0, 0, utc(2026, 3, 2), event_json())])).explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_json") == 1
