"""Escalation, replay, compaction and hour-range backfill on hand-built tables."""

from __future__ import annotations

from datetime import timedelta

from conftest import utc
from pyspark.sql import functions as F

from telemetra.operators.alerts import compact, escalate, replay
from telemetra.operators.metrics import hourly_from_metrics
from telemetra.plans import hourly as hourly_store
from telemetra.plans.jobs import append_new_alerts, backfill_hourly_table
from telemetra.schemas import ALERT_COLUMNS, ANOMALY_LOG_COLUMNS, GOLD_SCHEMA
from telemetra.session import workspace
from telemetra.sources.tables import Table

W = utc(2026, 3, 1, 2, 0)
NOW = "2026-03-02T00:05:00Z"


def _log(spark, rows):
    """anomaly_log rows from (minute offset, feature, event z, latency z, flag, batch)."""
    data = [
        (f, "NA", W + timedelta(minutes=m), W + timedelta(minutes=m + 1), 10, 100.0, 200, 5.0, 1.0, 150.0, 10.0, ez, lz, flag, b)
        for m, f, ez, lz, flag, b in rows
    ]
    schema = (
        "feature string, region string, window_start timestamp, window_end timestamp, events_count bigint, "
        "avg_latency_ms double, p95_latency_ms int, mean_events double, std_events double, mean_latency double, "
        "std_latency double, event_count_zscore double, latency_zscore double, is_anomaly boolean, batch_id bigint"
    )
    return spark.createDataFrame(data, schema)


def _alerts_table(spark, name):
    return Table(f"{workspace(spark, name)}/alerts")


def test_escalation_thresholds_and_rerun(spark):
    log = _log(
        spark,
        [
            (0, "a", 3.5, 0.0, True, 1),
            (0, "a", 3.5, 0.0, True, 1),  # retried copy
            (1, "a", None, 4.0, True, 1),
            (2, "a", 3.2, None, True, 1),
            (3, "a", 3.0, 3.0, False, 1),
            (4, "a", 9.0, None, None, 1),
        ],
    )
    table = _alerts_table(spark, "escalate-test")
    table.overwrite(escalate(log, None, NOW).limit(0))
    first = append_new_alerts(spark, table, escalate(log, table.read(spark), NOW)).collect()
    assert sorted(r["window_start"] for r in first) == [W, W + timedelta(minutes=1)]
    assert all(r["replayed_at"] is None and r["escalated_at"] is not None for r in first)
    second = append_new_alerts(spark, table, escalate(log, table.read(spark), NOW)).collect()
    assert second == []


def test_replay_is_inclusive_and_ignores_escalations(spark):
    log = _log(spark, [(0, "a", 3.2, None, True, 1), (60, "a", 3.2, None, True, 1), (61, "a", 9.0, None, True, 1), (5, "a", 1.0, 1.0, False, 1)])
    table = _alerts_table(spark, "replay-test")
    table.overwrite(escalate(log, None, NOW))
    start, end = W, W + timedelta(minutes=60)
    first = append_new_alerts(spark, table, replay(log, table.read(spark), start, end, NOW)).collect()
    assert sorted(r["window_start"] for r in first) == [W, W + timedelta(minutes=60)]
    assert append_new_alerts(spark, table, replay(log, table.read(spark), start, end, NOW)).collect() == []


def test_compaction_keeps_earliest_and_is_idempotent(spark):
    log = _log(spark, [(0, "a", 4.0, None, True, 2), (0, "a", 4.0, None, True, 1)])
    early, late = utc(2026, 3, 1, 3), utc(2026, 3, 1, 4)
    alerts = (
        log.withColumn("escalated_at", F.when(F.col("batch_id") == 1, F.lit(late)).otherwise(F.lit(early)))
        .withColumn("replayed_at", F.lit(None).cast("timestamp"))
        .select(*ALERT_COLUMNS)
    )
    replayed = log.withColumn("escalated_at", F.lit(None).cast("timestamp")).withColumn("replayed_at", F.lit(late))
    everything = alerts.unionByName(alerts).unionByName(replayed.select(*ALERT_COLUMNS))
    once = compact(everything)
    rows = {r["kind"]: r for r in once.collect()}
    assert set(rows) == {"escalated", "replayed"}
    assert rows["escalated"]["escalated_at"] == early and rows["escalated"]["batch_id"] == 2
    assert rows["replayed"]["batch_id"] == 1
    twice = compact(once.drop("kind"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_backfill_replaces_only_touched_hours(spark):
    def gold_rows(hour, n, lat):
        s = utc(2026, 3, 1, hour, 10)
        return (s, s + timedelta(minutes=1), "a", "NA", n, lat, int(lat))

    table = hourly_store.hourly_table(f"{workspace(spark, 'backfill-test')}/hourly")
    old_gold = spark.createDataFrame([gold_rows(h, 1, 1.0) for h in (0, 1, 2, 3)], GOLD_SCHEMA)
    hourly_store.overwrite_hourly(table, hourly_from_metrics(old_gold))
    new_gold = spark.createDataFrame([gold_rows(h, 5, 50.0) for h in (0, 1, 3)], GOLD_SCHEMA)
    for _ in range(2):
        backfill_hourly_table(spark, new_gold, table, "2026-03-01T01:15:00Z", "2026-03-01T02:20:00Z")
        got = {r["window_start"].hour: (r["event_count"], r["avg_latency_ms"]) for r in hourly_store.read_hourly(spark, table).collect()}
        # Hour 1 is recomputed, hour 2 had no new gold rows and is emptied, 0 and 3 are untouched.
        assert got == {0: (1, 1.0), 1: (5, 50.0), 3: (1, 1.0)}


def test_stamp_columns_are_complete(spark):
    log = _log(spark, [(0, "a", 4.0, None, True, 1)])
    row = escalate(log, None, NOW).collect()[0]
    assert list(row.asDict()) == ALERT_COLUMNS
    assert row["escalated_at"] == utc(2026, 3, 2, 0, 5)
    assert set(ANOMALY_LOG_COLUMNS) < set(ALERT_COLUMNS)


def test_backfill_empties_a_day_left_without_rows(spark):
    def gold_row(day, hour):
        s = utc(2026, 3, day, hour, 10)
        return (s, s + timedelta(minutes=1), "a", "NA", 1, 1.0, 1)

    table = hourly_store.hourly_table(f"{workspace(spark, 'backfill-day')}/hourly")
    old_gold = spark.createDataFrame([gold_row(1, h) for h in (0, 5, 23)] + [gold_row(2, 0)], GOLD_SCHEMA)
    hourly_store.overwrite_hourly(table, hourly_from_metrics(old_gold))
    nothing = spark.createDataFrame([], GOLD_SCHEMA)
    backfill_hourly_table(spark, nothing, table, "2026-03-01T00:00:00Z", "2026-03-01T23:59:59Z")
    got = [(r["window_start"].day, r["window_start"].hour) for r in hourly_store.read_hourly(spark, table).collect()]
    assert got == [(2, 0)]
