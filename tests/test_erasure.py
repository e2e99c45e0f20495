"""Erasing users from stored layers, on small made-up events."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import TOPIC, event_json, utc

from telemetra.operators.metrics import hourly_from_metrics, minute_metrics
from telemetra.operators.events import refine_silver
from telemetra.plans import erasure, jobs
from telemetra.plans.hourly import read_hourly
from telemetra.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, MESSAGE_SCHEMA
from telemetra.sources.tables import read_events


def _layers(spark, folder: Path) -> erasure.StoredLayers:
    def event(event_id, user, day=2, **fields):
        return event_json(event_id, f"2026-03-{day:02}T10:00:00Z", user_id=user, **fields)

    payloads = [
        ("x", event("a", "gone", latency=900)),
        ("x", event("a", "stays", latency=100, feature="cart")),  # hidden by the first
        ("x", event("b", "stays", latency=50)),
        ("x", event("c", "gone", day=3)),  # alone on its day
        ("x", event("d", "gone", event_ts="never")),  # without a day
        ("gone", '{"event_id": "cut'),
        ("x", '{"event_id": "cut'),
        ("x", event("e", None, day=4)),
        ("x", event("f", "gone ", day=4)),
    ]
    rows = [(k.encode(), v.encode(), TOPIC, 0, i, utc(2026, 3, 5, 0, 0, i), 0) for i, (k, v) in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/event_messages.parquet")
    return jobs.stored_layers(spark, str(folder))


def _state(spark, layers):
    bronze = read_events(spark, layers.bronze, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())
    silver = read_events(spark, layers.silver, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())
    gold = layers.gold.read(spark, GOLD_SCHEMA).select(*GOLD_COLUMNS)
    tables = [bronze, silver, gold, read_hourly(spark, layers.hourly), layers.quarantine.read(spark)]
    return [sorted(map(repr, t.collect())) for t in tables]


def test_erased_users_leave_every_layer(spark, tmp_path):
    layers = _layers(spark, tmp_path)
    before = _state(spark, layers)
    erasure.erase_users(spark, layers, ["nobody"])
    assert _state(spark, layers) == before

    erasure.erase_users(spark, layers, ["gone"])
    after = _state(spark, layers)
    bronze = read_events(spark, layers.bronze, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())
    silver = refine_silver(bronze)
    gold = minute_metrics(silver).select(*GOLD_COLUMNS)
    rebuilt = [bronze, silver, gold, hourly_from_metrics(gold)]
    assert after[:4] == [sorted(map(repr, t.collect())) for t in rebuilt]
    assert [len(t) for t in after] == [6, 4, 3, 3, 1]

    for table in (layers.bronze, layers.silver, layers.quarantine):
        for file in Path(table.path.removeprefix("file:")).rglob("*.parquet"):
            cells = {v for column in pq.ParquetFile(file).read().to_pydict().values() for v in column}
            assert not cells & {"gone", b"gone"}
    erasure.erase_users(spark, layers, ["gone"])
    assert _state(spark, layers) == after


def test_tables_that_a_stream_writes_are_refused(spark, tmp_path):
    layers = _layers(spark, tmp_path)
    (Path(layers.gold.path.removeprefix("file:")) / "_spark_metadata").mkdir()
    before = _state(spark, layers)[:2]
    with pytest.raises(ValueError, match="a stream writes"):
        erasure.erase_users(spark, layers, ["gone"])
    assert [sorted(map(repr, read_events(spark, t, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames()).collect())) for t in (layers.bronze, layers.silver)] == before


def test_events_that_stay_are_not_stored_a_second_time(spark, tmp_path, monkeypatch):
    layers = _layers(spark, tmp_path)
    frame, stored = type(layers.bronze.read(spark)), []
    checkpoint = frame.checkpoint

    def counted(df, *args, **kwargs):
        kept = checkpoint(df, *args, **kwargs)
        if "event_id" in kept.columns:
            stored.extend(r["event_id"] for r in kept.collect())
        return kept

    monkeypatch.setattr(frame, "checkpoint", counted)
    erasure.erase_users(spark, layers, ["gone"])
    # Only the event that an erased one had hidden.
    assert stored == ["a"]


@pytest.mark.parametrize("few, joins", [(500_000, "BroadcastHashJoin"), (0, "SortMergeJoin")])
def test_few_erased_events_do_not_shuffle_bronze(spark, tmp_path, monkeypatch, few, joins):
    layers, plans = _layers(spark, tmp_path), []
    materialize = erasure.materialize

    def explained(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(erasure, "materialize", explained)
    monkeypatch.setattr(erasure, "FEW_EVENTS", few)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erasure.erase_users(spark, layers, ["gone"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert joins in plans[0]
    assert [len(t) for t in _state(spark, layers)] == [6, 4, 3, 3, 1]
