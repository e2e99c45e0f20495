"""Republishing round trip and controlled latency spikes."""

from __future__ import annotations

from conftest import DATA_DIR, event_json, messages, utc
from pyspark.sql import functions as F

from telemetra.operators.encode import encode_messages
from telemetra.operators.events import ingest_bronze
from telemetra.operators.spikes import inject_latency_spikes, spike_recall
from telemetra.plans import layers
from telemetra.schemas import EVENT_COLUMNS


def test_encoded_messages_parse_back_to_silver(spark):
    silver = layers.silver(spark, str(DATA_DIR / "sf0.001")).select(*EVENT_COLUMNS)
    encoded = encode_messages(silver)
    assert encoded.where(F.col("value").isNull()).count() == 0
    back = ingest_bronze(encoded.withColumn("timestamp", F.current_timestamp()).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint")), provenance=False)
    assert back.exceptAll(silver).count() == 0
    assert silver.exceptAll(back).count() == 0
    keys = encoded.select(F.col("key").cast("string").alias("k")).where(F.col("k").isNotNull()).limit(1).collect()
    assert keys and keys[0]["k"].startswith("user")


def test_round_trip_keeps_text_and_nulls(spark):
    # Made-up event with odd text for the round trip.
    rows = [(0, 0, utc(2026, 3, 2), event_json(event_id="Ünï ✓ ", feature="cart ", region=None, latency=0, user_id=None))]
    bronze = ingest_bronze(messages(spark, rows), provenance=False)
    back = ingest_bronze(
        encode_messages(bronze).withColumn("timestamp", F.current_timestamp()).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint")),
        provenance=False,
    )
    assert back.collect() == bronze.collect()
    assert encode_messages(bronze).collect()[0]["key"] is None


def test_spikes_follow_offsets_and_need_metrics(spark):
    t = utc(2026, 3, 2, 10)
    rows = [(0, o, t, event_json(event_id=str(o), latency=100)) for o in range(0, 76)]
    rows.append((1, 25, t, event_json(event_id="nm", metrics=...)))
    rows.append((1, 50, t, event_json(event_id="nullm", metrics=None)))
    rows.append((1, 75, t, event_json(event_id="bad", latency="slow")))
    got = {(r["msg_partition"], r["msg_offset"]): (r["latency_ms"], r["injected"]) for r in inject_latency_spikes(messages(spark, rows)).collect()}
    assert got[(0, 0)] == (100, False)
    assert got[(0, 25)] == (2000 + 25 * 7919 % 3001, True)
    assert got[(0, 50)] == (2000 + 50 * 7919 % 3001, True)
    assert got[(0, 26)] == (100, False)
    assert got[(1, 25)] == (None, False) and got[(1, 50)] == (None, False)
    assert got[(1, 75)] == (2000 + 75 * 7919 % 3001, True)
    assert all(2000 <= v[0] <= 5000 for v in got.values() if v[1])


def test_recall_counts_are_consistent(spark):
    spiked = inject_latency_spikes(layers.messages(spark, str(DATA_DIR / "sf0.001")))
    row = spike_recall(spiked).collect()[0]
    assert row["caught"] + row["missed"] == row["spiked_groups"]
    assert row["spiked_groups"] > 0
    assert row["recall"] == row["caught"] / row["spiked_groups"]
