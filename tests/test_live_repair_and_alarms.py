"""Gold corrected beside a stream, summaries that roll up, alarms of silence and unpaid checkouts."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from conftest import event_json, messages, utc
from pyspark.sql import functions as F
from telemetra.operators import summaries
from telemetra.operators.events import ingest_bronze
from telemetra.operators.metrics import closed_gold, minute_metrics
from telemetra.session import workspace
from telemetra.sources.tables import Table

BASE = utc(2026, 3, 2, 9, 0)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _events(spark, rows, first=0):
    """Bronze rows from (id, event minute, latency, further fields) tuples, in order of arrival."""
    made = [
        (0, first + n, BASE + timedelta(minutes=minute), event_json(event_id=key, ts=(BASE + timedelta(minutes=minute)).isoformat(), latency=latency, **extra))
        for n, (key, minute, latency, extra) in enumerate(rows)
    ]
    return ingest_bronze(messages(spark, made))


def test_summaries_of_many_minutes_stay_accurate(spark):
    silver = spark.range(200_000, numPartitions=4).select(
        F.timestamp_seconds(F.lit(1772409600) + F.col("id") % 7200).alias("event_time"),
        F.lit("f").alias("feature"),
        F.lit(None).cast("string").alias("region"),
        (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.pmod(F.xxhash64("id"), F.lit(97))).cast("int").alias("latency_ms"),
        F.concat(F.lit("u"), F.pmod(F.xxhash64("id"), F.lit(30_000))).alias("user_id"),
    )
    gold = Table(workspace(spark, "summaries"))
    gold.overwrite(summaries.summarized_metrics(silver))
    day = summaries.rollup_summaries(gold.read(spark), "day").first()
    hours = summaries.rollup_summaries(gold.read(spark), "hour").collect()
    assert day["events_count"] == sum(hour["events_count"] for hour in hours) == 200_000 and len(hours) == 2
    latencies = sorted(r[0] for r in silver.select("latency_ms").collect())
    for quantile, value in ((0.5, day["p50_latency_ms"]), (0.95, day["p95_latency_ms"])):
        places = [n for n, latency in enumerate(latencies, 1) if latency == value]
        assert min(abs(p - math.ceil(quantile * len(latencies))) for p in places) <= len(latencies) / 50
    assert abs(day["users"] - silver.select("user_id").distinct().count()) <= 0.08 * 30_000


def _expected_alarms(rows):
    """(region, minute) of each alarm, from (arrival minute, event minute, region) in order of arrival."""
    alarms = []
    for region in {r for _, _, r in rows if r}:
        until = None
        for arrived, happened, _ in (row for row in rows if row[2] == region and row[1] > row[0] - 15):
            if until is not None and arrived > until:
                alarms.append((region, until))
                until = None
            until = max(until or 0, happened + 15)
        if until is not None:
            alarms.append((region, until))
    return sorted(alarms)
