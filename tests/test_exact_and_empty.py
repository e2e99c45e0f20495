"""Exact percentiles, truncated payloads, and jobs whose source tables hold no rows."""

from __future__ import annotations

import pytest
from conftest import DATA_DIR, event_json
from pyspark.sql import functions as F

from telemetra.functions.events import parse_event
from telemetra.operators.metrics import latency_p95
from telemetra.plans import jobs


@pytest.mark.parametrize("rows", [19, 6000, 9999, 30000])
@pytest.mark.parametrize("parts", [1, 7])
def test_p95_is_the_exact_rank(spark, rows, parts):
    values = spark.range(1, rows + 1, numPartitions=parts).select((F.col("id") * 3).cast("int").alias("latency_ms"))
    assert values.agg(latency_p95()).first()[0] == 3 * -(-95 * rows // 100)


def test_a_payload_cut_anywhere_gives_no_field(spark):
    # A made-up event, cut at every length as a broken producer would.
    whole = event_json()
    cut = spark.createDataFrame([(n, whole[:n]) for n in range(len(whole) + 1)], "n int, text string")
    filled = cut.select("n", parse_event(F.col("text")).alias("e")).select("n", "e.*").dropna("all", subset=["event_id", "event_type", "user_id", "session_id", "event_ts", "ingest_ts", "product", "device", "geo", "metrics"])
    assert [r["n"] for r in filled.collect()] == [len(whole)]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("event_messages", "ingest_offsets", "anomaly_log", "alert_log", "hourly_metrics"):
        spark.read.parquet(f"{DATA_DIR}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "ingest_bronze", "refine_silver", "minute_metrics", "detect_anomalies", "hourly_rollup", "hourly_rollup_unweighted",
    "escalate_alerts", "backfill_hourly", "replay_alerts", "backfill_range", "compact_alert_log", "dedupe_anomaly_batches",
    "events_to_anomalies", "root_cause_dimension", "quarantine_bad_messages", "late_beyond_watermark", "ingest_lag_by_partition",
    "anomaly_incidents", "session_funnel", "traffic_outages", "restate_late_windows", "event_schema_report",
])
def test_jobs_on_empty_tables(spark, empty_folder, name):
    assert getattr(jobs, name)(spark, empty_folder).count() == 0
