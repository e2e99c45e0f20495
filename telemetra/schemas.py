"""Table schemas and column orders of every layer.

The event schema is fixed and declared once; nothing is ever inferred from
the data, so a malformed payload can never change a table's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The JSON event a producer publishes. Every field is nullable.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("ingest_ts", T.StringType()),
        T.StructField(
            "product",
            T.StructType([T.StructField("feature", T.StringType()), T.StructField("action", T.StringType())]),
        ),
        T.StructField(
            "device",
            T.StructType([T.StructField("os", T.StringType()), T.StructField("app_version", T.StringType())]),
        ),
        T.StructField(
            "geo",
            T.StructType([T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]),
        ),
        T.StructField(
            "metrics",
            T.StructType([T.StructField("latency_ms", T.IntegerType()), T.StructField("value", T.DoubleType())]),
        ),
    ]
)

# A message as a topic consumer sees it (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Flat event columns of bronze and silver, in table order. Each entry maps an
# output column to its path inside the parsed event.
EVENT_FIELDS = [
    ("event_id", "event_id"),
    ("event_type", "event_type"),
    ("user_id", "user_id"),
    ("session_id", "session_id"),
    ("event_ts", "event_ts"),
    ("ingest_ts", "ingest_ts"),
    ("feature", "product.feature"),
    ("action", "product.action"),
    ("os", "device.os"),
    ("app_version", "device.app_version"),
    ("country", "geo.country"),
    ("region", "geo.region"),
    ("latency_ms", "metrics.latency_ms"),
    ("value", "metrics.value"),
]

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS] + ["event_time"]

# Where each bronze row came from. Bronze keeps these so that batch
# deduplication can pick the first arrival of an event exactly.
PROVENANCE_COLUMNS = ["msg_timestamp", "msg_partition", "msg_offset"]

BRONZE_COLUMNS = EVENT_COLUMNS + PROVENANCE_COLUMNS

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_COLUMNS[:12]]
    + [
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
    ]
)

GOLD_COLUMNS = [
    "window_start",
    "window_end",
    "feature",
    "region",
    "events_count",
    "avg_latency_ms",
    "p95_latency_ms",
]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("feature", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("events_count", T.LongType()),
        T.StructField("avg_latency_ms", T.DoubleType()),
        T.StructField("p95_latency_ms", T.IntegerType()),
    ]
)

SCORE_COLUMNS = [
    "mean_events",
    "std_events",
    "mean_latency",
    "std_latency",
    "event_count_zscore",
    "latency_zscore",
    "is_anomaly",
]

# Scored rows: the group keys first, then the metric, then the statistics.
ANOMALY_COLUMNS = [
    "feature",
    "region",
    "window_start",
    "window_end",
    "events_count",
    "avg_latency_ms",
    "p95_latency_ms",
] + SCORE_COLUMNS

ANOMALY_LOG_COLUMNS = ANOMALY_COLUMNS + ["batch_id"]

ALERT_COLUMNS = ANOMALY_LOG_COLUMNS + ["escalated_at", "replayed_at"]

HOURLY_COLUMNS = ["window_start", "window_end", "feature", "region", "event_count", "avg_latency_ms"]

HEALTH_COLUMNS = ["layer", "latest", "age_minutes", "status"]
