"""Column helpers and small pure functions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from conftest import utc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.events import event_schema
from telemetra.functions.timeutil import epoch_bucket, minutes_between, parse_instant, seconds_between


def test_parse_instant_forms():
    want = datetime(2026, 3, 2, 9, 15, tzinfo=timezone.utc)
    assert parse_instant("2026-03-02T09:15:00Z") == want
    assert parse_instant("2026-03-02T14:45:00+05:30") == want
    assert parse_instant("2026-03-02T09:15:00") == want
    assert parse_instant(datetime(2026, 3, 2, 9, 15)) == want


def test_event_schema_keeps_only_requested_fields():
    schema = event_schema(["event_id", "geo.region", "metrics.latency_ms"])
    assert [f.name for f in schema.fields] == ["event_id", "geo", "metrics"]
    assert [f.name for f in schema["geo"].dataType.fields] == ["region"]


def test_buckets_and_differences(spark):
    schema = T.StructType([T.StructField("a", T.TimestampType()), T.StructField("b", T.TimestampType())])
    a, b = utc(2026, 3, 2, 10, 59, 59, 999999), utc(2026, 3, 2, 10, 0, 0)
    row = spark.createDataFrame([(a, b)], schema).select(
        epoch_bucket(F.col("a"), 3600).alias("hour"),
        epoch_bucket(F.col("a"), 60).alias("minute"),
        seconds_between(F.col("a"), F.col("b")).alias("s"),
        minutes_between(F.col("b"), F.col("a")).alias("m"),
    ).collect()[0]
    assert row["hour"] == b
    assert row["minute"] == utc(2026, 3, 2, 10, 59)
    assert row["s"] == (a - b) / timedelta(seconds=1)
    assert row["m"] == -(a - b) / timedelta(minutes=1)
