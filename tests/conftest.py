"""Shared fixtures: a local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders; it has no default.
"""

from __future__ import annotations

import json
import os
import time
from datetime import datetime
from pathlib import Path

import pytest

from telemetra.schemas import MESSAGE_SCHEMA
from telemetra.session import build_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])

# Python turns timestamps to and from local wall time; pin it to UTC so that
# naive datetimes in the tests mean UTC, as they do in the library.
os.environ["TZ"] = "UTC"
time.tzset()
TOPIC = "telemetry.events.v1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "telemetra-tests",
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def utc(*args) -> datetime:
    """A UTC wall time (naive, like the values Spark returns)."""
    return datetime(*args)


def event_json(
    event_id="e1",
    ts="2026-03-02T10:00:00.000000+00:00",
    feature="search",
    region="NA",
    latency=100,
    **extra,
) -> str:
    """A JSON event payload; fields set to ``...`` are left out."""
    body = {
        "event_id": event_id,
        "event_type": "page_view",
        "user_id": "user_1",
        "session_id": "s1",
        "event_ts": ts,
        "ingest_ts": ts,
        "product": {"feature": feature, "action": "click"},
        "device": {"os": "web", "app_version": "1.0.0"},
        "geo": {"country": "US", "region": region},
        "metrics": {"latency_ms": latency, "value": 1.5},
    }
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def messages(spark, rows):
    """A message table from ``(partition, offset, arrival, payload)`` tuples.

    ``payload`` is text (encoded as UTF-8), raw bytes, or None.
    """
    data = []
    for partition, offset, arrival, payload in rows:
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        data.append((b"user_1", value, TOPIC, partition, offset, arrival, 0))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)
