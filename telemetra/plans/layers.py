"""The pipeline's layers computed from a folder of source tables.

A source folder holds Parquet tables named ``<table>.parquet``: the topic
copy ``event_messages``, the consumer offsets ``ingest_offsets``, and the
tables earlier runs left behind (``anomaly_log``, ``alert_log`` and
``hourly_metrics``). Each function here returns a lazily evaluated layer;
the jobs decide what to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.events import ingest_bronze, refine_silver
from telemetra.operators.metrics import minute_metrics
from telemetra.sources.tables import read_named

MESSAGES = "event_messages"
OFFSETS = "ingest_offsets"
ANOMALY_LOG = "anomaly_log"
ALERT_LOG = "alert_log"
HOURLY = "hourly_metrics"
EVENTS = "events"

# The topic the message table was read from.
TOPIC = "telemetry.events.v1"

# Event columns that validation and first-arrival ordering read.
_EVENT_KEYS = ["event_id", "event_time", "latency_ms"]

# Event columns the minute metrics read.
GOLD_INPUT = ["feature", "region"]


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, MESSAGES)


def bronze(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Bronze with message provenance: one parsed row per message.

    ``columns`` keeps only those event columns and parses only their fields.
    """
    return ingest_bronze(messages(spark, folder), columns=columns)


def silver(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver with the provenance of each kept copy.

    With ``columns``, only those event columns (plus what validation and
    first-arrival ordering need) are carried through the deduplication
    shuffle. The kept copy is the same, since only validity and arrival
    order choose it, and the JSON parse reads only the fields in use.
    """
    if columns is None:
        return refine_silver(bronze(spark, folder))
    needed = list(dict.fromkeys([*_EVENT_KEYS, *columns]))
    return refine_silver(bronze(spark, folder, needed))


def gold(spark: SparkSession, folder: str) -> DataFrame:
    return minute_metrics(silver(spark, folder, GOLD_INPUT))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_named(spark, folder, name)
