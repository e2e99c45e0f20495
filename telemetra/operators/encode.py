"""Turn events back into keyed topic messages, to republish them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOP_LEVEL = ["event_id", "event_type", "user_id", "session_id", "event_ts", "ingest_ts"]
_NESTED = {
    "product": ["feature", "action"],
    "device": ["os", "app_version"],
    "geo": ["country", "region"],
    "metrics": ["latency_ms", "value"],
}


def encode_messages(events: DataFrame) -> DataFrame:
    """One ``key``/``value`` message per event row.

    The key is the user id as UTF-8 bytes (NULL stays NULL); the value is
    the event as a UTF-8 JSON object in the published shape. ``event_time``
    is not written: parsing ``event_ts`` gives it back. NULL fields are left
    out, and text keeps its case, spaces and Unicode.
    """
    payload = F.struct(
        *[F.col(c) for c in _TOP_LEVEL],
        *[F.struct(*[F.col(f) for f in fields]).alias(name) for name, fields in _NESTED.items()],
    )
    return events.select(
        F.col("user_id").cast("binary").alias("key"),
        F.to_json(payload).cast("binary").alias("value"),
    )
