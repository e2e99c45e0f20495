"""Bronze and silver: parse messages into events, validate and deduplicate.

Bronze keeps one row per message, however broken it is. Silver keeps the
valid rows only, one per ``event_id``: the copy that arrived first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.events import decode_payload, parse_event, parse_event_time
from telemetra.schemas import EVENT_COLUMNS, EVENT_FIELDS, PROVENANCE_COLUMNS

# Message columns kept in bronze, and the names they get there.
_PROVENANCE = {"timestamp": "msg_timestamp", "partition": "msg_partition", "offset": "msg_offset"}


def _paths(columns: Sequence[str] | None) -> list[str] | None:
    """JSON paths needed for the given bronze columns (``event_time`` needs ``event_ts``)."""
    if columns is None:
        return None
    path_of = dict(EVENT_FIELDS)
    wanted = ["event_ts" if c == "event_time" else c for c in columns]
    return [path_of[c] for c in dict.fromkeys(wanted) if c in path_of]


def parse_messages(messages: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Parse each message value into a struct column ``event``.

    The payload is decoded as UTF-8 and read once, against the fixed schema
    or only the part that ``columns`` need; ``keep`` names message columns
    carried along unchanged.
    """
    return messages.select(parse_event(decode_payload(F.col("value")), _paths(columns)).alias("event"), *keep)


def flatten_event(
    parsed: DataFrame,
    event: str = "event",
    overrides: dict[str, Column] | None = None,
    columns: Sequence[str] | None = None,
) -> list[Column]:
    """The flat bronze event columns of a parsed ``event`` struct, plus ``event_time``.

    ``overrides`` replaces the expression of named columns; ``columns``
    restricts the output to those columns.
    """
    overrides = overrides or {}
    wanted = set(EVENT_COLUMNS if columns is None else columns)
    cols = [overrides.get(name, F.col(f"{event}.{path}")).alias(name) for name, path in EVENT_FIELDS if name in wanted]
    if "event_time" in wanted:
        cols.append(parse_event_time(F.col(f"{event}.event_ts")).alias("event_time"))
    return cols


def ingest_bronze(messages: DataFrame, provenance: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed bronze row per message, repeats and broken payloads kept.

    With ``provenance`` the message's timestamp, partition and offset are
    kept as ``msg_timestamp``, ``msg_partition`` and ``msg_offset``, which
    lets silver pick each event's first arrival exactly. ``columns`` keeps
    only those event columns and parses only the JSON fields they need.
    """
    keep = list(_PROVENANCE) if provenance else []
    parsed = parse_messages(messages, keep, columns)
    extra = [F.col(src).alias(dst) for src, dst in _PROVENANCE.items()] if provenance else []
    return parsed.select(*flatten_event(parsed, columns=columns), *extra)


def is_valid_event(event_id: Column | None = None) -> Column:
    """A row is valid with a non-NULL id and time and a latency of 0 or more.

    The empty string is a valid id and 0 a valid latency; a NULL latency
    fails the check.
    """
    event_id = F.col("event_id") if event_id is None else event_id
    latency = F.col("latency_ms")
    return event_id.isNotNull() & F.col("event_time").isNotNull() & latency.isNotNull() & (latency >= 0)


def valid_events(bronze: DataFrame) -> DataFrame:
    """Drop rows without an id or time, or with a missing or negative latency."""
    return bronze.where(is_valid_event())


def first_arrival(
    df: DataFrame,
    key: Sequence[str] = ("event_id",),
    order: Sequence[str] = tuple(PROVENANCE_COLUMNS),
    valid: Column | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    With ``valid``, valid rows win over invalid ones and a key whose winner
    is invalid is dropped, which is validating before deduplicating. The
    check is folded into the ordering instead of filtered beforehand, so the
    optimizer has no filter to push below the JSON parse, which it would
    then evaluate twice per row.

    This is an aggregate (``min_by``), not a ranking window, so each map task
    reduces its own copies before the shuffle and a key that holds a third
    of all rows never lands in a single task whole.
    """
    columns = df.columns
    payload = [F.col(c) for c in columns]
    ordering = [F.col(c) for c in order]
    if valid is not None:
        payload.append(valid.alias("_valid"))
        ordering.insert(0, (~valid).alias("_invalid"))
    picked = F.min_by(F.struct(*payload), F.struct(*ordering))
    kept = df.groupBy(*key).agg(picked.alias("_row"))
    if valid is not None:
        kept = kept.where(F.col("_row._valid"))
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def refine_silver(bronze: DataFrame, lateness: str = "10 minutes", bounded: bool = True) -> DataFrame:
    """Validate, then keep one row per ``event_id``.

    Validation comes first, so an invalid early copy never hides a valid
    later one. A batch keeps the copy of the earliest message; a stream
    keeps the first copy it sees, holding each id in state for the
    ``lateness`` allowance past the watermark. With ``bounded=False`` a
    stream remembers every id forever (plain ``dropDuplicates`` on the id),
    which differs only when an id comes back much later, at the price of
    state that never stops growing.
    """
    if bronze.isStreaming:
        valid = valid_events(bronze).withWatermark("event_time", lateness)
        if bounded:
            return valid.dropDuplicatesWithinWatermark(["event_id"])
        return valid.dropDuplicates(["event_id"])
    if all(c in bronze.columns for c in PROVENANCE_COLUMNS):
        return first_arrival(bronze, valid=F.coalesce(is_valid_event(), F.lit(False)))
    return valid_events(bronze).dropDuplicates(["event_id"])


def event_columns(df: DataFrame) -> DataFrame:
    """Only the bronze and silver event columns, in table order."""
    return df.select(*EVENT_COLUMNS)
