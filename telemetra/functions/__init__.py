"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from telemetra.functions.events import decode_payload, event_schema, parse_event, parse_event_time
from telemetra.functions.timeutil import (
    epoch_bucket,
    minutes_between,
    parse_instant,
    seconds_between,
    ts_literal,
    utc_date,
)

__all__ = [
    "decode_payload",
    "epoch_bucket",
    "event_schema",
    "minutes_between",
    "parse_event",
    "parse_event_time",
    "parse_instant",
    "seconds_between",
    "ts_literal",
    "utc_date",
]
