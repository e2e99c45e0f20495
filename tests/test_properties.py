"""Property tests: silver against a brute-force first arrival, and its laws."""

from __future__ import annotations

import json
from datetime import timedelta

from conftest import event_json, messages, utc
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telemetra.operators.events import ingest_bronze, refine_silver
from telemetra.operators.metrics import hourly_from_events, hourly_from_metrics, minute_metrics

BASE = utc(2026, 3, 2, 10, 0)

message = st.tuples(
    st.integers(0, 2),  # partition
    st.integers(0, 90),  # arrival second
    st.sampled_from(["a", "b", "c", "", "A"]),  # event id, few values so copies collide
    st.integers(-1, 3),  # latency: -1 is invalid
    st.integers(0, 200),  # event minute
)


def _rows(draw):
    rows, next_offset = [], {0: 0, 1: 0, 2: 0}
    for p, sec, event_id, latency, minute in draw:
        offset = next_offset[p]
        next_offset[p] += 1
        t = (BASE + timedelta(minutes=minute)).isoformat()
        rows.append((p, offset, BASE + timedelta(seconds=sec), event_json(event_id=event_id, latency=latency, ts=t)))
    return rows


def _brute(rows):
    kept = {}
    for p, o, arrival, payload in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        body = json.loads(payload)
        if body["metrics"]["latency_ms"] < 0:
            continue
        kept.setdefault(body["event_id"], (p, o))
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=40))
def test_silver_is_the_first_valid_arrival(spark, draw):
    rows = _rows(draw)
    bronze = ingest_bronze(messages(spark, rows))
    silver = refine_silver(bronze)
    got = {r["event_id"]: (r["msg_partition"], r["msg_offset"]) for r in silver.collect()}
    assert got == _brute(rows)
    again = {r["event_id"]: (r["msg_partition"], r["msg_offset"]) for r in refine_silver(silver).collect()}
    assert again == got
    by_hour = {tuple(r[:4]): (r[4], round(r[5], 9)) for r in hourly_from_events(silver).collect()}
    rolled = {tuple(r[:4]): (r[4], round(r[5], 9)) for r in hourly_from_metrics(minute_metrics(silver)).collect()}
    assert by_hour == rolled
