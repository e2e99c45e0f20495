"""Repeated ingests, health of stored layers, repaired gold, and scores of streamed gold."""

from __future__ import annotations

from conftest import event_json, messages, utc
from pyspark.sql import functions as F

from telemetra.__main__ import main
from telemetra.operators.activity import session_steps
from telemetra.operators.quality import with_lateness
from telemetra.plans.jobs import ingest_new
from telemetra.schemas import BRONZE_SCHEMA
from telemetra.session import workspace
from telemetra.sources.tables import Table, event_table, read_events


def _topic(spark, *ends):
    # Made-up messages: ``ends`` tells how many each partition holds.
    return messages(
        spark,
        [(p, n, utc(2026, 3, 2, 10, n), event_json(f"e{p}-{n}")) for p, end in enumerate(ends) for n in range(end)],
    )


def test_ingest_takes_only_new_messages_and_redoes_a_failed_run(spark):
    base = workspace(spark, "ingest")
    bronze, progress = event_table(f"{base}/bronze"), Table(f"{base}/progress")

    def ids():
        return sorted(r["event_id"] for r in read_events(spark, bronze, BRONZE_SCHEMA).collect())

    assert ingest_new(spark, _topic(spark, 2), bronze, progress) == 1
    assert ids() == ["e0-0", "e0-1"]
    # Without recorded progress, as after a failure, the run is repeated under its number and replaces its rows.
    assert ingest_new(spark, _topic(spark, 3, 1), bronze, Table(f"{base}/lost")) == 1
    assert ingest_new(spark, _topic(spark, 3, 1), bronze, Table(f"{base}/lost")) == 2
    assert ids() == ["e0-0", "e0-1", "e0-2", "e1-0"]


def test_layers_command_reports_all_and_fails_on_a_stale_one(spark, capsys):
    base = workspace(spark, "layers")
    spark.range(1).select(F.current_timestamp().alias("event_time")).write.parquet(f"{base}/silver")
    spark.createDataFrame([(utc(2020, 1, 1),)], "window_end timestamp").write.parquet(f"{base}/gold")
    assert main(["layers", "--silver", f"{base}/silver", "--gold", f"{base}/gold"]) == 1
    out = capsys.readouterr().out
    assert "silver healthy" in out and "gold stale" in out
    assert main(["layers", "--silver", f"{base}/silver"]) == 0


def test_a_row_is_late_once_its_minute_has_closed(spark):
    # The second event's minute ends exactly 10 minutes before the first event; the third's a minute later.
    rows = [(utc(2026, 3, 2, 11, n), 0, n, t) for n, t in enumerate([utc(2026, 3, 2, 10, 30), utc(2026, 3, 2, 10, 19, 59), utc(2026, 3, 2, 10, 20)])]
    df = spark.createDataFrame(rows, "msg_timestamp timestamp, msg_partition int, msg_offset long, event_time timestamp")
    assert [r["is_late"] for r in with_lateness(df).orderBy("msg_offset").collect()] == [False, True, False]


def test_steps_count_only_in_order(spark):
    t = [utc(2026, 3, 2, 10, m) for m in range(5)]
    events = [
        ("in order", "page_view", t[0]), ("in order", "checkout", t[1]), ("in order", "payment", t[1]),
        ("paid too early", "payment", t[0]), ("paid too early", "page_view", t[1]), ("paid too early", "checkout", t[2]),
        ("no checkout", "page_view", t[0]), ("no checkout", "payment", t[3]),
        (None, "page_view", t[0]),
    ]
    steps = session_steps(spark.createDataFrame(events, "session_id string, event_type string, event_time timestamp"))
    assert {r["session_id"]: (r["checkout"], r["payment"]) for r in steps.collect()} == {
        "in order": (t[1], t[1]), "paid too early": (t[2], None), "no checkout": (None, None),
    }
