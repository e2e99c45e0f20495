"""Bronze parsing and silver validation and deduplication on hand-built messages."""

from __future__ import annotations

from conftest import event_json, messages, utc

from telemetra.operators.conformance import schema_report
from telemetra.operators.events import ingest_bronze, refine_silver
from telemetra.operators.quality import quarantine
from telemetra.schemas import EVENT_COLUMNS

T = utc(2026, 3, 2, 10, 0, 0)


def _bronze(spark, payloads):
    rows = [(0, i, T, p) for i, p in enumerate(payloads)]
    return {r["msg_offset"]: r for r in ingest_bronze(messages(spark, rows)).collect()}


def test_valid_event_is_typed(spark):
    row = _bronze(spark, [event_json(context={"ua": "ümlaut ✓ " * 100})])[0]
    assert row["event_id"] == "e1"
    assert row["feature"] == "search" and row["region"] == "NA" and row["latency_ms"] == 100
    assert row["value"] == 1.5
    assert row["event_time"] == T


def test_broken_payloads_give_all_null_rows(spark):
    rows = _bronze(spark, ["{bad", "", None, "[1, 2]", '"text"', "{}", b"\xff\xfe{", '{"event_id": "x"'])
    assert len(rows) == 8
    for r in rows.values():
        assert all(r[c] is None for c in EVENT_COLUMNS)


def test_field_level_errors_keep_other_fields(spark):
    rows = _bronze(
        spark,
        [
            event_json(event_id=4),
            event_json(latency="slow"),
            event_json(latency=1.5),
            event_json(latency=3000000000),
            event_json(latency=-1),
            event_json(latency=0),
            event_json(product=...),
            event_json(geo=None),
            event_json(event_id=...),
        ],
    )
    assert rows[0]["event_id"] == "4"
    for i in (1, 2, 3):
        assert rows[i]["latency_ms"] is None and rows[i]["feature"] == "search"
    assert rows[4]["latency_ms"] == -1
    assert rows[5]["latency_ms"] == 0
    assert rows[6]["feature"] is None and rows[6]["action"] is None and rows[6]["region"] == "NA"
    assert rows[7]["region"] is None and rows[7]["feature"] == "search"
    assert rows[8]["event_id"] is None


def test_event_time_forms(spark):
    forms = {
        "2026-03-02T10:00:00.000000+00:00": utc(2026, 3, 2, 10, 0, 0),
        "2026-03-02T10:00:00.123Z": utc(2026, 3, 2, 10, 0, 0, 123000),
        "2026-03-02T15:30:00.123456+05:30": utc(2026, 3, 2, 10, 0, 0, 123456),
        "2026-03-02T05:00:00-05:00": utc(2026, 3, 2, 10, 0, 0),
        "2026-03-02T10:00:00": utc(2026, 3, 2, 10, 0, 0),
        "not-a-time": None,
        "": None,
        "2026-02-30T10:00:00+00:00": None,
    }
    rows = _bronze(spark, [event_json(ts=k) for k in forms])
    for i, expected in enumerate(forms.values()):
        assert rows[i]["event_time"] == expected, list(forms)[i]


def test_event_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = _bronze(spark, [event_json(ts="2026-03-02T10:00:00")])[0]
        assert row["event_time"].timestamp() == T.timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_silver_validates_before_deduplicating(spark):
    rows = [
        (0, 0, utc(2026, 3, 2, 10, 0, 1), event_json(event_id="a", latency=-1)),
        (0, 1, utc(2026, 3, 2, 10, 0, 2), event_json(event_id="a", latency=7)),
        (1, 0, utc(2026, 3, 2, 10, 0, 3), event_json(event_id="a", latency=8)),
        (0, 2, utc(2026, 3, 2, 10, 0, 0), event_json(event_id="A", latency=9)),
        (0, 3, utc(2026, 3, 2, 10, 0, 0), event_json(event_id="", latency=0)),
        (0, 4, utc(2026, 3, 2, 10, 0, 0), event_json(event_id=None)),
        (0, 5, utc(2026, 3, 2, 10, 0, 0), event_json(event_id="b", ts="not-a-time")),
        (0, 6, utc(2026, 3, 2, 10, 0, 0), event_json(event_id="c", latency=None)),
    ]
    silver = {r["event_id"]: r for r in refine_silver(ingest_bronze(messages(spark, rows))).collect()}
    assert set(silver) == {"a", "A", ""}
    assert silver["a"]["latency_ms"] == 7
    assert silver[""]["latency_ms"] == 0


def test_first_arrival_orders_by_time_then_partition_then_offset(spark):
    same = utc(2026, 3, 2, 10, 0, 0)
    rows = [
        (2, 0, same, event_json(event_id="x", latency=1)),
        (1, 9, same, event_json(event_id="x", latency=2)),
        (1, 8, same, event_json(event_id="x", latency=3)),
        (0, 0, utc(2026, 3, 2, 10, 0, 1), event_json(event_id="x", latency=4)),
    ]
    kept = refine_silver(ingest_bronze(messages(spark, rows))).collect()
    assert [r["latency_ms"] for r in kept] == [3]


def test_hot_event_id_keeps_one_row(spark):
    # A third of the rows share one id; the aggregate still keeps exactly one.
    rows = [(p, o, T, event_json(event_id="hot" if o % 3 == 0 else f"id{p}-{o}")) for p in range(4) for o in range(60)]
    silver = refine_silver(ingest_bronze(messages(spark, rows)))
    counts = {r["event_id"]: r["count"] for r in silver.groupBy("event_id").count().collect()}
    assert counts["hot"] == 1
    assert len(counts) == 1 + 4 * 40


def test_quarantine_reasons(spark):
    rows = [
        (0, 0, T, "{bad"),
        (0, 1, T, event_json(event_id=...)),
        (0, 2, T, event_json(ts="not-a-time")),
        (0, 3, T, event_json(latency=-1)),
        (0, 4, T, event_json(latency="slow")),
        (0, 5, T, event_json()),
        (0, 6, T, b"\xff\xfe{"),
    ]
    got = {r["offset"]: (r["reason"], r["value"]) for r in quarantine(messages(spark, rows)).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        0: "unparseable",
        1: "missing_event_id",
        2: "bad_event_time",
        3: "bad_latency",
        4: "bad_latency",
        6: "unparseable",
    }
    assert got[6][1] == b"\xff\xfe{"


def test_text_after_an_object_makes_a_payload_unreadable(spark):
    # Made-up payloads: junk, a second object or a stray bracket after a good event.
    good = event_json(event_id="x")
    tails = [" junk", good, "," + good, "]", "],[" + good, ",", " // note"]
    table = messages(spark, [(0, n, utc(2026, 3, 2), good + tail) for n, tail in enumerate(["", " \n", *tails])])
    bronze = ingest_bronze(table).orderBy("msg_offset").collect()
    assert [r["event_id"] for r in bronze] == ["x", "x"] + [None] * len(tails)
    assert all(r[name] is None for r in bronze[2:] for name in EVENT_COLUMNS)
    assert {r["reason"] for r in quarantine(table).collect()} == {"unparseable"}
    assert schema_report(table).where("field = 'event_id'").first()["messages"] == 2


def test_events_alike_are_counted_before_their_fields(spark):
    payloads = ['{"event_id": "a", "metrics": {"latency_ms": %d, "value": 1.5}, "more": %d}' % (n, n) for n in range(50)]
    payloads += ['{"event_id": 1, "metrics": {"latency_ms": 3000000000, "value": null}}', '{"metrics": 7}']
    messages = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")
    report = schema_report(messages)
    found = {(r["field"], r["outcome"]): r["messages"] for r in report.collect()}
    fields = ("event_id", "metrics.latency_ms", "metrics.value", "more")
    assert {k: n for k, n in found.items() if k[0] in fields} == {
        ("event_id", "ok"): 50, ("event_id", "mistyped"): 1, ("event_id", "missing"): 1,
        ("metrics.latency_ms", "ok"): 50, ("metrics.latency_ms", "mistyped"): 2,
        ("metrics.value", "ok"): 50, ("metrics.value", "null"): 1, ("metrics.value", "mistyped"): 1,
        ("more", "undeclared"): 50,
    }
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2 and plan.rindex("Aggregate [") > plan.index("Generate explode")
