"""Root-cause slices and conversion drops on hand-built events."""

from __future__ import annotations

from datetime import timedelta

from conftest import utc
from pyspark.sql import types as T

from telemetra.operators.conversion import conversion_drops, conversion_rates
from telemetra.operators.explain import root_causes, slice_metrics
from telemetra.operators.metrics import minute_metrics

SILVER = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)
START = utc(2026, 3, 2, 8, 0)


def test_slices_cover_each_dimension_once(spark):
    rows = [(START, "page_view", "search", "NA", "ios", 10), (START, "page_view", "cart", "NA", "web", 30), (START, "page_view", "cart", None, "web", 50)]
    got = {(r["dimension"], r["value"]): r["events_count"] for r in slice_metrics(spark.createDataFrame(rows, SILVER)).collect()}
    assert got == {
        ("region", "NA"): 2, ("region", None): 1,
        ("feature", "search"): 1, ("feature", "cart"): 2,
        ("os", "ios"): 1, ("os", "web"): 2,
    }


def test_slow_device_is_named_as_the_cause(spark):
    rows = []
    for m in range(40):
        t = START + timedelta(minutes=m)
        for os_name in ("ios", "web", "android"):
            for feature in ("search", "cart"):
                for region in ("NA", "EMEA"):
                    slow = m == 30 and os_name == "android"
                    for k in range(3):
                        rows.append((t + timedelta(seconds=k), "page_view", feature, region, os_name, 4000 if slow else 100 + k))
    silver = spark.createDataFrame(rows, SILVER)
    causes = root_causes(silver, minute_metrics(silver)).collect()
    assert causes, "the slow minute must be flagged"
    for r in causes:
        assert r["window_start"] == START + timedelta(minutes=30)
        assert (r["dimension"], r["value"]) == ("os", "android")


def test_conversion_drop_needs_volume(spark):
    rows = []
    for w in range(12):
        t = START + timedelta(minutes=10 * w)
        views = 200
        converted = 2 if w == 7 else 60
        rows += [(t, "page_view", "search", "NA", "web", 1)] * views
        rows += [(t, "checkout", "cart", "NA", "web", 1)] * converted
    # A quiet window: one view and no conversion is not evidence of a drop.
    rows.append((START + timedelta(hours=5), "page_view", "search", "NA", "web", 1))
    rates = conversion_rates(spark.createDataFrame(rows, SILVER))
    scored = {r["window_start"]: r for r in conversion_drops(rates).collect()}
    drops = [k for k, r in scored.items() if r["is_drop"]]
    assert drops == [START + timedelta(minutes=70)]
    assert scored[START + timedelta(hours=5)]["is_drop"] is False
