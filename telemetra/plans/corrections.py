"""Corrected minute metrics beside a running stream.

A stream owns the gold table it appends to: overwriting that table would delete the log that
its readers and its next run need. So corrections are appended to a table of their own, each
with a version, and readers take the latest version of every window and group. The stream
never reads or writes corrections and goes on as if nothing had happened.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timeutil import ts_literal
from telemetra.operators.metrics import closed_gold, minute_metrics
from telemetra.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from telemetra.session import materialize
from telemetra.sources.tables import Table

KEYS = ["window_start", "feature", "region"]
_VALUES = [c for c in GOLD_COLUMNS if c not in KEYS]


def corrections_of(gold: Table) -> Table:
    """The table that holds the corrections of a gold table, beside it."""
    return Table(f"{gold.path.rstrip('/')}_corrections", gold.fmt, ("version",))


def _versions(spark: SparkSession, gold: Table) -> DataFrame:
    streamed = gold.read(spark, GOLD_SCHEMA).withColumn("version", F.lit(0))
    corrections = corrections_of(gold).read_if_present(spark)
    return streamed if corrections is None else streamed.unionByName(corrections.select(*GOLD_COLUMNS, "version"))


def read_gold(spark: SparkSession, gold: Table) -> DataFrame:
    """Gold as corrected so far: one row per window and group, the one of the latest version.

    Without corrections this is the stored table itself.
    """
    if corrections_of(gold).read_if_present(spark) is None:
        return gold.read(spark, GOLD_SCHEMA).select(*GOLD_COLUMNS)
    latest = _versions(spark, gold).groupBy(*KEYS).agg(F.max_by(F.struct(*_VALUES), "version").alias("latest"))
    return latest.select(*KEYS, "latest.*").select(*GOLD_COLUMNS)


def correct_gold(
    spark: SparkSession,
    silver: DataFrame,
    gold: Table,
    since: str | datetime | None = None,
    lateness_minutes: int = 10,
) -> int:
    """Append what differs between gold and the metrics of all silver events; return the number of rows.

    Covers closed windows, those that end ``lateness_minutes`` before the latest event, and
    with ``since`` only windows from then on, so that a regular run need not read all
    history. Open windows stay with the stream. A repeated run finds nothing to append.
    """
    metrics = materialize(minute_metrics(silver if since is None else silver.where(F.col("event_time") >= ts_literal(since))))
    right = closed_gold(metrics, lateness_minutes).alias("r")
    stored = read_gold(spark, gold).alias("s")
    same = F.lit(True)
    for name in GOLD_COLUMNS:
        same = same & F.col(f"r.{name}").eqNullSafe(F.col(f"s.{name}"))
    if since is not None:
        # The first window may have begun before the time given, so its events are not all here.
        right = right.where(F.col("r.window_start") >= ts_literal(since))
    corrections = corrections_of(gold)
    earlier = corrections.read_if_present(spark)
    version = 1 + (0 if earlier is None else earlier.agg(F.max("version")).first()[0] or 0)
    wrong = materialize(right.join(stored, same, "left_anti").select(*GOLD_COLUMNS))
    count = wrong.count()
    if count:
        corrections.replace_partitions(wrong.withColumn("version", F.lit(version)))
    return count
