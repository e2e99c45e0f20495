"""Erase users from all stored layers and bring what their events touched up to date.

The metrics change first and the events last, so an erasure that was interrupted finds
again what it still has to do when it is repeated. Only partitions and groups that their
events touched are computed anew, and rows of erased users are never copied elsewhere. Formats
that keep old versions of a table hold their events until those versions are removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.events import decode_payload, parse_event
from telemetra.functions.timeutil import epoch_bucket
from telemetra.operators.events import refine_silver
from telemetra.operators.metrics import hourly_from_metrics, minute_metrics
from telemetra.plans import hourly as hourly_store
from telemetra.plans.corrections import corrections_of, read_gold
from telemetra.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA
from telemetra.session import materialize
from telemetra.sources.tables import EVENT_DATE, Table, swap_partitions

EVENT_TABLE_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(EVENT_DATE, T.DateType())])

#: Up to so many erased events are sent to every task instead of shuffling all of bronze to meet them.
FEW_EVENTS = 500_000


@dataclass(frozen=True)
class StoredLayers:
    """The tables that hold events of users or metrics made from them."""

    bronze: Table
    silver: Table
    gold: Table
    hourly: Table
    quarantine: Table | None = None


def _of_users(user: Column, users: Sequence[str]) -> Column:
    return F.coalesce(user.isin(list(users)), F.lit(False))


def _among(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """``rows`` whose window, feature and region are (``left_semi``) or are not (``left_anti``) in ``groups``."""
    same = F.col("r.window_start") == F.col("g.window_start")
    for key in ("feature", "region"):
        same = same & F.col(f"r.{key}").eqNullSafe(F.col(f"g.{key}"))
    return rows.alias("r").join(groups.alias("g"), same, how)


def _partitions(rows: DataFrame, *columns: str) -> list[tuple]:
    """The partitions that hold ``rows``; their number is bounded by the days and runs stored."""
    return [tuple(r) for r in rows.select(*columns).distinct().collect()]


def _erase_from_events(spark: SparkSession, table: Table, schema: T.StructType, theirs: Column) -> None:
    events = table.read(spark, schema)
    hit = _partitions(events.where(theirs), *table.partition_by)
    if not hit:
        return
    near = F.lit(True)
    for column, values in zip(table.partition_by, map(set, zip(*hit, strict=True)), strict=True):
        named = F.col(column).isin([v for v in values if v is not None])
        near = near & F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(named)
    events = events.where(near)
    swap_partitions(spark, table, schema, _partitions(events, *table.partition_by), events.where(~theirs))


def _erase_from_metrics(spark: SparkSession, layers: StoredLayers, remaining: DataFrame, groups: DataFrame) -> None:
    fresh = _among(minute_metrics(remaining), groups, "left_semi").select(*GOLD_COLUMNS)
    corrections = corrections_of(layers.gold)
    corrected = corrections.read_if_present(spark)
    if corrected is not None:
        corrections.overwrite(materialize(_among(corrected, groups, "left_anti")))
    kept = _among(layers.gold.read(spark, GOLD_SCHEMA), groups, "left_anti").select(*GOLD_COLUMNS)
    layers.gold.overwrite(materialize(kept.unionByName(fresh)))

    hours = materialize(groups.withColumn("window_start", epoch_bucket(F.col("window_start"), 3600)).distinct())
    by_hour = read_gold(spark, layers.gold).withColumn("window_start", epoch_bucket(F.col("window_start"), 3600))
    fresh_hours = hourly_from_metrics(_among(by_hour, hours, "left_semi").select(*GOLD_COLUMNS))
    days = _partitions(hours.select(hourly_store.day_id(F.col("window_start")).alias("day")), "day")
    stored = layers.hourly.read(spark, hourly_store.STORED_SCHEMA).where(F.col(hourly_store.DAY_PARTITION).isin([d for d, in days]))
    rebuilt = hourly_store.with_partition(_among(stored, hours, "left_anti")).unionByName(hourly_store.with_partition(fresh_hours))
    swap_partitions(spark, layers.hourly, stored.schema, days, materialize(rebuilt))


def erase_users(spark: SparkSession, layers: StoredLayers, users: Sequence[str]) -> None:
    """Remove the events and quarantined messages of ``users`` and update gold and hourly metrics.

    A user is matched by exact ``user_id``. Where an erased event had hidden another user's
    valid event with the same id, that one takes its place. Silver needs the columns of
    bronze; bronze may be partitioned by ``run`` as well. A second run changes nothing. Stop streams that write these tables first and
    copy their output to plain tables: tables with a stream's log are refused.
    """
    for table in (layers.bronze, layers.silver, layers.gold, layers.hourly, layers.quarantine):
        if table is not None and table.has_stream_log(spark):
            raise ValueError(f"a stream writes {table.path}: users can't be erased from it")
    theirs = _of_users(F.col("user_id"), users)
    silver = layers.silver.read(spark, EVENT_TABLE_SCHEMA)
    by_run = [T.StructField("run", T.IntegerType())] if "run" in layers.bronze.partition_by else []
    bronze_schema = T.StructType([*EVENT_TABLE_SCHEMA.fields, *by_run])
    bronze = layers.bronze.read(spark, bronze_schema).select(*EVENT_TABLE_SCHEMA.fieldNames())

    gone = silver.where(theirs)
    ids = gone.select("event_id")
    if ids.count() <= FEW_EVENTS:
        ids = F.broadcast(ids)
    revealed = materialize(refine_silver(bronze.where(~theirs).join(ids, "event_id", "left_semi")))
    place = [EVENT_DATE, epoch_bucket(F.col("event_time"), 60).alias("window_start"), "feature", "region"]
    touched = materialize(gone.select(*place).unionByName(revealed.select(*place)).distinct())
    days = _partitions(touched, EVENT_DATE)
    if days:
        others = silver.where(F.col(EVENT_DATE).isin([d for d, in days]) & ~theirs)
        # An interrupted run may have stored some of the revealed events already.
        others = others.join(revealed.select("event_id"), "event_id", "left_anti")
        remaining = others.unionByName(revealed).select(*EVENT_TABLE_SCHEMA.fieldNames())
        _erase_from_metrics(spark, layers, remaining, touched.drop(EVENT_DATE))
        swap_partitions(spark, layers.silver, EVENT_TABLE_SCHEMA, days, remaining)

    _erase_from_events(spark, layers.bronze, bronze_schema, theirs)
    if layers.quarantine is None:
        return
    quarantined = layers.quarantine.read(spark)
    payload = parse_event(decode_payload(F.col("value")), ["user_id"])["user_id"]
    theirs = _of_users(payload, users) | _of_users(F.col("key").cast("string"), users)
    if not quarantined.where(theirs).isEmpty():
        layers.quarantine.overwrite(materialize(quarantined.where(~theirs)))
