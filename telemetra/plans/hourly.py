"""The hourly table, stored partitioned by day so that a backfill replaces hours.

Partitions are named by ``day_id``, whole UTC days since the Unix epoch, so
their names never depend on a session time zone. A backfill rewrites only
the days its hours fall in: each such day gets its untouched hours back
unchanged plus the recomputed hours, in one partition overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.metrics import in_hours
from telemetra.schemas import HOURLY_COLUMNS
from telemetra.session import materialize
from telemetra.sources.tables import Table, empty_partitions

DAY_PARTITION = "day_id"
_SECONDS_PER_DAY = 86400
# Declared, since a partitioned table without rows has no files to infer it from.
STORED_SCHEMA = (
    "window_start timestamp, window_end timestamp, feature string, region string, "
    f"event_count bigint, avg_latency_ms double, {DAY_PARTITION} bigint"
)


def day_id(ts: Column) -> Column:
    """Whole UTC days since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("bigint")


def day_id_of(dt: datetime) -> int:
    return int(dt.timestamp()) // _SECONDS_PER_DAY


def hourly_table(path: str, fmt: str = "parquet") -> Table:
    return Table(path, fmt, (DAY_PARTITION,))


def with_partition(hourly: DataFrame) -> DataFrame:
    return hourly.select(*HOURLY_COLUMNS, day_id(F.col("window_start")).alias(DAY_PARTITION))


def read_hourly(spark: SparkSession, table: Table) -> DataFrame:
    return table.read(spark, STORED_SCHEMA).select(*HOURLY_COLUMNS)


def overwrite_hourly(table: Table, hourly: DataFrame) -> None:
    """Replace the whole hourly table, schema included."""
    table.overwrite(with_partition(hourly))


def replace_hours(spark: SparkSession, table: Table, new_rows: DataFrame, hours: Sequence[datetime]) -> None:
    """Replace exactly the given hours of the table with ``new_rows``.

    The days holding those hours are rebuilt from their other hours' stored
    rows plus ``new_rows`` and swapped in by dynamic partition overwrite, so
    no earlier row of a replaced hour survives, even where no new row takes
    its place, and every other hour is left as it was. The rebuilt days are
    materialized first, which cuts their lineage from the partitions being
    replaced. A day left without any row is emptied by a static
    ``INSERT OVERWRITE`` of its partition. Running it twice gives the same
    table.
    """
    if not hours:
        return
    days = sorted({day_id_of(h) for h in hours})
    present_table = table.read_if_present(spark, STORED_SCHEMA)
    if present_table is None:  # the first backfill creates the table
        overwrite_hourly(table, new_rows)
        return
    stored = present_table.where(F.col(DAY_PARTITION).isin(days))
    kept = stored.where(~in_hours(F.col("window_start"), hours)).select(*HOURLY_COLUMNS)
    rebuilt = materialize(with_partition(kept.unionByName(new_rows.select(*HOURLY_COLUMNS))))
    table.replace_partitions(rebuilt)
    # Both sets are bounded by the number of touched days.
    filled = {r[0] for r in rebuilt.select(DAY_PARTITION).distinct().collect()}
    if len(filled) == len(days):
        return
    present = {r[0] for r in table.read(spark, STORED_SCHEMA).where(F.col(DAY_PARTITION).isin(days)).select(DAY_PARTITION).distinct().collect()}
    empty = sorted(present - filled)
    if empty:
        empty_partitions(spark, table, present_table.schema, [(d,) for d in empty])
