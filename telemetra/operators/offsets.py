"""Consumer offsets: what a restarted ingest still has to read.

``offsets`` holds one row per committed topic partition: ``topic``,
``partition`` and ``next_offset``, the first offset not yet processed. A
partition without a row was never committed and is read from its start.
The table has one row per topic partition; Spark broadcasts it to the message
scan while its size allows that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _committed(offsets: DataFrame) -> DataFrame:
    return offsets.select(
        F.col("topic").alias("_topic"),
        F.col("partition").cast("int").alias("_partition"),
        F.col("next_offset").alias("committed_offset"),
    )


def with_committed_offset(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages with their partition's committed offset (NULL when never committed)."""
    committed = _committed(offsets)
    cond = (messages["topic"] == committed["_topic"]) & (messages["partition"] == committed["_partition"])
    return messages.join(committed, cond, "left").drop("_topic", "_partition")


def pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or after their partition's committed offset; all of a never-committed one."""
    joined = with_committed_offset(messages, offsets)
    pending = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(pending).drop("committed_offset")


def partition_lag(messages: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """Per partition of ``topic`` with messages: end offset, committed offset and lag.

    ``lag`` counts the partition's messages at or past the committed offset.
    Partitions known only to the offsets table give no row.
    """
    joined = with_committed_offset(messages.where(F.col("topic") == F.lit(topic)), offsets)
    committed = F.coalesce(F.col("committed_offset"), F.lit(0).cast("bigint"))
    return joined.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.first(committed).alias("committed_offset"),
        F.count(F.when(F.col("offset") >= committed, True)).alias("lag"),
    )


def advance_offsets(offsets: DataFrame, consumed: DataFrame, at: F.Column | None = None) -> DataFrame:
    """The offsets table after consuming ``consumed`` messages.

    Each partition's ``next_offset`` becomes one past the largest consumed
    offset, never moving backwards; partitions without new messages keep
    their row.
    """
    stamp = F.current_timestamp() if at is None else at
    new = consumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
    old = offsets.select(
        "topic", F.col("partition").cast("int").alias("partition"), "next_offset", "committed_at"
    )
    merged = old.join(new, ["topic", "partition"], "full_outer")
    moved = F.col("_next").isNotNull() & (F.col("next_offset").isNull() | (F.col("_next") > F.col("next_offset")))
    return merged.select(
        F.col("partition").cast("bigint").alias("partition"),
        "topic",
        F.when(moved, F.col("_next")).otherwise(F.col("next_offset")).alias("next_offset"),
        F.when(moved, stamp).otherwise(F.col("committed_at")).alias("committed_at"),
    )


def new_slices(messages: DataFrame, taken: DataFrame | None) -> DataFrame:
    """The offsets a run still has to take: (topic, partition, start, next_offset).

    ``taken`` has the ``next_offset`` that earlier runs reached, one or more rows per
    topic partition, or is None before the first run. Partitions without new messages
    give no row.
    """
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    if taken is None:
        return ends.select("topic", "partition", F.lit(0).cast("bigint").alias("start"), "next_offset")
    starts = taken.groupBy("topic", "partition").agg(F.max("next_offset").alias("start"))
    return (
        ends.join(starts, ["topic", "partition"], "left")
        .select("topic", "partition", F.coalesce("start", F.lit(0)).alias("start"), "next_offset")
        .where(F.col("next_offset") > F.col("start"))
    )


def in_slices(messages: DataFrame, slices: DataFrame) -> DataFrame:
    """The messages that lie in ``slices``, however much the topic has grown since."""
    inside = (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("next_offset"))
    return messages.join(slices, ["topic", "partition"]).where(inside).drop("start", "next_offset")
