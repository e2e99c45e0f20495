"""The pipeline's stages as Structured Streaming queries.

Each stage tails the table the previous one writes and appends to its own
table under its own checkpoint, so a stage can stop, fail or restart
without touching the others, and resumes from its stored offsets, state
and watermark. The transformations are the batch operators themselves.

The number of state partitions of a stateful stage (silver's dedup, gold's
windows) is ``spark.sql.shuffle.partitions`` at the query's first start and
is kept by its checkpoint, so size it for the expected volume before then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telemetra.operators.anomaly import detect_anomalies, trailing_baseline
from telemetra.operators.events import ingest_bronze, refine_silver
from telemetra.operators.metrics import windowed_metrics
from telemetra.schemas import ANOMALY_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA
from telemetra.sources.tables import EVENT_DATE, Table, with_event_date

LATENESS = "10 minutes"

# Scores of one micro-batch of gold rows, given the batch and its id.
Scorer = Callable[[DataFrame, int], DataFrame]

# State of deduplication and open windows lives in RocksDB, off the JVM heap,
# and each micro-batch checkpoints only its changes. These settings are fixed
# into a query's checkpoint at its first start.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_state(spark: SparkSession) -> None:
    """Use the bundled RocksDB state store for queries started from now on."""
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)

# Trigger settings: run until the input available at start is processed,
# or poll on an interval as a long-running service.
AVAILABLE_NOW = {"availableNow": True}


def every(seconds: int) -> dict:
    return {"processingTime": f"{seconds} seconds"}


def bronze_stream(messages: DataFrame) -> DataFrame:
    """Messages to bronze rows, with their ``event_date`` partition.

    Stateless, so no row is ever dropped as late.
    """
    return with_event_date(ingest_bronze(messages))


def silver_stream(bronze: DataFrame, lateness: str = LATENESS, bounded: bool = True) -> DataFrame:
    """Validate, then drop repeated ``event_id`` values seen within the watermark.

    ``bronze`` is tailed without its partition column; the output gets its own.
    """
    return with_event_date(refine_silver(bronze, lateness, bounded))


def gold_stream(silver: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """One-minute tumbling windows, each emitted once the watermark passes its end."""
    return windowed_metrics(silver.withWatermark("event_time", lateness), "1 minute").select(*GOLD_COLUMNS)


def append_query(
    stream: DataFrame, table: Table, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start appending a stream to ``table`` under ``checkpoint``.

    The file sink commits each micro-batch atomically through its metadata
    log, so a batch cut off before its commit is redone without leaving
    partial or doubled rows for readers.
    """
    writer = (
        stream.writeStream.format(table.fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(table.path)


def score_micro_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Scores of one micro-batch of gold rows against that batch's own statistics."""
    return detect_anomalies(batch).select(*ANOMALY_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))


def trailing_scorer(history: Table, lookback_minutes: int = 60) -> Scorer:
    """Score gold rows against the previous hour of the stored gold table they come from.

    Only that stretch of time is read. The history lies in the table, not in the
    query's state, so it is the same after a restart and however batches fall.
    """

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        first, last = batch.agg(F.min("window_start"), F.max("window_start")).first()
        start = F.lit(first) - F.make_dt_interval(mins=F.lit(lookback_minutes))
        recent = history.read(batch.sparkSession, GOLD_SCHEMA).where(F.col("window_start").between(start, F.lit(last)))
        scored = trailing_baseline(recent, lookback_minutes)
        new = batch.select("window_start", "feature", "region")
        return scored.join(new, new.columns, "left_semi").select(
            *ANOMALY_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id")
        )

    return score


def scoring_query(
    gold: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    score: Scorer = score_micro_batch,
) -> StreamingQuery:
    """Score each micro-batch of new gold rows and store it under its batch id.

    Empty batches are skipped. Each batch replaces its own ``batch_id``
    partition, so a batch retried after a failure overwrites its first
    attempt instead of appending a second copy.
    """
    scored_table = Table(table.path, table.fmt, ("batch_id",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            scored_table.replace_partitions(score(batch, batch_id))
        finally:
            batch.unpersist()

    writer = gold.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        **(trigger or AVAILABLE_NOW)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def tail_bronze(spark: SparkSession, table: Table, **options: str) -> DataFrame:
    """Tail a bronze or silver table, without its ``event_date`` partition column.

    The partition column is part of the declared schema, so the source fills
    it from the path whether or not the table had partitions when the query
    started; it is dropped right after.
    """
    schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(EVENT_DATE, T.DateType())])
    return table.read_stream(spark, schema, **options).drop(EVENT_DATE)


def tail_gold(spark: SparkSession, table: Table, **options: str) -> DataFrame:
    return table.read_stream(spark, GOLD_SCHEMA, **options)
