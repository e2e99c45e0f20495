"""Batch jobs over a folder of source tables.

Every job takes ``(spark, folder)`` plus keyword parameters, writes the
tables it is responsible for into a fresh workspace under the session's
shared checkpoint folder, and returns its result read back from what it
wrote, so the returned rows are exactly the stored ones and do not change
if the job's input tables change afterwards.

The defaults of the time parameters are the instants of the recorded runs
that produced the source tables (days 2026-03-01 and 2026-03-02), so a
rerun with no arguments reproduces them; live runs pass their own clock.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timeutil import epoch_bucket, utc_date
from telemetra.operators import activity as activity_ops
from telemetra.operators import alerts as alert_ops
from telemetra.operators import anomaly as anomaly_ops
from telemetra.operators import conversion as conversion_ops
from telemetra.operators import explain as explain_ops
from telemetra.operators import metrics as metric_ops
from telemetra.operators import offsets as offset_ops
from telemetra.operators import quality as quality_ops
from telemetra.operators import spikes as spike_ops
from telemetra.operators.conformance import schema_report
from telemetra.operators.drifts import latency_drifts as find_drifts
from telemetra.operators.encode import encode_messages
from telemetra.operators.events import ingest_bronze as parse_bronze
from telemetra.operators.events import refine_silver as dedupe_silver
from telemetra.operators.faults import DIMENSIONS, fault_causes, slow_counts
from telemetra.operators.health import assert_healthy, freshness, layer_health as health_table
from telemetra.operators.incidents import incidents
from telemetra.operators.retention import active_users, activity_table, retention
from telemetra.operators.summaries import SPANS, rollup_summaries, summarized_metrics
from telemetra.operators.visits import VISIT_SCHEMA, common_paths, visits
from telemetra.plans import hourly as hourly_store
from telemetra.plans import erasure, layers
from telemetra.schemas import (
    ALERT_COLUMNS,
    ANOMALY_COLUMNS,
    ANOMALY_LOG_COLUMNS,
    BRONZE_SCHEMA,
    EVENT_COLUMNS,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
)
from telemetra.session import configure, materialize, workspace
from telemetra.sources.tables import Table, by_event_date, event_table, read_events, with_event_date

# Instants of the recorded runs.
ESCALATION_NOW = "2026-03-02T00:05:00Z"
REPLAY_START, REPLAY_END, REPLAY_NOW = "2026-03-01T01:00:00Z", "2026-03-01T05:00:00Z", "2026-03-02T00:05:00Z"
BACKFILL_START, BACKFILL_END = "2026-03-02T09:15:00Z", "2026-03-02T11:20:00Z"
RANGE_START, RANGE_END, RANGE_NOW = "2026-03-01T03:30:00Z", "2026-03-02T01:10:00Z", "2026-03-02T02:00:00Z"
FRESHNESS_NOW = "2026-03-03T00:30:00Z"
HEALTH_NOW = "2026-03-03T00:20:00Z"
STORED_HEALTH_NOW = "2026-03-02T14:10:00Z"
ERASED_USERS = ("user_777", "user_1000003")


def _start(spark: SparkSession, name: str) -> str:
    configure(spark)
    return workspace(spark, name)


def _saved(spark: SparkSession, table: Table, df: DataFrame, columns: list[str]) -> DataFrame:
    """Overwrite ``table`` with ``df`` and return it read back."""
    df = df.select(*columns)
    table.overwrite(df)
    return table.read(spark, df.schema).select(*columns)


def _bronze_table(ws: str) -> Table:
    return event_table(f"{ws}/bronze")


def _write_bronze(spark: SparkSession, ws: str, bronze: DataFrame) -> Table:
    table = _bronze_table(ws)
    table.append(with_event_date(bronze.select(*BRONZE_SCHEMA.fieldNames())))
    return table


# ---------------------------------------------------------------- layers


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every message into a typed bronze row and append it to bronze.

    Repeats and broken payloads are kept; the message coordinates are
    stored alongside for lineage and first-arrival deduplication.
    """
    ws = _start(spark, "bronze")
    table = _write_bronze(spark, ws, layers.bronze(spark, folder))
    return read_events(spark, table, BRONZE_SCHEMA).select(*EVENT_COLUMNS)


def refine_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Validate bronze, keep each event's first valid arrival, write silver."""
    ws = _start(spark, "silver")
    silver = dedupe_silver(layers.bronze(spark, folder))
    table = event_table(f"{ws}/silver")
    table.overwrite(by_event_date(silver.select(*EVENT_COLUMNS)))
    return read_events(spark, table, BRONZE_SCHEMA).select(*EVENT_COLUMNS)


def minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute count, mean and p95 latency by feature and region; write gold."""
    ws = _start(spark, "gold")
    return _saved(spark, Table(f"{ws}/gold"), layers.gold(spark, folder), GOLD_COLUMNS)


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score all gold rows against their feature-region baseline; write every scored row.

    Gold is written first and scored from the stored table, so the baseline
    statistics and the scored rows read it instead of aggregating the
    events twice.
    """
    ws = _start(spark, "anomalies")
    gold_t = Table(f"{ws}/gold")
    gold_t.overwrite(layers.gold(spark, folder).select(*GOLD_COLUMNS))
    scored = anomaly_ops.detect_anomalies(gold_t.read(spark, GOLD_SCHEMA))
    return _saved(spark, Table(f"{ws}/anomalies"), scored, ANOMALY_COLUMNS)


def events_to_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch dataflow from messages to scored metrics.

    Each stage reads the table the previous stage wrote: bronze, silver,
    gold, then anomalies. Every table is replaced, so a rerun on the same
    input gives the same tables and appends nothing twice.
    """
    ws = _start(spark, "dataflow")
    bronze_t, silver_t = event_table(f"{ws}/bronze"), event_table(f"{ws}/silver")
    gold_t, anomalies_t = Table(f"{ws}/gold"), Table(f"{ws}/anomalies")
    bronze_t.overwrite(with_event_date(layers.bronze(spark, folder).select(*BRONZE_SCHEMA.fieldNames())))
    silver_t.overwrite(by_event_date(dedupe_silver(read_events(spark, bronze_t, BRONZE_SCHEMA))))
    gold_t.overwrite(metric_ops.minute_metrics(read_events(spark, silver_t, BRONZE_SCHEMA)).select(*GOLD_COLUMNS))
    anomalies_t.overwrite(anomaly_ops.detect_anomalies(gold_t.read(spark, GOLD_SCHEMA)))
    return anomalies_t.read(spark).select(*ANOMALY_COLUMNS)


def ingest_new(spark: SparkSession, messages: DataFrame, bronze: Table, progress: Table) -> int:
    """Append the messages that no earlier run took to bronze; return the run's number.

    Bronze is partitioned by ``run`` and ``event_date``. ``progress`` records, once a
    run's rows are stored, how far it read each topic partition. A run that fails before
    that has no number yet, so its repetition takes the same number and replaces its rows.
    """
    taken = progress.read_if_present(spark, "topic string, partition int, next_offset bigint, run int")
    last = 0 if taken is None else taken.agg(F.max("run")).first()[0] or 0
    run = last + 1
    slices = materialize(offset_ops.new_slices(messages, taken))
    rows = with_event_date(parse_bronze(offset_ops.in_slices(messages, slices)))
    Table(bronze.path, bronze.fmt, ("run", *bronze.partition_by)).replace_partitions(rows.withColumn("run", F.lit(run)))
    reached = slices.select("topic", "partition", "next_offset", F.lit(run).alias("run"))
    Table(progress.path, progress.fmt, ("run",)).replace_partitions(reached)
    return run


# ---------------------------------------------------------------- metrics variants


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the whole hourly table from gold, weighting minute means by events."""
    ws = _start(spark, "hourly")
    table = hourly_store.hourly_table(f"{ws}/hourly")
    hourly_store.overwrite_hourly(table, metric_ops.hourly_from_metrics(layers.gold(spark, folder)))
    return hourly_store.read_hourly(spark, table)


def hourly_rollup_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hourly table counting minute rows and averaging minute means."""
    ws = _start(spark, "hourly_unweighted")
    table = hourly_store.hourly_table(f"{ws}/hourly")
    hourly_store.overwrite_hourly(table, metric_ops.hourly_from_metrics(layers.gold(spark, folder), weighted=False))
    return hourly_store.read_hourly(spark, table)


def hourly_rollup_from_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly events and mean latency straight from silver events."""
    return metric_ops.hourly_from_events(layers.silver(spark, folder, layers.GOLD_INPUT))


def hourly_p95_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly p95 latency per feature and region from the events themselves."""
    return metric_ops.hourly_p95(layers.silver(spark, folder, layers.GOLD_INPUT))


def minute_metrics_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Minute metrics per device operating system and country."""
    return metric_ops.minute_metrics(layers.silver(spark, folder, ["os", "country"]), dims=("os", "country"))


def closed_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows of windows an append-mode stream has closed and emitted."""
    gold = materialize(layers.gold(spark, folder).select(*GOLD_COLUMNS))
    return metric_ops.closed_gold(gold)


def restate_gold(spark: SparkSession, table: Table, restated: DataFrame) -> None:
    """Replace or add the groups of ``restated`` in a gold table; other groups stay."""
    gold, new = table.read(spark, GOLD_SCHEMA).alias("g"), restated.select(*GOLD_COLUMNS).alias("n")
    same = F.col("g.window_start") == F.col("n.window_start")
    for key in ("feature", "region"):
        same = same & F.col(f"g.{key}").eqNullSafe(F.col(f"n.{key}"))
    table.overwrite(materialize(gold.join(new, same, "left_anti").unionByName(restated.select(*GOLD_COLUMNS))))


def restate_late_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the minute metrics that events arriving after their window's close belong to.

    Gold is first stored as a stream leaves it, without those events, and then repaired.
    Returns the repaired groups with their number of late events.
    """
    ws = _start(spark, "restate")
    silver = materialize(quality_ops.with_lateness(materialize(layers.silver(spark, folder, layers.GOLD_INPUT))))
    gold_t = Table(f"{ws}/gold")
    gold_t.overwrite(metric_ops.minute_metrics(silver.where(~F.col("is_late"))).select(*GOLD_COLUMNS))
    late = F.count_if(F.col("is_late")).alias("late_events")
    restated = materialize(metric_ops.windowed_metrics(silver, extra=[late]).where(F.col("late_events") > 0))
    restate_gold(spark, gold_t, restated)
    return restated.select(*GOLD_COLUMNS, "late_events")


def rollup_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and daily users and latency percentiles from the summaries stored with the minute metrics."""
    ws = _start(spark, "summaries")
    gold_t = Table(f"{ws}/gold")
    gold_t.overwrite(summarized_metrics(layers.silver(spark, folder, [*layers.GOLD_INPUT, "user_id"])))
    stored = gold_t.read(spark)
    hourly, daily = (rollup_summaries(stored, span) for span in SPANS)
    return hourly.unionByName(daily)


def stored_layers(spark: SparkSession, folder: str) -> erasure.StoredLayers:
    """Bronze, silver, gold, hourly and quarantine tables of a folder's messages in a new workspace."""
    ws = _start(spark, "layers")
    bronze_t, silver_t = _write_bronze(spark, ws, layers.bronze(spark, folder)), event_table(f"{ws}/silver")
    silver_t.overwrite(by_event_date(dedupe_silver(read_events(spark, bronze_t, BRONZE_SCHEMA))))
    gold = _saved(
        spark, Table(f"{ws}/gold"), metric_ops.minute_metrics(read_events(spark, silver_t, BRONZE_SCHEMA)), GOLD_COLUMNS
    )
    hourly = hourly_store.hourly_table(f"{ws}/hourly")
    hourly_store.overwrite_hourly(hourly, metric_ops.hourly_from_metrics(gold))
    quarantine = Table(f"{ws}/quarantine")
    quarantine.overwrite(quality_ops.quarantine(layers.messages(spark, folder)))
    return erasure.StoredLayers(bronze_t, silver_t, Table(f"{ws}/gold"), hourly, quarantine)


def erase_users(spark: SparkSession, folder: str, users: Sequence[str] = ERASED_USERS) -> DataFrame:
    """Erase users from all stored layers; return the minute metrics without their events."""
    stored = stored_layers(spark, folder)
    erasure.erase_users(spark, stored, users)
    return stored.gold.read(spark, GOLD_SCHEMA).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- backfill


def backfill_hourly_table(
    spark: SparkSession, gold: DataFrame, table: Table, start: str | datetime, end: str | datetime
) -> None:
    """Recompute every whole hour touching ``[start, end]`` of an hourly table from gold."""
    hours = metric_ops.touched_hours(start, end)
    recent = gold.where(metric_ops.in_hours(F.col("window_start"), hours))
    hourly_store.replace_hours(spark, table, metric_ops.hourly_from_metrics(recent), hours)


def _seed_hourly(spark: SparkSession, folder: str, ws: str) -> Table:
    table = hourly_store.hourly_table(f"{ws}/hourly")
    hourly_store.overwrite_hourly(table, layers.table(spark, folder, layers.HOURLY))
    return table


def backfill_hourly(
    spark: SparkSession, folder: str, start: str | datetime = BACKFILL_START, end: str | datetime = BACKFILL_END
) -> DataFrame:
    """Replace the hours touching a range in a copy of the hourly table; return the table."""
    ws = _start(spark, "backfill")
    table = _seed_hourly(spark, folder, ws)
    backfill_hourly_table(spark, layers.gold(spark, folder), table, start, end)
    return hourly_store.read_hourly(spark, table)


# ---------------------------------------------------------------- alerts


def _seed_alerts(spark: SparkSession, folder: str, ws: str) -> Table:
    table = Table(f"{ws}/alerts")
    table.overwrite(layers.table(spark, folder, layers.ALERT_LOG).select(*ALERT_COLUMNS))
    return table


def append_new_alerts(spark: SparkSession, table: Table, new_alerts: DataFrame) -> DataFrame:
    """Append alerts to ``table`` and return exactly the appended rows.

    The rows are checkpointed first (to the shared checkpoint folder), so
    the returned DataFrame no longer depends on the table it was derived
    from and an immediate rerun of the same job finds nothing new.
    """
    frozen = materialize(new_alerts.select(*ALERT_COLUMNS))
    table.append(frozen)
    return frozen


def escalate_into(spark: SparkSession, anomalies: DataFrame, table: Table, now: str | datetime | None) -> DataFrame:
    """Escalate into an alerts table; a table not written yet counts as empty."""
    return append_new_alerts(spark, table, alert_ops.escalate(anomalies, table.read_if_present(spark), now))


def replay_into(
    spark: SparkSession,
    anomalies: DataFrame,
    table: Table,
    start: str | datetime,
    end: str | datetime,
    now: str | datetime | None,
) -> DataFrame:
    return append_new_alerts(spark, table, alert_ops.replay(anomalies, table.read_if_present(spark), start, end, now))


def escalate_alerts(spark: SparkSession, folder: str, now: str | datetime | None = ESCALATION_NOW) -> DataFrame:
    """Append strong anomalies (a z-score of at least 3.5) not escalated before."""
    ws = _start(spark, "escalate")
    table = _seed_alerts(spark, folder, ws)
    return escalate_into(spark, layers.table(spark, folder, layers.ANOMALY_LOG), table, now)


def replay_alerts(
    spark: SparkSession,
    folder: str,
    start: str | datetime = REPLAY_START,
    end: str | datetime = REPLAY_END,
    now: str | datetime | None = REPLAY_NOW,
) -> DataFrame:
    """Re-emit every flagged anomaly of a range as a replayed alert, once."""
    ws = _start(spark, "replay")
    table = _seed_alerts(spark, folder, ws)
    return replay_into(spark, layers.table(spark, folder, layers.ANOMALY_LOG), table, start, end, now)


def backfill_range(
    spark: SparkSession,
    folder: str,
    start: str | datetime = RANGE_START,
    end: str | datetime = RANGE_END,
    now: str | datetime | None = RANGE_NOW,
) -> DataFrame:
    """Backfill the hours of a range and replay the range's flagged anomalies.

    Returns the new hourly table; the replayed alerts are appended to the
    alerts table. Rerunning changes neither table.
    """
    ws = _start(spark, "backfill_range")
    hourly_t = _seed_hourly(spark, folder, ws)
    alerts_t = _seed_alerts(spark, folder, ws)
    backfill_hourly_table(spark, layers.gold(spark, folder), hourly_t, start, end)
    replay_into(spark, layers.table(spark, folder, layers.ANOMALY_LOG), alerts_t, start, end, now)
    return hourly_store.read_hourly(spark, hourly_t)


def compact_alert_table(spark: SparkSession, table: Table) -> DataFrame:
    """Replace an alerts table by one row per gold row and kind, the earliest."""
    compacted = materialize(alert_ops.compact(table.read(spark)))
    table.overwrite(compacted)
    return table.read(spark).select(*ALERT_COLUMNS, "kind")


def compact_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the alerts table, removing repeated and retried copies."""
    ws = _start(spark, "compact")
    return compact_alert_table(spark, _seed_alerts(spark, folder, ws))


def anomaly_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each stored flagged anomaly as warning or critical."""
    graded = anomaly_ops.severity(layers.table(spark, folder, layers.ANOMALY_LOG).distinct())
    return graded.select("batch_id", "window_start", "window_end", "feature", "region", "top_zscore", "severity")


def anomaly_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flagged minutes joined into incidents, with their first escalation."""
    return incidents(
        layers.table(spark, folder, layers.ANOMALY_LOG), layers.table(spark, folder, layers.ALERT_LOG)
    )


# ---------------------------------------------------------------- anomaly log upkeep


def dedupe_anomaly_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Drop copies appended by retried micro-batches; store one partition per batch."""
    ws = _start(spark, "anomaly_log")
    log = layers.table(spark, folder, layers.ANOMALY_LOG)
    unique = log.dropDuplicates(["batch_id", "window_start", "feature", "region"])
    # Send each batch's rows to one task before the partitioned write, so a
    # batch gets one file instead of one per task. The write is bound by the
    # number of files, so the task count stays at the shuffle width instead
    # of being coalesced to the (small) data size.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    gathered = unique.select(*ANOMALY_LOG_COLUMNS).repartition(width, "batch_id")
    table = Table(f"{ws}/anomalies", partition_by=("batch_id",))
    table.overwrite(gathered)
    return table.read(spark, gathered.schema).select(
        *[F.col(c).cast("bigint").alias(c) if c == "batch_id" else F.col(c) for c in ANOMALY_LOG_COLUMNS]
    )


def rescore_anomaly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Re-score the stored minute metrics with the whole log as one baseline."""
    log = layers.table(spark, folder, layers.ANOMALY_LOG)
    unique = log.dropDuplicates(["batch_id", "window_start", "feature", "region"])
    gold = unique.select(*GOLD_COLUMNS, "batch_id")
    keyed = gold.where(F.col("feature").isNotNull() & F.col("region").isNotNull())
    stats = anomaly_ops.baseline_stats(keyed)
    return anomaly_ops.score_rows(keyed.join(stats, ["feature", "region"]), extra=["batch_id"])


def trailing_baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each gold row against its group's previous hour of gold rows."""
    return anomaly_ops.trailing_baseline(layers.gold(spark, folder))


# ---------------------------------------------------------------- health


def freshness_report(
    spark: SparkSession, folder: str, now: str | datetime | None = FRESHNESS_NOW, limit_minutes: float = 15
) -> DataFrame:
    """Age of the newest gold window against the limit, as healthy, stale or empty."""
    return freshness(layers.gold(spark, folder), "gold", "window_end", limit_minutes, now)


def check_freshness(
    spark: SparkSession,
    table: DataFrame,
    layer: str,
    time_col: str = "event_time",
    limit_minutes: float = 15,
    now: str | datetime | None = None,
) -> DataFrame:
    """Report a layer's freshness and raise ``StaleDataError`` unless healthy."""
    report = freshness(table, layer, time_col, limit_minutes, now)
    assert_healthy(report)
    return report


def layer_health(
    spark: SparkSession, folder: str, now: str | datetime | None = HEALTH_NOW, limit_minutes: float = 15
) -> DataFrame:
    """Freshness of bronze, silver and gold, one row each, all reported.

    Only the columns that decide the three newest times are parsed and stored: gold's
    newest window ends with the minute of silver's newest event.
    """
    configure(spark)
    bronze = materialize(layers.bronze(spark, folder, ["event_id", "event_time", "latency_ms"]))
    newest = materialize(dedupe_silver(bronze).agg(F.max("event_time").alias("event_time")))
    minute = F.timestamp_micros(F.unix_micros(epoch_bucket(F.col("event_time"), 60)) + F.lit(60_000_000))
    return health_table(
        [
            ("bronze", bronze, "event_time"),
            ("silver", newest, "event_time"),
            ("gold", newest.select(minute.alias("window_end")), "window_end"),
        ],
        limit_minutes,
        now,
    )


def stored_layer_health(
    spark: SparkSession, tables: dict[str, Table], limit_minutes: float = 15, now: str | datetime | None = None
) -> DataFrame:
    """Freshness of stored bronze, silver and gold tables, by name; only their time column is read."""
    found = []
    for name, table in tables.items():
        column = "window_end" if name == "gold" else "event_time"
        schema = GOLD_SCHEMA if name == "gold" else BRONZE_SCHEMA
        found.append((name, table.read(spark, schema), column))
    return health_table(found, limit_minutes, now)


def stored_table_health(
    spark: SparkSession, folder: str, now: str | datetime | None = STORED_HEALTH_NOW, limit_minutes: float = 15
) -> DataFrame:
    """Freshness of the stored topic copy, anomalies, alerts and hourly metrics as they are."""
    alerts = layers.table(spark, folder, layers.ALERT_LOG)
    return health_table(
        [
            (layers.MESSAGES, layers.messages(spark, folder), "timestamp"),
            (layers.ANOMALY_LOG, layers.table(spark, folder, layers.ANOMALY_LOG), "window_end"),
            (layers.ALERT_LOG, alerts.select(F.greatest("escalated_at", "replayed_at").alias("stamped_at")), "stamped_at"),
            (layers.HOURLY, layers.table(spark, folder, layers.HOURLY), "window_end"),
        ],
        limit_minutes,
        now,
    ).withColumnRenamed("layer", "table_name")


# ---------------------------------------------------------------- data quality


def event_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per event field that are right, null, missing, mistyped or undeclared."""
    return schema_report(layers.messages(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every message without a valid event, raw bytes and first reason, to quarantine."""
    ws = _start(spark, "quarantine")
    bad = quality_ops.quarantine(layers.messages(spark, folder))
    return _saved(spark, Table(f"{ws}/quarantine"), bad, ["partition", "offset", "key", "value", "reason", "timestamp"])


def _stored_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Bronze written once to a workspace and read back.

    Used where bronze feeds two branches of one plan, so that each payload
    is parsed once and the branches read the stored columns.
    """
    table = _write_bronze(spark, _start(spark, name), layers.bronze(spark, folder))
    return read_events(spark, table, BRONZE_SCHEMA)


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per arrival hour and outcome: accepted, duplicate or a reason."""
    return quality_ops.outcome_counts(_stored_bronze(spark, folder, "outcomes"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour: events, events over 10 minutes late, worst lateness."""
    return quality_ops.late_arrival_profile(layers.silver(spark, folder, []))


def late_beyond_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages 10 minutes or more behind the largest event time seen before them."""
    return quality_ops.late_beyond_watermark(_stored_bronze(spark, folder, "lateness"))


# ---------------------------------------------------------------- offsets


def ingest_lag_by_partition(spark: SparkSession, folder: str, topic: str = layers.TOPIC) -> DataFrame:
    """Per partition: end offset, committed offset and messages still to read."""
    return offset_ops.partition_lag(
        layers.messages(spark, folder), layers.table(spark, folder, layers.OFFSETS), topic
    ).select(F.col("partition").cast("int"), "end_offset", "committed_offset", "lag")


def resume_ingest_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only messages at or past the committed offsets; store the new offsets."""
    ws = _start(spark, "resume")
    offsets = layers.table(spark, folder, layers.OFFSETS)
    pending = offset_ops.pending_messages(layers.messages(spark, folder), offsets)
    bronze_t = _write_bronze(spark, ws, parse_bronze(pending))
    Table(f"{ws}/ingest_offsets").overwrite(offset_ops.advance_offsets(offsets, pending))
    stored = read_events(spark, bronze_t, BRONZE_SCHEMA)
    return stored.select(
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"), *EVENT_COLUMNS
    )


# ---------------------------------------------------------------- republish and spikes


def encode_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Silver events as keyed JSON messages, ready to publish."""
    return encode_messages(layers.silver(spark, folder))


def inject_latency_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """A spiked copy of bronze: every 25th message per partition gets a labelled spike."""
    spiked = spike_ops.inject_latency_spikes(layers.messages(spark, folder), columns=["event_id"])
    return spiked.select(
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        "event_id",
        "latency_ms",
        "injected",
    )


def spike_detection_recall(spark: SparkSession, folder: str) -> DataFrame:
    """How many injected spikes the detector catches, and its false flags."""
    needed = ["event_id", "event_time", "feature", "region"]
    return spike_ops.spike_recall(spike_ops.inject_latency_spikes(layers.messages(spark, folder), columns=needed))


# ---------------------------------------------------------------- explanations


def root_cause_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Each flagged minute anomaly with the region, feature or device slice that explains it."""
    ws = _start(spark, "root_cause")
    silver_t = event_table(f"{ws}/silver")
    dated = by_event_date(layers.silver(spark, folder, ["feature", "region", "os"]))
    silver_t.overwrite(dated)
    silver = read_events(spark, silver_t, dated.schema)
    gold = materialize(metric_ops.minute_metrics(silver).select(*GOLD_COLUMNS))
    return explain_ops.root_causes(silver, gold)


def latency_fault_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the combination of region, feature, system and app version behind the very slow events."""
    return fault_causes(materialize(slow_counts(layers.silver(spark, folder, DIMENSIONS))))


def conversion_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute windows whose checkouts and payments per page view fell far below the region's norm."""
    rates = materialize(conversion_ops.conversion_rates(layers.silver(spark, folder, ["event_type", "region"])))
    return conversion_ops.conversion_drops(rates).where(F.col("is_drop"))


# ---------------------------------------------------------------- sessions and outages


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per hour that reach page view, checkout and payment in that order."""
    steps = layers.silver(spark, folder, ["session_id", "event_type"])
    return activity_ops.session_funnel(materialize(steps.select("session_id", "event_type", "event_time")))


def visit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths through the product's features that at least 1% of all visits follow; write the visits."""
    table = Table(f"{_start(spark, 'visits')}/visits")
    table.overwrite(visits(layers.silver(spark, folder, ["user_id", "feature"])))
    return common_paths(table.read(spark, VISIT_SCHEMA))


def traffic_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of over 15 minutes of each region, feature and operating system."""
    dimensions = ["region", "feature", "os"]
    silver = layers.silver(spark, folder, dimensions)
    minutes = silver.select(epoch_bucket(F.col("event_time"), 60).alias("event_time"), *dimensions)
    minutes = materialize(minutes.distinct())
    return activity_ops.outages(activity_ops.active_minutes(minutes), minutes.agg(F.max("event_time")))


def latency_drifts(spark: SparkSession, folder: str) -> DataFrame:
    """Small but lasting rises in the mean latency of a feature and region, and when each began."""
    return find_drifts(materialize(layers.gold(spark, folder).select(*GOLD_COLUMNS)))


def returning_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of first use, the share of users still active each day after.

    Who was active is stored by day, so a new day adds its partition and reads no earlier events.
    """
    table = activity_table(f"{_start(spark, 'retention')}/active")
    events = layers.table(spark, folder, layers.EVENTS)
    # A time without zone names a UTC day as it stands.
    zoned = events.schema["ts"].dataType.typeName() == "timestamp"
    table.replace_partitions(active_users(events, utc_date(F.col("ts")) if zoned else F.col("ts").cast("date")))
    return retention(table.read(spark))


# ---------------------------------------------------------------- any event table


def flagged_anomalies(events: DataFrame, order: tuple[str, ...] = ("event_time",)) -> DataFrame:
    """Flagged minute anomalies of any table of events.

    ``events`` needs ``event_id``, ``event_time``, ``feature``, ``region``
    and ``latency_ms``. Invalid rows are dropped, each ``event_id`` keeps
    the row that is first by ``order``, and the minute metrics are scored
    with the whole table as one baseline.
    """
    from telemetra.operators.events import first_arrival, is_valid_event

    silver = first_arrival(events, order=order, valid=is_valid_event())
    gold = materialize(metric_ops.minute_metrics(silver))
    return anomaly_ops.detect_anomalies(gold).where(F.col("is_anomaly"))
