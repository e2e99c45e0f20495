"""Data quality: why messages are rejected, and how late events arrive."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timeutil import epoch_bucket, seconds_between
from telemetra.operators.events import first_arrival, flatten_event, is_valid_event, parse_messages, valid_events
from telemetra.schemas import EVENT_FIELDS, PROVENANCE_COLUMNS

# Rejection reasons, in the order they are tested.
REASONS = ["unparseable", "missing_event_id", "bad_event_time", "bad_latency"]


def rejection_reason() -> Column:
    """The first reason a bronze row fails validation, or NULL for a valid row.

    ``unparseable`` when every parsed field is NULL (a NULL, empty,
    truncated or non-JSON payload, or an empty object).
    """
    nothing = None
    for name, _ in EVENT_FIELDS:
        c = F.col(name).isNull()
        nothing = c if nothing is None else nothing & c
    latency = F.col("latency_ms")
    return (
        F.when(nothing, F.lit(REASONS[0]))
        .when(F.col("event_id").isNull(), F.lit(REASONS[1]))
        .when(F.col("event_time").isNull(), F.lit(REASONS[2]))
        .when(latency.isNull() | (latency < 0), F.lit(REASONS[3]))
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message that yields no valid event, with its raw bytes and reason."""
    parsed = ingest_bronze_with_raw(messages)
    return parsed.select(
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("raw_key").alias("key"),
        F.col("raw_value").alias("value"),
        rejection_reason().alias("reason"),
        F.col("msg_timestamp").alias("timestamp"),
    ).where(F.col("reason").isNotNull())


def ingest_bronze_with_raw(messages: DataFrame) -> DataFrame:
    """Bronze rows with provenance plus the message's bytes as ``raw_key`` and ``raw_value``.

    The parsed event passes through a one-element ``explode``: filters on its fields
    stay above that step, where otherwise each would parse the payload again.
    """
    keep = ["key", "value", "timestamp", "partition", "offset"]
    parsed = parse_messages(messages, keep).select(F.explode(F.array("event")).alias("event"), *keep)
    return parsed.select(
        *flatten_event(parsed),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        parsed["key"].alias("raw_key"),
        parsed["value"].alias("raw_value"),
    )


def message_outcomes(bronze: DataFrame) -> DataFrame:
    """Each bronze row's outcome: accepted, duplicate, or its rejection reason.

    ``accepted`` marks the copy silver keeps for its ``event_id``. The kept
    copies are found with the same first-arrival aggregate as silver and
    matched back on the message coordinates, which are unique, so a hot
    ``event_id`` never concentrates in one join task.
    """
    kept = (
        first_arrival(bronze, valid=is_valid_event())
        .select("msg_partition", "msg_offset", "msg_timestamp")
        .withColumn("_kept", F.lit(True))
    )
    marked = bronze.join(kept, ["msg_partition", "msg_offset", "msg_timestamp"], "left")
    outcome = F.coalesce(
        rejection_reason(),
        F.when(F.col("_kept"), F.lit("accepted")).otherwise(F.lit("duplicate")),
    )
    return marked.withColumn("outcome", outcome).drop("_kept")


def outcome_counts(bronze: DataFrame) -> DataFrame:
    """Messages per hour of arrival and outcome.

    Computed from two partial aggregates instead of labelling each message:
    rejection reasons and valid rows per hour come from bronze, accepted rows
    per hour from the deduplicated rows (which keep their message's arrival
    time), and duplicates are the valid rows that were not accepted. Only the
    hour-sized results are joined.
    """
    hour = epoch_bucket(F.col("msg_timestamp"), 3600).alias("hour")
    by_reason = bronze.groupBy(hour, rejection_reason().alias("reason")).agg(F.count(F.lit(1)).alias("messages"))
    rejected = by_reason.where(F.col("reason").isNotNull()).select("hour", F.col("reason").alias("outcome"), "messages")
    valid = by_reason.where(F.col("reason").isNull()).select("hour", F.col("messages").alias("_valid"))
    kept = first_arrival(bronze.select("event_id", "event_time", "latency_ms", "msg_timestamp", "msg_partition", "msg_offset"), valid=is_valid_event())
    accepted = kept.groupBy(hour).agg(F.count(F.lit(1)).alias("_accepted"))
    per_hour = valid.join(accepted, "hour", "left").select(
        "hour", "_valid", F.coalesce(F.col("_accepted"), F.lit(0)).alias("_accepted")
    )
    outcomes = per_hour.select(
        "hour",
        F.explode(
            F.array(
                F.struct(F.lit("accepted").alias("outcome"), F.col("_accepted").alias("messages")),
                F.struct(F.lit("duplicate").alias("outcome"), (F.col("_valid") - F.col("_accepted")).alias("messages")),
            )
        ).alias("o"),
    ).select("hour", "o.outcome", "o.messages")
    return rejected.unionByName(outcomes.where(F.col("messages") > 0))


def late_arrival_profile(silver: DataFrame, allowance_seconds: float = 600.0) -> DataFrame:
    """Per event hour: events, events later than the allowance, and the worst lateness.

    Lateness is the arrival time of the kept copy's message minus the event
    time, in seconds; it is negative for events dated in the future.
    """
    lateness = seconds_between(F.col("msg_timestamp"), F.col("event_time"))
    return (
        silver.select(epoch_bucket(F.col("event_time"), 3600).alias("hour"), lateness.alias("_late"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_late") > F.lit(allowance_seconds), True)).alias("late_events"),
            F.max("_late").alias("max_lateness_s"),
        )
    )


def with_arrival_range(df: DataFrame, ranges: int, relative_error: float | None = None) -> DataFrame:
    """``df`` with ``_range``: a range of arrival time holding about ``1/ranges`` of the rows.

    The cut points are approximate quantiles of the arrival time, so a burst
    of traffic spreads over many ranges instead of filling one; only the
    ``ranges - 1`` cut points reach the driver. Rows are assigned by binary
    search over the cut points, so the range is a pure function of the row.
    """
    with_time = df.withColumn("_t", F.unix_micros(F.col("msg_timestamp")).cast("double"))
    probabilities = [i / ranges for i in range(1, ranges)]
    # A tenth of a range, so that ranges stay even however many there are.
    relative_error = relative_error or min(0.001, 0.1 / ranges)
    cuts = with_time.approxQuantile("_t", probabilities, relative_error) if probabilities else []
    if not cuts:
        return df.withColumn("_range", F.lit(0))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_t", outputCol="_bucket").transform(with_time)
    return bucketed.withColumn("_range", F.col("_bucket").cast("int")).drop("_t", "_bucket")


def with_largest_seen(rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """``rows`` with ``seen``: the largest event time of all earlier messages' rows.

    Messages are ordered by (timestamp, partition, offset). The running maximum is
    computed in two levels so that no task sees the whole stream: arrival time is cut
    into ``ranges`` ranges of about equal row counts (default: the shuffle width), a
    prefix maximum runs over the per-range maxima (one small row per range), and a
    running maximum runs inside each range.
    """
    width = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_arrival_range(rows, width)
    per_range = ranged.groupBy("_range").agg(F.max("event_time").alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_range.select("_range", F.max("_range_max").over(before).alias("_prior"))
    inside = Window.partitionBy("_range").orderBy(*PROVENANCE_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.max("event_time").over(inside))
        .join(F.broadcast(prior), "_range", "left")
        .withColumn("seen", F.greatest("_prior", "_inside"))
        .drop("_range", "_inside", "_prior")
    )


def late_beyond_watermark(bronze: DataFrame, lateness_minutes: int = 10, ranges: int | None = None) -> DataFrame:
    """Valid rows at least ``lateness_minutes`` behind the largest event time seen before."""
    valid = valid_events(bronze).select(*PROVENANCE_COLUMNS, "event_id", "event_time")
    return (
        with_largest_seen(valid, ranges)
        .select(
            F.col("msg_partition").alias("partition"),
            F.col("msg_offset").alias("offset"),
            "event_id",
            "event_time",
            "seen",
            seconds_between(F.col("seen"), F.col("event_time")).alias("behind_seconds"),
        )
        .where(F.col("behind_seconds") >= F.lit(lateness_minutes * 60.0))
    )


def with_lateness(silver: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """``silver`` with ``is_late``: its minute had already closed when the row arrived."""
    window_end = F.unix_micros(epoch_bucket(F.col("event_time"), 60)) + F.lit(60_000_000)
    closed = window_end <= F.unix_micros("seen") - F.lit(lateness_minutes * 60_000_000)
    return with_largest_seen(silver).withColumn("is_late", F.coalesce(closed, F.lit(False))).drop("seen")
