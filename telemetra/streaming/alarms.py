"""Alarms for series that fall silent, raised while nothing arrives.

Each region, feature and operating system is a series. A message keeps its series alive
until a while after its event. State holds only how long each series lives; a timer raises
the alarm when that time has passed. Time passes with the messages of all series and with a
clock stream, so alarms are due even when the whole topic is silent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from telemetra.operators.events import ingest_bronze, is_valid_event
from telemetra.sources.tables import Table
from telemetra.streaming import stages

DIMENSIONS = ("region", "feature", "os")
SILENCE_MINUTES = 15
ALARMS = "dimension string, value string, silent_since timestamp, raised_at timestamp"

#: The series whose spans only move the time on.
CLOCK = "clock"


def _merge_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join spans of a series that overlap or touch, so that a busy series sends few rows."""
    for batch in batches:
        batch = batch.sort_values(["dimension", "value", "begin"], ignore_index=True)
        series = [batch["dimension"], batch["value"]]
        reached = batch.groupby(series)["until"].cummax().groupby(series).shift()
        run = (reached.isna() | (batch["begin"] > reached)).cumsum()
        yield batch.groupby(run).agg({"dimension": "first", "value": "first", "begin": "min", "until": "max", "seen": "max"})


def live_spans(messages: DataFrame, clock: DataFrame, dimensions: Sequence[str] = DIMENSIONS, silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Spans (``begin`` to ``until``, microseconds) in which messages keep their series alive.

    ``seen`` is the time of the latest message of a span. A message counts when its event is
    valid and less than ``silence_minutes`` old; every message moves the clock.
    """
    silence = silence_minutes * 60_000_000
    events = ingest_bronze(messages, columns=["event_id", "event_time", "latency_ms", *dimensions])
    begin, until = F.unix_micros("msg_timestamp"), F.unix_micros("event_time") + silence
    fresh = F.coalesce(is_valid_event() & (until > begin), F.lit(False))
    series = [F.struct(F.lit(d).alias("dimension"), F.when(fresh, F.col(d)).alias("value")) for d in dimensions]
    ticking = F.struct(F.lit(CLOCK).alias("dimension"), F.lit("").alias("value"))
    spans = events.select(F.explode(F.array(*series, ticking)).alias("s"), begin.alias("begin"), until.alias("until"), F.col("msg_timestamp").alias("seen"))
    spans = spans.where("s.value IS NOT NULL").select("s.*", "begin", F.coalesce("until", "begin").alias("until"), "seen")
    ticks = clock.select(ticking.alias("s"), F.unix_micros("timestamp").alias("begin"), F.col("timestamp").alias("seen"))
    spans = spans.unionByName(ticks.select("s.*", "begin", F.col("begin").alias("until"), "seen"))
    return spans.mapInPandas(_merge_spans, spans.schema)


class SilenceWatch(StatefulProcessor):
    """Keeps until when a series lives, and raises an alarm once that time has passed."""

    def __init__(self, silence_minutes: int = SILENCE_MINUTES) -> None:
        self.silence = pd.Timedelta(minutes=silence_minutes)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.alive = handle.getValueState("alive", T.StructType([T.StructField("until", T.LongType())]))

    def _alarm(self, key: tuple, until: int) -> Row:
        raised = pd.Timestamp(until, unit="us", tz="UTC")
        return Row(dimension=key[0], value=key[1], silent_since=(raised - self.silence).to_pydatetime(), raised_at=raised.to_pydatetime())

    def handleInputRows(self, key, rows, timerValues):
        if key[0] == CLOCK:
            return
        before = self.alive.get()[0] if self.alive.exists() else None
        until = before
        for begin, end in sorted((row["begin"], row["until"]) for row in rows):
            if until is not None and begin > until:
                yield self._alarm(key, until)
                until = None
            until = end if until is None else max(until, end)
        if until != before:
            self.alive.update((until,))
            # Timers count milliseconds; this one is due after the last instant of life.
            self.handle.registerTimer(until // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        # Timers of earlier ends are left to expire and do nothing.
        if self.alive.exists():
            until = self.alive.get()[0]
            if until < expiredTimerInfo.getExpiryTimeInMs() * 1000:
                self.alive.clear()
                yield self._alarm(key, until)

    def close(self) -> None:
        pass


def outage_alarms(messages: DataFrame, clock: DataFrame, silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One row per silence: the series, since when it is silent, and when the alarm was due.

    ``messages`` and ``clock`` (a stream with a ``timestamp``) are streams in order of time.
    However they are cut into micro-batches, the alarms are the same.
    """
    # A second of patience keeps messages of the very instant that the time has reached.
    spans = live_spans(messages, clock, silence_minutes=silence_minutes).withWatermark("seen", "1 second")
    return spans.groupBy("dimension", "value").transformWithState(
        SilenceWatch(silence_minutes), outputStructType=ALARMS, outputMode="Append", timeMode="EventTime"
    )


def wall_clock(spark: SparkSession) -> DataFrame:
    """A clock that ticks once a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


def start_alarms(messages: DataFrame, clock: DataFrame, alarms: Table, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append alarms to their own table; a restart goes on from the checkpoint and repeats none."""
    stages.configure_state(messages.sparkSession)
    return stages.append_query(outage_alarms(messages, clock), alarms, checkpoint, trigger)
