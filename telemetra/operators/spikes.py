"""Controlled latency spikes, to check that the detector finds what it should.

Every ``every``-th message of each topic partition (offset 0 excluded) that
carries a metrics object gets a latency between ``low`` and
``low + spread - 1`` milliseconds. The value is a fixed function of the
offset, so the same input always gives the same spiked copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.anomaly import detect_anomalies
from telemetra.operators.events import first_arrival, flatten_event, is_valid_event, parse_messages
from telemetra.operators.metrics import windowed_metrics
from telemetra.session import materialize

# Spike placement and size: every 25th offset, 2,000 ms plus a spread of 3,001
# values stepped by the multiplier 7919.
SPIKE_EVERY = 25
SPIKE_LOW_MS = 2000
SPIKE_SPREAD = 3001
SPIKE_STEP = 7919


def inject_latency_spikes(
    messages: DataFrame,
    every: int = SPIKE_EVERY,
    low: int = SPIKE_LOW_MS,
    spread: int = SPIKE_SPREAD,
    step: int = SPIKE_STEP,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Bronze rows with provenance and an ``injected`` label, latency spiked where chosen.

    ``columns`` keeps only those event columns (``latency_ms`` always stays,
    since its object decides whether a row is spiked) and parses only their
    JSON fields.
    """
    if columns is not None:
        columns = list(dict.fromkeys([*columns, "latency_ms"]))
    parsed = parse_messages(messages, ["timestamp", "partition", "offset"], columns)
    offset = F.col("offset")
    injected = (F.pmod(offset, F.lit(every)) == 0) & (offset > 0) & F.col("event.metrics").isNotNull()
    spike = (F.lit(low) + F.pmod(offset * F.lit(step), F.lit(spread))).cast("int")
    latency = F.when(injected, spike).otherwise(F.col("event.metrics.latency_ms"))
    return parsed.select(
        *flatten_event(parsed, overrides={"latency_ms": latency}, columns=columns),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        injected.alias("injected"),
    )


def spike_recall(spiked_bronze: DataFrame) -> DataFrame:
    """One row: spiked gold groups, how many the detector flags, and false flags.

    The spiked bronze goes through silver's rules, gold and the detector over
    the whole gold table. A gold group is spiked when one of its kept silver
    rows is injected; groups with a NULL feature or region are not counted.
    The spike label rides along as one more aggregate of the gold pass, and
    gold is checkpointed so that the baseline and the scored rows read it
    once.
    """
    silver = first_arrival(spiked_bronze, valid=is_valid_event())
    gold = windowed_metrics(silver, "1 minute", extra=[F.max(F.col("injected").cast("int")).alias("spiked")])
    gold = materialize(gold)
    scored = detect_anomalies(gold, carry=["spiked"])
    spiked = F.col("spiked") == F.lit(1)
    counts = scored.agg(
        F.count(F.when(spiked, True)).alias("spiked_groups"),
        F.count(F.when(spiked & F.col("is_anomaly"), True)).alias("caught"),
        F.count(F.when(~spiked & F.col("is_anomaly"), True)).alias("false_flags"),
    )
    return counts.select(
        "spiked_groups",
        "caught",
        (F.col("spiked_groups") - F.col("caught")).alias("missed"),
        "false_flags",
        F.try_divide(F.col("caught").cast("double"), F.nullif(F.col("spiked_groups"), F.lit(0))).alias("recall"),
    )
