"""Command line: run one pipeline job on table paths.

    python -m telemetra ingest --messages PATH --bronze PATH [--progress PATH]
    python -m telemetra refine --bronze PATH --silver PATH
    python -m telemetra metrics --silver PATH --gold PATH
    python -m telemetra restate --silver PATH --gold PATH [--since ISO]
    python -m telemetra detect --gold PATH --anomalies PATH
    python -m telemetra hourly --gold PATH --hourly PATH [--unweighted]
    python -m telemetra backfill --gold PATH --hourly PATH --start ISO --end ISO
        [--anomalies PATH --alerts PATH]
    python -m telemetra escalate --anomalies PATH --alerts PATH [--now ISO]
    python -m telemetra replay --anomalies PATH --alerts PATH --start ISO --end ISO [--now ISO]
    python -m telemetra compact --alerts PATH
    python -m telemetra erase --bronze PATH --silver PATH --gold PATH --hourly PATH --user ID
        [--user ID ...] [--quarantine PATH]
    python -m telemetra healthcheck --table PATH --layer NAME [--time-column COL] [--limit MIN]
    python -m telemetra layers [--bronze PATH] [--silver PATH] [--gold PATH] [--limit MIN]
    python -m telemetra stream --base PATH (--messages PATH | --servers HOSTS --topic NAME)

Submit it with ``spark-submit -m telemetra`` or run it where a session can
be created; ``--format`` selects the table format (Parquet by default).
``restate`` corrects gold for late events, also while a stream writes it; all commands
that read gold see the corrections. ``ingest`` appends only messages that no earlier run took, as recorded in the progress
table (by default beside bronze). ``healthcheck`` exits with status 1 when the layer is
empty or stale; ``layers`` reports all given layers first and then does the same.
"""

from __future__ import annotations

import argparse
import sys

from telemetra.operators import anomaly as anomaly_ops
from telemetra.operators import metrics as metric_ops
from telemetra.operators.events import refine_silver
from telemetra.operators.health import StaleDataError
from telemetra.plans import hourly as hourly_store
from telemetra.plans import jobs
from telemetra.plans.corrections import correct_gold, read_gold
from telemetra.plans.erasure import StoredLayers, erase_users
from telemetra.schemas import BRONZE_SCHEMA, GOLD_COLUMNS
from telemetra.session import build_session, configure
from telemetra.sources.tables import Table, by_event_date, event_table, read_events
from telemetra.sources.topic import read_message_table, read_topic_stream, stream_message_table
from telemetra.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="telemetra", description="Product-telemetry pipeline jobs on Spark.")
    p.add_argument("--format", default="parquet", help="table format of every table")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, *paths, **flags):
        cmd = sub.add_parser(name)
        for path in paths:
            cmd.add_argument(f"--{path}", required=True)
        for flag, kwargs in flags.items():
            cmd.add_argument(f"--{flag.replace('_', '-')}", **kwargs)
        return cmd

    add("ingest", "messages", "bronze", progress={})
    add("refine", "bronze", "silver")
    add("metrics", "silver", "gold")
    add("restate", "silver", "gold", since={})
    add("detect", "gold", "anomalies")
    add("hourly", "gold", "hourly", unweighted={"action": "store_true"})
    add("backfill", "gold", "hourly", "start", "end", anomalies={}, alerts={}, now={})
    add("escalate", "anomalies", "alerts", now={})
    add("replay", "anomalies", "alerts", "start", "end", now={})
    add("compact", "alerts")
    add("erase", "bronze", "silver", "gold", "hourly", user={"action": "append", "required": True}, quarantine={})
    add("healthcheck", "table", "layer", time_column={"default": "event_time"}, limit={"type": float, "default": 15.0})
    add("layers", bronze={}, silver={}, gold={}, limit={"type": float, "default": 15.0})
    add("stream", "base", messages={}, servers={}, topic={}, trigger_seconds={"type": int, "default": 30})
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(build_session(f"telemetra-{args.command}"))
    fmt = args.format

    def table(path: str, partition_by: tuple[str, ...] = ()) -> Table:
        return Table(path, fmt, partition_by)

    if args.command == "ingest":
        progress = table(args.progress or f"{args.bronze.rstrip('/')}_progress")
        run = jobs.ingest_new(spark, read_message_table(spark, args.messages), event_table(args.bronze, fmt), progress)
        print(f"ingest run {run} done")
    elif args.command == "refine":
        bronze = read_events(spark, event_table(args.bronze, fmt), BRONZE_SCHEMA)
        event_table(args.silver, fmt).overwrite(by_event_date(refine_silver(bronze)))
    elif args.command == "metrics":
        silver = read_events(spark, event_table(args.silver, fmt), BRONZE_SCHEMA)
        table(args.gold).overwrite(metric_ops.minute_metrics(silver).select(*GOLD_COLUMNS))
    elif args.command == "restate":
        silver = read_events(spark, event_table(args.silver, fmt), BRONZE_SCHEMA)
        print(f"corrected {correct_gold(spark, silver, table(args.gold), args.since)} minute rows")
    elif args.command == "detect":
        table(args.anomalies).overwrite(anomaly_ops.detect_anomalies(read_gold(spark, table(args.gold))))
    elif args.command == "hourly":
        gold = read_gold(spark, table(args.gold))
        rollup = metric_ops.hourly_from_metrics(gold, weighted=not args.unweighted)
        hourly_store.overwrite_hourly(hourly_store.hourly_table(args.hourly, fmt), rollup)
    elif args.command == "backfill":
        gold = read_gold(spark, table(args.gold))
        jobs.backfill_hourly_table(spark, gold, hourly_store.hourly_table(args.hourly, fmt), args.start, args.end)
        if args.anomalies and args.alerts:
            anomalies = table(args.anomalies).read(spark)
            jobs.replay_into(spark, anomalies, table(args.alerts), args.start, args.end, args.now)
    elif args.command == "escalate":
        alerts = jobs.escalate_into(spark, table(args.anomalies).read(spark), table(args.alerts), args.now)
        print(f"escalated {alerts.count()} alerts")
    elif args.command == "replay":
        anomalies = table(args.anomalies).read(spark)
        alerts = jobs.replay_into(spark, anomalies, table(args.alerts), args.start, args.end, args.now)
        print(f"replayed {alerts.count()} alerts")
    elif args.command == "compact":
        print(f"kept {jobs.compact_alert_table(spark, table(args.alerts)).count()} alerts")
    elif args.command == "erase":
        bronze = table(args.bronze, ("run", *event_table(args.bronze).partition_by))
        quarantine = table(args.quarantine) if args.quarantine else None
        stored = StoredLayers(
            bronze, event_table(args.silver, fmt), table(args.gold), hourly_store.hourly_table(args.hourly, fmt), quarantine
        )
        erase_users(spark, stored, args.user)
    elif args.command == "healthcheck":
        try:
            report = jobs.check_freshness(spark, table(args.table).read(spark), args.layer, args.time_column, args.limit)
        except StaleDataError as err:
            print(f"unhealthy: {err}", file=sys.stderr)
            return 1
        row = report.collect()[0]
        print(f"{row['layer']} healthy, newest row {row['age_minutes']:.1f} minutes old")
    elif args.command == "layers":
        paths = {"bronze": args.bronze, "silver": args.silver, "gold": args.gold}
        given = {name: table(path) for name, path in paths.items() if path}
        report = jobs.stored_layer_health(spark, given, args.limit).collect()
        for row in report:
            age = "" if row["age_minutes"] is None else f", newest row {row['age_minutes']:.1f} minutes old"
            print(f"{row['layer']} {row['status']}{age}")
        return int(any(row["status"] != "healthy" for row in report))
    elif args.command == "stream":
        if args.messages:
            messages = stream_message_table(spark, args.messages)
        else:
            messages = read_topic_stream(spark, args.servers, args.topic)
        queries = streams.start_pipeline(spark, messages, args.base, args.trigger_seconds)
        spark.streams.awaitAnyTermination()
        for q in queries:
            if q.exception():
                raise q.exception()
    return 0


if __name__ == "__main__":
    sys.exit(main())
