"""The command line run end to end on table paths."""

from __future__ import annotations

import pytest
from conftest import DATA_DIR

from telemetra.__main__ import main
from telemetra.session import workspace


def test_batch_commands_chain_through_tables(spark, capsys):
    base = workspace(spark, "cli")
    messages = str(DATA_DIR / "sf0.001" / "event_messages.parquet")
    steps = [
        ["ingest", "--messages", messages, "--bronze", f"{base}/bronze"],
        ["refine", "--bronze", f"{base}/bronze", "--silver", f"{base}/silver"],
        ["metrics", "--silver", f"{base}/silver", "--gold", f"{base}/gold"],
        ["detect", "--gold", f"{base}/gold", "--anomalies", f"{base}/anomalies"],
        ["hourly", "--gold", f"{base}/gold", "--hourly", f"{base}/hourly"],
        ["backfill", "--gold", f"{base}/gold", "--hourly", f"{base}/hourly", "--start", "2026-03-02T09:15:00Z", "--end", "2026-03-02T11:20:00Z"],
    ]
    for step in steps:
        assert main(step) == 0
    assert spark.read.parquet(f"{base}/gold").count() == spark.read.parquet(f"{base}/anomalies").count() + spark.read.parquet(
        f"{base}/gold"
    ).where("feature IS NULL OR region IS NULL").count()
    code = main(["healthcheck", "--table", f"{base}/gold", "--layer", "gold", "--time-column", "window_end", "--limit", "15"])
    assert code == 1
    assert "gold is stale" in capsys.readouterr().err


def test_erased_users_leave_ingested_tables(spark):
    base = workspace(spark, "cli-erase")
    messages = str(DATA_DIR / "sf0.001" / "event_messages.parquet")
    paths = {name: f"{base}/{name}" for name in ("bronze", "silver", "gold", "hourly")}

    def options(*names):
        return [part for name in names for part in (f"--{name}", paths[name])]

    assert main(["ingest", "--messages", messages, *options("bronze")]) == 0
    assert main(["refine", *options("bronze", "silver")]) == 0
    assert main(["metrics", *options("silver", "gold")]) == 0
    assert main(["hourly", *options("gold", "hourly")]) == 0
    bronze = spark.read.parquet(paths["bronze"])
    user = bronze.where("user_id IS NOT NULL").groupBy("user_id").count().orderBy("count", ascending=False).first()
    before = bronze.count()
    assert main(["erase", *options("bronze", "silver", "gold", "hourly"), "--user", user["user_id"]]) == 0
    left = spark.read.parquet(paths["bronze"])
    assert left.count() == before - user["count"] and left.columns == bronze.columns
    stored = sorted(map(repr, spark.read.parquet(paths["gold"]).collect()))
    assert main(["refine", *options("bronze", "silver")]) == 0
    assert main(["metrics", *options("silver", "gold")]) == 0
    assert stored == sorted(map(repr, spark.read.parquet(paths["gold"]).collect()))


def test_unknown_command_is_rejected():
    with pytest.raises(SystemExit):
        main(["nonsense"])


def test_first_escalation_creates_the_alerts_table(spark, capsys):
    base = workspace(spark, "cli-alerts")
    log = str(DATA_DIR / "sf0.001" / "anomaly_log.parquet")
    assert main(["escalate", "--anomalies", log, "--alerts", f"{base}/alerts", "--now", "2026-03-02T00:05:00Z"]) == 0
    first = capsys.readouterr().out
    assert main(["escalate", "--anomalies", log, "--alerts", f"{base}/alerts", "--now", "2026-03-02T00:10:00Z"]) == 0
    assert "escalated 0 alerts" in capsys.readouterr().out
    assert "escalated 0 alerts" not in first


def test_replay_then_compact(spark, capsys):
    base = workspace(spark, "cli-replay")
    log = str(DATA_DIR / "sf0.001" / "anomaly_log.parquet")
    args = ["replay", "--anomalies", log, "--alerts", f"{base}/alerts", "--start", "2026-03-01T01:00:00Z", "--end", "2026-03-01T05:00:00Z"]
    assert main([*args, "--now", "2026-03-02T00:05:00Z"]) == 0
    replayed = int(capsys.readouterr().out.split()[1])
    assert replayed > 0
    assert main([*args, "--now", "2026-03-02T00:06:00Z"]) == 0
    assert "replayed 0 alerts" in capsys.readouterr().out
    assert main(["compact", "--alerts", f"{base}/alerts"]) == 0
    assert f"kept {replayed} alerts" in capsys.readouterr().out
