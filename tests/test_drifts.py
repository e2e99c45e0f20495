"""Lasting rises in latency against the sum worked out minute by minute."""

from __future__ import annotations

import random
from datetime import timedelta
from statistics import mean, stdev

from conftest import utc

from telemetra.operators.drifts import latency_drifts
from telemetra.schemas import GOLD_SCHEMA

BASE = utc(2026, 3, 2)


def _expected(series):
    level, spread = mean(v for _, v in series), stdev(v for _, v in series)
    total, stretch, found = 0.0, [], []
    for minute, value in [*series, (None, float("-inf"))]:
        total = max(0.0, total + min((value - level) / spread, 3) - 0.5)
        if total > 0:
            stretch.append((minute, total))
            continue
        if stretch and max(s for _, s in stretch) > 5:
            peak = max(s for _, s in stretch)
            over = next(m for m, s in stretch if s > 5)
            found.append((stretch[0][0], over + 1, next(m for m, s in stretch if s == peak) + 1, round(peak, 9)))
        stretch = []
    return found


def test_drifts_equal_the_running_sum(spark):
    pick = random.Random(3)
    # A small rise from minute 100 to 160, one high spike, and minutes without events.
    series = [(m, 100 + pick.gauss(0, 10) + (20 if 100 <= m < 160 else 0) + (100 if m == 30 else 0)) for m in range(300) if m % 17]
    rows = [(BASE + timedelta(minutes=m), BASE + timedelta(minutes=m + 1), "f", "NA", 1, v, 1) for m, v in series]
    rows += [(r[0], r[1], "flat", "NA", 1, 5.0, 1) for r in rows] + [(r[0], r[1], None, "NA", 1, r[5], 1) for r in rows]
    found = latency_drifts(spark.createDataFrame(rows, GOLD_SCHEMA)).orderBy("drift_start").collect()
    minutes = [tuple(int((r[c] - BASE).total_seconds() / 60) for c in ("drift_start", "detected_at", "drift_end")) + (round(r["peak"], 9),) for r in found]
    assert _expected(series) and minutes == _expected(series) and {r["feature"] for r in found} == {"f"}
