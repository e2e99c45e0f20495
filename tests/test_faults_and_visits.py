"""Fault causes and visit paths on small made-up events, against plain counts."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations

from conftest import utc

from telemetra.operators.faults import fault_causes, slow_counts
from telemetra.operators.visits import common_paths, visits

EVENTS = "event_time timestamp, region string, feature string, os string, app_version string, latency_ms int"
USED = "user_id string, event_id string, event_time timestamp, feature string"


def test_a_fault_in_one_combination_is_not_blamed_on_its_parts(spark):
    pick = random.Random(3)
    rows = []
    for i in range(4000):
        region, feature, system = pick.choice(["NA", "EU", None]), pick.choice(["search", "cart"]), pick.choice(["ios", "web"])
        faulty = (region, feature, system) == ("EU", "cart", "ios") and i % 2 == 0
        slow = faulty and pick.random() < 0.6 or pick.random() < 0.01
        rows.append((utc(2026, 3, 2, 10 + i % 2), region, feature, system, f"1.{i % 3}", 2000 if slow else 1999))
    found = fault_causes(slow_counts(spark.createDataFrame(rows, EVENTS))).collect()
    first = [r for r in found if r["hour"] == utc(2026, 3, 2, 10)]
    assert [(r["region"], r["feature"], r["os"], r["app_version"]) for r in first] == [("EU", "cart", "ios", None)]
    inside = [r for r in rows if r[0].hour == 10 and r[1:4] == ("EU", "cart", "ios")]
    assert (first[0]["events"], first[0]["slow_events"]) == (len(inside), sum(r[5] >= 2000 for r in inside))


def test_faults_without_contrast_give_no_row(spark):
    for latency in (10, 5000):
        same = spark.createDataFrame([(utc(2026, 3, 2, 10), "EU", "cart", "ios", "1", latency)] * 9, EVENTS)
        assert fault_causes(slow_counts(same)).count() == 0
    assert fault_causes(slow_counts(spark.createDataFrame([], EVENTS))).count() == 0


def _plain_visits(rows):
    found, last = [], {}
    for user, _, time, feature in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[2], r[1])):
        if user not in last or time - last[user][2] > timedelta(minutes=30):
            last[user] = [user, time, time, 0, []]
            found.append(last[user])
        visit = last[user]
        visit[2], visit[3] = time, visit[3] + 1
        if feature is not None and visit[4][-1:] != [feature]:
            visit[4].append(feature)
    return found


def _follows(steps, path):
    rest = iter(steps)
    return all(step in rest for step in path)


def test_visits_and_paths_equal_plain_ones(spark):
    pick = random.Random(8)
    gaps = [0, 1, 5, 29, 30, 31, 95, 400]
    rows = []
    for user in ["a", "b", "c", None, "d"]:
        time = utc(2026, 3, 2)
        for i in range(120):
            time += timedelta(minutes=pick.choice(gaps))
            rows.append((user, f"{user}{i:03}", time, pick.choice(["home", "cart", "pay", None])))
    pick.shuffle(rows)
    found = visits(spark.createDataFrame(rows, USED))
    want = _plain_visits(rows)
    assert sorted(map(list, found.collect())) == sorted(want)

    paths = {tuple(r["path"]): (r["visits"], r["share"]) for r in common_paths(found, 0.1).collect()}
    distinct = {p for *_, steps in want for size in range(2, 6) for p in combinations(steps, size)}
    counts = {p: sum(_follows(steps, p) for *_, steps in want) for p in distinct}
    expected = {p: (n, n / len(want)) for p, n in counts.items() if 10 * n >= len(want)}
    assert {p: v for p, v in paths.items() if len(p) < 6} == expected
    assert common_paths(visits(spark.createDataFrame([], USED))).count() == 0
