"""The tree of shared beginnings, and tree totals, against plain recursion."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from telemetra.llm import conversations, trees

SCHEMA = "conv_id long, turn long, role string, text string, id string, words int"


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    rebuilt, members, last = {}, defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        head = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = tuple(turns.get(conv - conv % 20, [])[:head] + own[head:])
        last[rebuilt[conv]].append(conv)
        for depth in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, found in members.items():
        ids = ",".join(map(str, sorted(last.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        yield min(found), len(node), parent, len(found), children[node], leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()


def made_up_rows():
    """Made-up chat turns: few different ones, so that beginnings are shared; one conversation is long."""
    pick = random.Random(6)
    rows = []
    for conv in [*range(0, 70), *range(80, 90), 105, 4000, 4001]:
        for turn in range(pick.randint(1, 7)):
            rows.append((conv, turn or pick.choice([0, None]), pick.choice(["user", "bot", None]), pick.choice(["hi there", "yes", "", None, "a\tb c"]), "x", 1))
    rows += [(61, turn, "user", f"turn {turn % 5}", "x", 1) for turn in range(10, 150)]
    return rows + [(None, 0, "user", "hi", "x", 1), (2000, 0, None, None, None, None)]


@pytest.mark.parametrize("stretch", [10, 3])
def test_tree_equals_plain_recursion(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH_BITS", stretch)
    rows = made_up_rows()
    found = conversations.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)


def test_no_rows(spark):
    assert conversations.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_totals_of_chains_and_bushes(spark):
    pick = random.Random(8)
    parent = [None, *range(0, 90), *(pick.randrange(91) for _ in range(60)), *([7] * 40), None]
    depth = []
    for above in parent:
        depth.append(0 if above is None else depth[above] + 1)
    total = [node + 1 for node in range(len(parent))]
    for node in reversed(range(len(parent))):
        if parent[node] is not None:
            total[parent[node]] += total[node]
    nodes = spark.createDataFrame([(n, p, d, n + 1) for n, (p, d) in enumerate(zip(parent, depth))], "id long, parent long, depth long, own long")
    assert dict(map(tuple, trees.subtree_totals(nodes, ["own"]).collect())) == dict(enumerate(total))
