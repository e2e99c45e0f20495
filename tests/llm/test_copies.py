"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from corpus import frame, texts

from telemetra.llm import copies, groups

LONG = "Ein Satz, der sich wiederholt. " * 900


def expected(rows):
    found = defaultdict(list)
    for doc_id, text in rows:
        found[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    for text, members in found.items():
        members.sort(key=lambda m: m[:3])
        for place, member in enumerate(members):
            yield member[3], members[0][3], len(members), place == 0, hashlib.sha256(text.encode()).hexdigest()


def result(docs, **options):
    return sorted(map(tuple, copies.exact_copies(docs, **options).collect()), key=repr)


def test_copies_equal_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(groups, "HOT_PART", 20)
    # Made-up texts: copies that differ in white space only, and long ones that differ in one place.
    rows = texts(40) + [" a b ", "ab", "a\tb\n", None, "", " \r\x0b"] * 4 + [LONG, LONG + " ", LONG[:-3] + "x. ", "x" + LONG]
    docs = frame(spark, rows).withColumnsRenamed({"note": "row", "lang": "recipe"}).repartition(5)
    assert result(docs) == sorted(expected(enumerate(rows, 1)), key=repr)


def test_identifiers_that_clash_are_replaced(spark):
    rows = [*"abcdefg", "a"]
    docs = frame(spark, rows)
    seeds = [copies.verified_seed(docs, bits) for bits in (2, 64)]
    assert seeds[0] > 0 and seeds[1] == 0
    assert result(docs, bits=2) == result(docs)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (None, ""), (3, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = result(docs)
    assert [r[:4] for r in found] == sorted(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False), (3, 3, 1, True)], key=repr
    )
    assert result(docs.limit(0)) == []
