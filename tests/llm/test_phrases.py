"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from telemetra.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            counts[lang or "und"].update(words[i : i + k] for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = {p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * known[p[i : i + k]]}
        scored = []
        for phrase, a in known.items():
            if phrase not in held:
                cuts = ((count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                left, right = min(cuts, key=lambda c: 2000000 * a // sum(c))
                scored.append((-2000000 * a // (left + right), 2000000 * a // (left + right), a, " ".join(phrase), left, right))
        scored.sort(key=lambda s: (-s[1], -s[2], s[3].encode()))
        n = sum(c for p, c in count.items() if len(p) == 1)
        yield from ((lang, rank, s[3], s[2], s[4], s[5], n, s[1]) for rank, s in enumerate(scored[:top], 1))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that phrases repeat; one of them is long."""
    pick = random.Random(4)
    words = ["New", "york", "été", "in", "the", "of", "x", "日本", "New york city", "of  the\tWorld"]

    def text(size):
        return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", ";!"]) for _ in range(size))

    made = [(pick.choice(["en", "de", None, "und"]), text(pick.randint(0, 60))) for _ in range(120)]
    return made + [("en", None), (None, None), ("fr", ""), ("en", text(3000)), ("en", "the of " * 400), ("de", "a b c d " * 3), ("de", "a b c d " * 3)]


@pytest.mark.parametrize("slice_bytes", [1 << 21, 300])
def test_collocations_equal_plain_counts(spark, rows, monkeypatch, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS count", "lang AS language", "2 AS w1").repartition(3)
    found = sorted(map(tuple, phrases.collocations(docs, least=5, top=60).collect()))
    assert found == sorted(expected(rows, 5, 60))


def test_few_bits_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string")
    monkeypatch.setattr(phrases, "RUN_BITS", 32768)
    assert sorted(map(tuple, phrases.collocations(docs, least=5, top=60).collect())) == sorted(expected(rows, 5, 60))


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
