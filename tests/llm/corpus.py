"""Small made-up corpora for the tests of this folder."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def sentence(pick: random.Random, size: int) -> list[str]:
    parts = ["ta", "ri", "mo", "ne", "ku", "la", "so", "vi"]
    return ["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(size)]


def texts(count: int = 60, seed: int = 1) -> list[str | None]:
    """Random texts, exact and near copies of them, and odd ones."""
    pick = random.Random(seed)
    found: list[str | None] = [" ".join(sentence(pick, pick.randint(30, 90))) for _ in range(count)]
    for text in found[:10]:
        tokens = text.split()
        tokens[len(tokens) // 2] = "changed"
        found += [text, " ".join(tokens), text + " more"]
    return [*found, None, None, "", "  \n", "one", "one", "two words", "long " * 5000, "ünï cödé ▁ 日本語 \x00 end"]


def frame(spark, rows: list[str | None]):
    made = [(i, t, None, f"s{i % 3}" if i % 7 else None, 1, "kept") for i, t in enumerate(rows, 1)]
    return spark.createDataFrame(made, SCHEMA)


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
