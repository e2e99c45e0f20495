"""Rows that repeat, ids that are missing or shared, and columns with names in use."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, sentence, tokens

from telemetra.llm import jaccard, language, mixing, neighbours, sharding, vectors

_PICK = random.Random(9)
_A, _B, _C = (" ".join(sentence(_PICK, 60)) for _ in range(3))
#: (doc_id, text): a repeated row, a shared id, missing ids, and a near copy of the first text.
ROWS = [(1, _A), (1, _A), (2, _A + " more"), (3, _B), (3, _C), (None, _A), (None, _B), (None, None), (4, ""), (4, None), (5, _C)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", 1, None) for i, t in ROWS], SCHEMA).repartition(3).cache()


def test_near_copies(docs):
    found = Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in jaccard.jaccard_join(docs).collect())
    assert found == Counter(
        {(1, 1, 2): 2, (2, 1, 2): 1, (3, 3, 0): 1, (3, 3, 1): 1, (5, 3, 1): 1, (None, None, 0): 3, (4, 4, 0): 2}
    )


def test_each_row_is_scored_on_its_own(docs, monkeypatch):
    monkeypatch.setattr(language, "COMMON", 0)
    found = language.score(docs, language.train(docs)).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"]) for r in found) == Counter(
        (i, len(tokens(t)) + 1, len(tokens(t)) + 1) for i, t in ROWS
    )
    assert len({(r["doc_id"], r["n_tokens"], round(r["base_score"], 6)) for r in found if r["doc_id"] == 1}) == 1


def test_each_row_is_mixed_and_placed_once(docs):
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == len(ROWS) and (mixed["taken"] == mixed["size"]).all()
    placed = sharding.shard(docs, shards=3).toPandas()
    assert len(placed) == len(ROWS)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])


def test_vectors(spark):
    base, other = np.random.default_rng(3).normal(size=(2, 16)).tolist()
    rows = [(1, base, 0), (1, base, 0), (2, base, 0), (2, other, 1), (3, other, 1), (None, base, 0), (20, base, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect())
    assert found == Counter({(1, 2, 1): 2, (2, 2, 1): 1, (2, 1, 2): 1, (3, 1, 2): 1, (None, 0, None): 1, (20, 0, 20): 1})
    near = neighbours.nearest(table, table["vec_id"] == 20, k=5).orderBy("rank").collect()
    assert sorted(r["vec_id"] for r in near) == [1, 2, 3] and [r["rank"] for r in near] == [1, 2, 3]
