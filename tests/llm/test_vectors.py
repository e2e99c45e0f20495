"""Vector operators against full comparisons on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import neighbours, vectors


@pytest.fixture(scope="module")
def points():
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(40, 32))
    rows = np.concatenate([centres, centres + 0.05 * pick.normal(size=(40, 32)), pick.normal(size=(900, 32)), centres[:5], centres[:1] + 0.02 * pick.normal(size=(300, 32))])
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [(i, [float(x) for x in p], i % 2, "kept") for i, p in enumerate(points)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [], [1.0]]
    rows += [(10_000 + 20 * i, p, 1, None) for i, p in enumerate(odd)] + [(20_001, rows[0][1], None, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, note string").cache()


def test_forest_finds_every_near_pair(table, points):
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    label = np.arange(len(points)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    smallest = np.arange(len(points))
    for _ in range(20):
        smallest = np.where(linked, smallest[None], len(points)).min(1)
    found = vectors.near_vectors(table).toPandas().set_index("vec_id")
    assert len(found) == table.count()
    mine = found.loc[range(len(points))]
    assert (mine["n_links"] == linked.sum(1) - 1).all()
    assert (mine["component_id"] == smallest).all()
    assert (found[found.index >= 10_000]["n_links"] == 0).all() and found[found.index >= 10_000]["kept"].all()


def test_neighbours_match_a_full_search(table, points):
    found = neighbours.nearest(table, table["vec_id"] % 20 == 0, k=10).toPandas()
    full = points.astype(float)
    queries = [i for i in range(len(points)) if i % 20 == 0]
    assert set(found["query_id"]) == set(queries)
    hits = 0
    for query in queries:
        mine = found[found["query_id"] == query].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11)) and query not in set(mine["vec_id"])
        others = mine[mine["vec_id"] < 10_000]
        assert others["score"].to_numpy() == pytest.approx((full[others["vec_id"]] * full[query]).sum(1))
        score = (full * full[query]).sum(1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(score)), -score))[:10]) & set(mine["vec_id"]))
    assert hits >= 0.95 * 10 * len(queries)


def test_vectors_are_compared_within_their_length(spark):
    pick = np.random.default_rng(9)
    rows = []
    for start, size, count in ((0, 16, 400), (1000, 24, 60), (2000, 1, 2)):
        for i, point in enumerate(pick.normal(size=(count // 2, size))):
            rows += [(start + 2 * i, point.tolist(), 1), (start + 2 * i + 1, (2 * point).tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    near = vectors.near_vectors(table).toPandas()
    assert len(near) == len(rows) and (near["component_id"] == near["vec_id"] // 2 * 2).all() and (near["n_links"] == 1).all()

    found = neighbours.nearest(table, table["vec_id"] % 20 == 0, k=5).toPandas()
    points = {i: np.array(p) for i, p, _ in rows}
    for query in (i for i in points if i % 20 == 0):
        scores = {i: points[i] @ points[query] for i, p in points.items() if i != query and len(p) == len(points[query])}
        mine = found[found["query_id"] == query].sort_values("rank")
        assert list(mine["vec_id"]) == sorted(scores, key=lambda i: (-scores[i], i))[:5]


def test_empty_tables(table):
    none = table.filter("vec_id < 0")
    assert vectors.near_vectors(none).count() == 0
    assert neighbours.nearest(none, none["vec_id"] % 20 == 0).count() == 0


def test_vectors_stand_once_in_each_tree(spark, monkeypatch):
    # So cheap a leaf makes trees deep on a small table.
    monkeypatch.setattr(vectors, "LEAF_COST", 0)
    monkeypatch.setattr(vectors, "VECTOR_COST", 1)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(1500, 16))
    rows = np.concatenate([centres, centres + 0.15 * pick.normal(size=centres.shape)])
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    points = table.select(F.col("vec_id").alias("id"), F.lit(1).cast("long").alias("part"), F.col("embedding").alias("vector"))
    forest = vectors.forests(points, 0.98).first()
    assert forest["mask"] > 0 and vectors.leaves(points, 0.98).count() == len(rows) * forest["trees"]

    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    found = vectors.near_vectors(table).toPandas().set_index("vec_id").loc[range(len(rows))]
    assert links.sum() > 1000 and (found["n_links"] == links).all()
