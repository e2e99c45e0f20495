"""Embedding near-duplicates by trees of random hyperplanes.

Each hyperplane of a tree halves the directions that vectors can have, so a leaf holds
vectors of similar direction. How often a near pair is parted depends on its angle alone,
not on the data; as many trees are grown as it takes to bring nearly every near pair
together in one. A vector stands once in each tree. Vectors are compared exactly within
the leaves, large ones block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.blocks import LINKS, LINKS_DDL, deal, joined_up, links_table, sides, smallest_ids
from telemetra.llm.tables import numbered, read
from telemetra.session import materialize

#: Vectors of one leaf are compared in blocks of about this many.
BLOCK = 1024
#: Depths that a tree can have; without any hyperplane all vectors are compared.
DEPTHS = range(0, 25, 2)
#: Largest chance that a pair just close enough is together in no tree.
MISSED = 1e-5
#: Cost of dealing out a vector and of a leaf, in comparisons of two vectors.
VECTOR_COST, LEAF_COST = 300, 50_000


def usable(vector: Column) -> Column:
    """True for vectors with finite components, one of them not zero at least."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """Vectors of equal length as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches whose vectors have the same length."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in pc.unique(lengths):
            yield batch.filter(pc.equal(lengths, length))


def _sides(trees: int):
    """Rows (id, part) with ``codes``: for each tree, on which side of its hyperplanes the vector lies, a bit each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth, planes = DEPTHS[-1], {}
        for batch in by_length(batches):
            points = matrix(batch["vector"])
            size = points.shape[1]
            if size not in planes:
                planes = {size: [np.random.default_rng([11, tree]).normal(size=(size, depth)) for tree in range(trees)]}
            # Scaled first, so that very large or small vectors keep their direction.
            points /= np.abs(points).max(1)[:, None]
            codes = np.stack([(points @ tree > 0) @ (1 << np.arange(depth)) for tree in planes[size]], 1).astype(np.int32)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * trees)
            lists = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], lists], ["id", "part", "codes"])

    return run


def part_of(label: Column, vector: Column) -> Column:
    """One number for a label and a length of vectors; only vectors of one part are compared."""
    return F.shiftleft(label.cast("long"), 32) + F.size(vector)


def trees_needed(depth: int, closeness: float) -> int:
    """Trees of ``depth`` that together part a pair with cosine ``closeness`` with a chance of at most ``MISSED``."""
    together = (1 - np.arccos(closeness) / np.pi) ** depth
    return 1 if together >= 1 else int(np.ceil(np.log(MISSED) / np.log1p(-together)))


def forests(points: DataFrame, closeness: float) -> DataFrame:
    """(part, mask, trees) of the cheapest forest for each ``part`` of ``points`` (id, part, vector).

    ``mask`` has a bit for each level. The leaves of one tree, cut off at every depth, are
    counted over all points.
    """
    sides = points.select("id", "part", "vector").mapInArrow(_sides(1), "id long, part long, codes array<int>")
    depths = F.array(*[F.struct(F.lit(d).alias("depth"), F.lit((1 << d) - 1).alias("mask"), F.lit(trees_needed(d, closeness)).alias("trees")) for d in DEPTHS])
    leaves = (
        sides.select("part", F.col("codes")[0].alias("code"), F.inline(depths))
        .groupBy("part", "depth", "mask", "trees", F.col("code").bitwiseAND(F.col("mask")).alias("leaf"))
        .agg(F.count("*").cast("double").alias("held"))
    )
    cost = F.sum(F.col("held") * (F.col("held") + VECTOR_COST) + LEAF_COST) * F.col("trees")
    return leaves.groupBy("part", "depth", "mask", "trees").agg(cost.alias("cost")).groupBy("part").agg(
        F.min_by(F.struct("mask", "trees"), F.struct("cost", "depth")).alias("forest")
    ).select("part", "forest.*")


def leaves(points: DataFrame, closeness: float) -> DataFrame:
    """(id, part, tree, code, codes): each point in its leaf ``code`` of every tree of its part.

    ``codes`` has its leaves in all trees.
    """
    grown = materialize(forests(points, closeness))
    most = grown.agg(F.max("trees")).first()[0]
    sides = points.select("id", "part", "vector").mapInArrow(_sides(most), "id long, part long, codes array<int>")
    codes = F.transform(F.slice("codes", 1, F.col("trees")), lambda code: code.bitwiseAND(F.col("mask")))
    return sides.join(grown, "part").select("id", "part", codes.alias("codes")).select(
        "id", "part", "codes", F.posexplode("codes").alias("tree", "code")
    )


def _compare(closeness: float):
    def run(group: pa.Table) -> pa.Table:
        left, right = sides(group)
        if not len(left) or not len(right):
            return LINKS.empty_table()
        points = matrix(group["vector"])
        points /= np.abs(points).max(1)[:, None]
        points /= np.linalg.norm(points, axis=1)[:, None]
        linked = points[left] @ points[right].T >= closeness
        # A pair that is together in several trees counts in the first of them.
        codes = matrix(group["codes"], np.int32)
        for earlier in codes[:, : group["tree"][0].as_py()].T:
            linked &= earlier[left][:, None] != earlier[right][None]
        return links_table(group["id"].to_numpy(), group["copies"].to_numpy(), left, right, linked)

    return run


def near_vectors(vectors: DataFrame, closeness: float = 0.98) -> DataFrame:
    """One row per vector (vec_id, embedding, label): its near-duplicates of the same label.

    Returns ``vec_id``, ``n_links`` (other vectors with cosine ``closeness`` or more),
    ``component_id`` (smallest vec_id reachable over links) and ``kept`` (that is its own).
    A vector that is null, zero or not finite, or has a null label or vec_id, links with
    nothing. Vectors of different lengths are not compared. Equal vectors are compared once; a
    row that repeats another one is a copy like any other.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable(vector) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), vector).alias("vector"), part_of(F.col("label").cast("int"), vector).alias("part"))
    if rows.filter("vector IS NOT NULL").isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rows = materialize(rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")}))
    distinct = numbered(
        rows.filter("vector IS NOT NULL").groupBy("part", "h1", "h2")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "node",
    )
    points = distinct.drop("id").withColumnRenamed("node", "id")
    leaf = ["part", "tree", "code"]
    held = materialize(leaves(points, closeness))
    sizes = held.groupBy(*leaf).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    full = held.join(sizes, leaf).join(points.select("id", "copies", "vector"), "id")
    links = materialize(deal(full).groupBy(*leaf, "low", "high").applyInArrow(_compare(closeness), LINKS_DDL))
    counted = links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    found = materialize(
        distinct.drop("vector").join(counted, "node", "left").join(smallest_ids(joined_up(links), distinct), "node", "left")
        .select("part", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "id").alias("component"))
    )
    known = rows.withColumn("part", F.when(F.col("vector").isNotNull(), F.col("part"))).drop("vector")
    component = F.coalesce("component", "vec_id")
    return known.join(found, ["part", "h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, within their labels."""
    return near_vectors(read(spark, folder, "embeddings"))
