"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

Each vector is turned by one random rotation and keeps the signs of its components as
packed bits, with two numbers for correction: its length, and how well the signs match
its direction. From these an inner product can be estimated with a known error. Only
vectors whose upper bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.groups import join_groups
from telemetra.llm.tables import read
from telemetra.llm.vectors import by_length, matrix, usable
from telemetra.session import materialize

#: Queries and candidates that one task compares at most, about.
QUERIES_AT_ONCE = 1024
CANDIDATES_AT_ONCE = 4096
#: Standard deviations of the estimate's error that the bounds leave room for.
CARE = 3.0


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    turned, upper = np.linalg.qr(np.random.default_rng(17).normal(size=(size, size)))
    return turned * np.sign(np.diag(upper))


def encode(points: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, length, match of signs and direction) of each row."""
    length = np.linalg.norm(points, axis=1)
    turned = (points / length[:, None]) @ turn
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / np.sqrt(points.shape[1])


def bounds(query: np.ndarray, bits: np.ndarray, length: np.ndarray, match: np.ndarray, turn: np.ndarray):
    """(lowest, highest) likely inner product of each query with each coded vector."""
    size = query.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    near = (query @ turn).astype(np.float32) @ signs.T * (length / match / np.sqrt(size)).astype(np.float32)
    spread = length * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(max(size - 1, 1))
    error = (CARE * np.linalg.norm(query, axis=1)[:, None] * spread[None]).astype(np.float32) + 1e-5 * np.abs(near)
    return near - error, near + error


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = np.zeros((0, 0))
    for batch in by_length(batches):
        points = matrix(batch["vector"])
        if points.shape[1] != len(turn):
            turn = rotation(points.shape[1])
        bits, length, match = encode(points, turn)
        codes = pa.array([row.tobytes() for row in bits], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, codes, pa.array(length), pa.array(match)], [*batch.schema.names, "code", "length", "match"]
        )


def _search(k: int):
    def run(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        queries, others = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
        found = []
        if len(queries) and len(others):
            query, points = matrix(queries["vector"]), matrix(others["vector"])
            ids, asked = others["id"].to_numpy(), queries["id"].to_numpy()
            bits = np.frombuffer(b"".join(others["code"].to_pylist()), np.uint8).reshape(len(others), -1)
            low, high = bounds(query, bits, others["length"].to_numpy(), others["match"].to_numpy(), rotation(query.shape[1]))
            itself = asked[:, None] == ids[None]
            low[itself] = high[itself] = -np.inf
            least = np.partition(low, -k, axis=1)[:, -k] if len(others) > k else np.full(len(query), -np.inf)
            for row, number in enumerate(asked):
                near = np.flatnonzero((high[row] >= least[row]) & ~itself[row])
                # Summed row by row, so that equal vectors get equal scores.
                score = (points[near] * query[row]).sum(1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), number), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors (vec_id, embedding) with the largest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller vec_id. A query is no neighbour of itself. Vectors that are null, zero or not
    finite, or without vec_id, take no part; rows with the same vec_id count as one, the one
    with the smallest vector. Every query meets every vector of its own length, in blocks of
    fixed size; the work grows with queries times vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = rows.filter(usable(F.col("vector")) & F.col("id").isNotNull())
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("least")).select("id", "least.*"))
    coded = rows.mapInArrow(_encoded, "id long, vector array<double>, asks boolean, code binary, length double, match double")
    coded = materialize(coded.withColumn("size", F.size("vector")))
    sizes = materialize(
        coded.groupBy("size").agg(F.count("*").alias("members"), F.count_if("asks").alias("askers")).filter("askers > 0")
        .select(
            "size", "members", F.ceil(F.col("members") / CANDIDATES_AT_ONCE).cast("int").alias("candidate_blocks"),
            F.ceil(F.col("askers") / QUERIES_AT_ONCE).cast("int").alias("query_blocks"),
        )
    )
    sized = join_groups(coded, sizes, ["size"], "members", coded.count())

    def spread(df: DataFrame, own: str, blocks: str, other: str, others: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
        return df.withColumns({own: block, other: F.explode(F.sequence(F.lit(0), F.col(others) - 1))}).drop("members", blocks, others)

    queries = spread(sized.filter("asks"), "asking", "query_blocks", "against", "candidate_blocks")
    others = spread(sized.withColumn("asks", F.lit(False)), "against", "candidate_blocks", "asking", "query_blocks")
    found = queries.unionByName(others).groupBy("size", "asking", "against").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
