"""Comparing all rows of a group with each other, block by block.

A group is dealt into blocks by a hash, and each task gets one pair of blocks, so its
memory does not grow with the group. A task tells the links it found as one row per
member: how many, and the smallest id reached. No row per pair is written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.session import materialize

LINKS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("reached", pa.int64())])
LINKS_DDL = "id long, links long, reached long"


def deal(rows: DataFrame) -> DataFrame:
    """``rows`` (id, blocks, ...) once for each pair of blocks, as ``block``, ``low``, ``high``."""
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "blocks")
    )


def sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the lower and of the higher block; the same ones for a block with itself."""
    block = group["block"].to_numpy()
    return np.flatnonzero(block == group["low"][0].as_py()), np.flatnonzero(block == group["high"][0].as_py())


def links_table(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> pa.Table:
    """The links of a pair of blocks; ``linked`` tells for each left and right row if they link.

    ``copies`` is how many rows of the source each row stands for.
    """
    linked = linked & (ids[left][:, None] != ids[right][None])
    links = np.zeros(len(ids), np.int64)
    links[left] += linked @ copies[right]
    if len(left) != len(right) or (left != right).any():
        links[right] += linked.T @ copies[left]
    reached, far = ids.copy(), np.iinfo(np.int64).max
    while len(left) and len(right):
        before = reached.copy()
        np.minimum.at(reached, left, np.where(linked, reached[right][None], far).min(1))
        np.minimum.at(reached, right, np.where(linked, reached[left][:, None], far).min(0))
        if (before == reached).all():
            break
    held = links > 0
    return pa.table([ids[held], links[held], reached[held]], schema=LINKS)


def joined_up(links: DataFrame) -> DataFrame:
    """(id, component) over all links that the tasks have told."""
    own = links.select(F.col("reached").alias("id"), F.col("reached").alias("group"))
    return components(links.select("id", F.col("reached").alias("group")).union(own))


def smallest_ids(joined: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, smallest): the smallest ``id`` that the nodes of each node's component have.

    ``joined`` has the component of each linked node, ``nodes`` the ``id`` of each ``node``.
    """
    member = materialize(joined.withColumnRenamed("id", "node").join(nodes.select("node", "id"), "node"))
    least = member.groupBy("component").agg(F.min("id").alias("smallest"))
    return member.join(least, "component").select("node", "smallest")
