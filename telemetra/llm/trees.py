"""Totals of all subtrees of a forest by parallel tree contraction, as Spark joins.

Each round rakes all leaves, whose totals are then known, into their parents, and takes
nodes out of unary chains, about every other one. So the rounds grow with the logarithm of
the number of nodes, also where the tree is one long chain. The nodes taken out of chains
get their totals afterwards, the last ones first, from the child they were joined to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import stored


def _plus(name: str) -> str:
    return f"plus_{name}"


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the node and all nodes below it.

    ``nodes`` has a unique ``id``, the ``parent`` (null for a root), the ``depth`` (0 for a
    root, else one more than the parent's) and the values, none of them null. Parents may have any number of
    children, and these are only ever counted and summed.
    """
    live = stored(nodes.select("id", "parent", "depth", *values, *(F.lit(0).cast("long").alias(_plus(v)) for v in values)))
    # One bit of the depth picks the chain nodes to take out, another one in each round.
    bits = max(1, (live.agg(F.max("depth")).first()[0] or 0).bit_length())
    raked, chained = [], []
    while live.limit(1).count():
        picked: Column = (F.col("children") == 1) & F.col("parent").isNotNull() & (F.shiftright("depth", len(raked) % bits).bitwiseAND(1) == 1)
        children = live.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("children"), F.min("id").alias("child"))
        state = live.join(children, "id", "left").withColumn("children", F.coalesce("children", F.lit(0)))
        state = stored(state.withColumn("picked", picked))
        leaves, inner = state.filter("children = 0"), state.filter("children > 0")
        raked.append(leaves.select("id", *values))
        added = leaves.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(*(F.sum(F.col(v) + F.col(_plus(v))).alias(f"raked_{v}") for v in values))

        # A picked node goes when its child stays; the child takes its place and what it holds.
        above = inner.filter("picked").select(
            F.col("child").alias("id"), F.col("id").alias("gone"), F.col("parent").alias("above"),
            *(F.col(v).alias(f"gone_{v}") for v in values), *(F.col(_plus(v)).alias(f"gone_{_plus(v)}") for v in values),
        )
        out = stored(inner.filter("NOT picked").join(above, "id").select(*above.columns, *(_plus(v) for v in values)))
        chained.append(out.select(F.col("gone").alias("id"), F.col("id").alias("child"), *((F.col(f"gone_{v}") + F.col(_plus(v))).alias(v) for v in values)))
        kept = inner.join(out.select(F.col("gone").alias("id")), "id", "left_anti").join(added, "id", "left").join(out.drop(*(_plus(v) for v in values)), "id", "left")
        live = stored(
            kept.select(
                "id", F.when(F.col("gone").isNull(), F.col("parent")).otherwise(F.col("above")).alias("parent"), "depth",
                *((F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values),
                *((F.col(_plus(v)) + F.coalesce(F.col(f"gone_{v}") + F.col(f"gone_{_plus(v)}"), F.lit(0))).alias(_plus(v)) for v in values),
            )
        )
    totals = reduce(DataFrame.union, raked) if raked else nodes.select("id", *values)
    for out in reversed(chained):
        below = totals.select(F.col("id").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        found = out.join(below, "child").select("id", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        totals = totals.union(stored(found))
    return totals
