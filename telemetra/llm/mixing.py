"""Mixing sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order. A document's virtual finish time
is the words its source has served up to and including it, divided by the source's
target; the mix takes documents in order of finish time until the budget is spent. A
source whose target exceeds its size serves its documents again, up to ``max_passes``
times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.running import ranges_for, running_total, shuffled_range
from telemetra.llm.tables import numbered, read
from telemetra.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and again over the sources in order of code points, null last.

    ``sources`` has one row per source, so the order is a small table's.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", (F.pmod(place - 1, F.lit(3)) + 1).cast("double").alias("weight"))


def targets(sizes: DataFrame, max_passes: int = 3) -> DataFrame:
    """``sizes`` (source, source_size, weight) with ``target`` words of each source.

    Targets share the sum of all sizes by weight. None exceeds ``max_passes`` times its
    source's size; what is cut off there is shared by weight among the others.
    """
    # Sources reach their limit in the order of limit / weight; before each, the level of the rest.
    fills_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = fills_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("cap", F.col("source_size") * max_passes)
        .withColumn("level", level)
        .withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap").cast("double")).otherwise(F.col("shared") * F.col("weight")))
        .drop("cap", "level", "full", "shared")
    )


def mix(docs: DataFrame, weights: DataFrame | None = None, max_passes: int = 3, seed: int = 1) -> DataFrame:
    """One row per document of how much of it the mix takes.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``passes`` (times the document is taken), ``taken`` (size times passes) and
    ``finish`` (virtual time of its first pass, the order of the mix). ``weights`` has
    ``source`` and ``weight`` above 0; without it, ``cyclic_weights`` holds.

    Null and empty texts have size 0 and are never taken; a null source is a source of
    its own. The same documents and seed give the same mix. Every row is a document of
    its own, also where it repeats another one or has no doc_id.
    """
    sized = numbered(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    )
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")))
    weights = cyclic_weights(sizes) if weights is None else weights
    plan = materialize(
        targets(
            sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
            .select("s.source", "source_size", "docs", "weight"),
            max_passes,
        ).withColumn("source_no", F.row_number().over(Window.orderBy("source")))
    )
    totals = plan.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("docs"), F.lit(0))).first()
    budget, ranges = int(totals[0]), ranges_for(int(totals[1]))

    cut, place = shuffled_range(F.coalesce("doc_id", "row"), ranges, seed)
    queued = running_total(
        sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("row", "doc_id", "d.source", "size", "source_size", "target", "source_no")
        .withColumns({"cut": cut, "place": place}),
        "source_no", "cut", ["place", "doc_id", "size", "row"], "size", "served",
    )
    served = F.col("served") + F.col("size") + F.col("pass") * F.col("source_size")
    queued = materialize(queued.drop("cut", "place"))
    copies = (
        queued.filter("size > 0")
        .select("row", "doc_id", "source_no", "size", "served", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("pass"))
        .select("row", "doc_id", "source_no", "size", "pass", (served / F.col("target")).alias("finish"))
        # At time 1 each source has served its target; nothing after time 2 fits the budget.
        .filter("finish <= 2")
        .withColumns({"whole": F.lit(0), "cut": F.floor(F.col("finish") * ranges)})
    )
    ordered = running_total(materialize(copies), "whole", "cut", ["finish", "source_no", "doc_id", "pass", "row"], "size", "spent")
    taken = ordered.filter(F.col("spent") + F.col("size") <= budget).groupBy("row").agg(
        F.count("*").alias("passes"), F.min("finish").alias("finish")
    )
    return queued.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("passes", F.lit(0)).alias("passes"),
        (F.col("size") * F.coalesce("passes", F.lit(0))).alias("taken"),
        "finish",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with cyclic source weights takes."""
    mixed = mix(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "finish")
