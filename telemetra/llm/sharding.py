"""Sharding by balanced label propagation, in DataFrame operations only.

Linked documents start with a random vote for a shard. In each pass, groups of them ask for
the shard with most of their votes among those with room for the whole group, and a shard
admits groups while it has room for more bytes. Groups that no shard has room for then fill
one shard after the other, and documents without links even the shards out. So links are
cut only where a group is larger than the room that any shard has left.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.running import ranges_for, running_total, shuffled_range
from telemetra.llm.tables import numbered, read
from telemetra.session import materialize


def _loads(placed: DataFrame, shards: int, quota: float) -> DataFrame:
    """One row per shard: ``shard`` and the bytes it still has room for."""
    used = placed.groupBy("shard").agg(F.sum("size").alias("used"))
    numbers = placed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    return numbers.join(used, "shard", "left").select("shard", (F.lit(quota) - F.coalesce("used", F.lit(0))).alias("room"))


def propagate(linked: DataFrame, shards: int, quota: float, ranges: int) -> DataFrame:
    """``linked`` (id, key, size, group) with ``shard``, groups together as far as quotas allow.

    Every member of a group is a neighbour of the others, so a group's votes are counts
    per shard, and its members move together. Passes go on until no group fits any more.
    """
    start = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    votes = linked.groupBy("group", start.alias("start")).agg(F.count("*").alias("votes"), F.sum("size").alias("size"))
    cut, place = shuffled_range(F.col("group"), ranges, 3)
    waiting = votes.groupBy("group").agg(
        F.sum("size").alias("size"), F.map_from_entries(F.collect_list(F.struct("start", "votes"))).alias("votes")
    ).withColumns({"cut": cut, "place": place})
    rooms, homes = [float(quota)] * shards, None
    while True:
        choices = [
            F.when(F.col("size") <= room, F.struct(F.coalesce(F.col("votes")[n], F.lit(0)), F.xxhash64("group", F.lit(n)), F.lit(n).alias("shard")))
            for n, room in enumerate(rooms)
        ]
        asking = materialize(waiting.withColumn("shard", F.array_max(F.array(*choices))["shard"]).filter("shard IS NOT NULL"))
        queue = running_total(asking, "shard", "cut", ["place", "group"], "size", "ahead")
        room = F.element_at(F.array(*map(F.lit, rooms)), F.col("shard") + 1)
        queue = materialize(queue.withColumn("admitted", F.col("ahead") + F.col("size") <= room).drop("ahead"))
        admitted = queue.filter("admitted").select("group", "shard")
        homes = admitted if homes is None else homes.union(admitted)
        taken = queue.filter("admitted").groupBy("shard").agg(F.sum("size").alias("size")).collect()
        if not taken:
            break
        for row in taken:
            rooms[row["shard"]] -= row["size"]
        waiting = queue.filter("NOT admitted").drop("admitted", "shard")
    placed = materialize(linked.join(homes, "group", "left"))
    whole = placed.filter("shard IS NOT NULL").select("id", "key", "size", "shard")
    return whole.union(_fill(placed.filter("shard IS NULL").drop("shard"), whole, shards, quota, ranges, together=True))


def _fill(tier: DataFrame, placed: DataFrame, shards: int, quota: float, ranges: int, together: bool = False) -> DataFrame:
    """``tier`` (id, key, size) in a random order over the shards, by the room each has left.

    ``together``: group by group instead, each shard filled up before the next one.
    """
    rooms = [max(0.0, r["room"]) for r in _loads(placed, shards, quota).orderBy("shard").collect()]
    share = 1.0 if together else (tier.agg(F.sum("size")).first()[0] or 0) / (sum(rooms) or 1.0)
    cut, place = shuffled_range(F.col("key"), ranges, 4)
    if together:
        cut = shuffled_range(F.col("group"), ranges, 4)[1] * ranges + cut
    queue = tier.withColumns({"cut": cut, "place": place, "whole": F.lit(0)})
    queue = running_total(queue, "whole", "cut", ["place", "key", "id"], "size", "ahead")
    middle = F.col("ahead") + F.col("size") / 2
    upto = list(itertools.accumulate(room * share for room in rooms))
    chosen = F.lit(shards - 1)
    for number in reversed(range(shards - 1)):
        chosen = F.when(middle < upto[number], F.lit(number)).otherwise(chosen)
    return queue.select("id", "key", "size", chosen.cast("int").alias("shard"))


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the UTF-8 bytes of the text plus 8. Shards have nearly the same size in
    bytes: they differ by about one document. Equal texts are linked and share a shard
    where it has room. ``slot`` numbers the documents of a shard from 0 without gaps.
    A null text counts as an empty one. Every row is a document of its own, also where it
    repeats another one or has no doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = numbered(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.concat_ws("-", F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("group"),
        ),
        "id",
    ).withColumn("key", F.coalesce("doc_id", "id"))
    totals = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    quota, ranges = int(totals[1]) / shards, ranges_for(int(totals[0]))
    groups = materialize(rows.groupBy("group").agg(F.count("*").alias("members")).filter("members > 1").select("group"))
    linked = propagate(rows.join(groups, "group").select("id", "key", "size", "group"), shards, quota, ranges)
    linked = materialize(linked)

    # Documents without links fill the room that is left, the small ones last to even it out.
    placed = linked
    single = rows.join(linked.select("id"), "id", "left_anti").select("id", "key", "size")
    mean = quota * shards / max(1, int(totals[0]))
    bounds = [(mean, math.inf), (mean / 4, mean), (0.0, mean / 4)]
    for low, high in bounds:
        tier = single.filter((F.col("size") >= low) & (F.col("size") < high))
        placed = materialize(placed.union(_fill(materialize(tier), placed, shards, quota, ranges)))
    placed = placed.select("id", "key", "shard")
    cut, place = shuffled_range(F.col("key"), ranges, 5)
    slots = running_total(
        materialize(placed.withColumns({"cut": cut, "place": place, "one": F.lit(1)})), "shard", "cut", ["place", "key", "id"], "one", "slot"
    )
    return rows.join(slots.drop("key"), "id").select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes, equal texts together."""
    return shard(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
