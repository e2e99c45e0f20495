"""Which beginnings conversations share: the tree of their distinct first turns.

A node is a distinct sequence of first turns and is told by a 128-bit code: the exclusive
or of one hash for each turn and its place. So codes of all prefixes are running values,
which are worked out stretch by stretch, and no conversation has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.groups import join_groups
from telemetra.llm.mixing import WORD
from telemetra.llm.running import running_total
from telemetra.llm.tables import numbered, read
from telemetra.llm.trees import subtree_totals
from telemetra.session import materialize

#: Conversations come in families of this many ids in a row; the first one lends the others its first turns.
FAMILY = 20

#: Turns are ordered and summed up in stretches of 1,024; ids are listed in parts of as many.
STRETCH_BITS = 10

NODE = ["depth", "x", "y"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv``, ``at`` (place from 0), two hashes ``a`` and ``b`` of role and text, and the ``words`` of the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.col("turn").cast("long")
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"),
        turn.alias("turn"),
        F.coalesce(F.shiftright(turn, STRETCH_BITS), F.lit(-(1 << 60))).alias("cut"),
        F.xxhash64(F.lit(0), role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.lit(1).alias("one"),
    )
    return materialize(running_total(materialize(turns), "conv", "cut", ["turn", "a", "b"], "one", "at").select("conv", "at", "a", "b", "words"))


def with_shared_beginnings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns of the rebuilt conversations by ``depth`` from 1, and the ``length`` of each conversation.

    By the CRC of its id a conversation gives up 0 to 3 of its first turns for those that
    the first conversation of its family has.
    """
    heads = turns.filter((F.col("conv") % FAMILY == 0) & (F.col("at") < 3)).withColumnRenamed("conv", "family")
    lent = heads.groupBy("family").agg(F.count("*").alias("head"))
    given = (F.crc32(F.col("conv").cast("string")) % 4).cast("long")
    known = turns.groupBy("conv").agg(F.count("*").alias("turns"))
    known = known.withColumns({"family": F.col("conv") - F.col("conv") % FAMILY, "given": given})
    known = known.join(lent, "family", "left").withColumn("taken", F.least("given", F.coalesce("head", F.lit(0))))
    known = materialize(known.withColumn("length", F.col("taken") + F.greatest(F.col("turns") - F.col("given"), F.lit(0))))
    own = join_groups(turns, known.select("conv", "turns", "given", "taken"), ["conv"], "turns", turns.count()).filter("at >= given")
    own = own.select("conv", (F.col("at") - F.col("given") + F.col("taken") + 1).alias("depth"), "a", "b", "words")
    taken = known.join(heads, "family").filter("at < given").select("conv", (F.col("at") + 1).alias("depth"), "a", "b", "words")
    return own.union(taken), known.select("conv", "length")


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn (``conv``, ``depth``, ``words``) with the codes of the turns up to it (``x``, ``y``) and before it."""
    steps = turns.select(
        "conv", "depth", "words", F.shiftright("depth", STRETCH_BITS).alias("cut"),
        F.xxhash64("depth", "a").alias("step_x"), F.xxhash64("depth", "b").alias("step_y"),
    )
    steps = materialize(steps)
    earlier = Window.partitionBy("conv").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy("conv", "cut").agg(F.bit_xor("step_x").alias("x"), F.bit_xor("step_y").alias("y"))
    starts = sums.select("conv", "cut", F.bit_xor("x").over(earlier).alias("start_x"), F.bit_xor("y").over(earlier).alias("start_y"))
    inside = Window.partitionBy("conv", "cut").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def upto(name: str) -> Column:
        return F.bit_xor(f"step_{name}").over(inside).bitwiseXOR(F.coalesce(f"start_{name}", F.lit(0)))

    found = steps.join(starts.filter("cut > 0"), ["conv", "cut"], "left").withColumns({"x": upto("x"), "y": upto("y")})
    before = [F.col(name).bitwiseXOR(F.col(f"step_{name}")).alias(f"before_{name}") for name in ("x", "y")]
    return materialize(found.select("conv", *NODE, *before, "words"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def told() -> pa.RecordBatch:
        return pa.record_batch([*([value] for value in node), [digest.hexdigest()]], [*NODE, "ends_sha256"])

    for batch in batches:
        for *found, ids in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"])):
            if found != node:
                if node is not None:
                    yield told()
                node, digest = found, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node is not None:
        yield told()


def ends(last: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids (``conv``) that end there, in ascending order and joined by commas.

    Ids are first joined in parts of at most 1,024. A task then feeds the parts of a node to
    the hash one by one, so it never holds more than one of them.
    """
    parts = last.groupBy(*NODE, F.shiftright("conv", STRETCH_BITS).alias("part")).agg(F.sort_array(F.collect_list("conv")).alias("convs"))
    listed = parts.select(*NODE, "part", F.array_join(F.col("convs").cast("array<string>"), ",").alias("ids"))
    spread = listed.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return spread.mapInArrow(_hash_lists, "depth long, x long, y long, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, with totals of its subtree.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` the parent's ``conv_id`` (null for the root), ``n_convs`` the
    conversations that begin so, ``n_children`` and ``n_leaves`` the longer sequences next to
    it and the longest ones. ``saved_tokens`` are the words that need not be read again when
    each node's last text is read once, summed over the subtree. ``ends_sha256`` is the hash
    of the ids of conversations that end here (``ends``).

    Turns are ordered by ``turn``, null first; of equal ones the order follows a hash of
    role and text. Null roles and texts count as empty. Rows without conv_id are left out,
    and a table without any gives no rows. Other columns are not read.
    """
    turns, lengths = with_shared_beginnings(ordered_turns(conversations))
    paths = prefixes(turns)
    root = [F.lit(0).cast("long").alias(name) for name in [*NODE, "before_x", "before_y", "words"]]
    nodes = paths.groupBy(*NODE, "before_x", "before_y", "words").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"))
    top = lengths.select("conv", *root).groupBy(*nodes.columns[:6]).agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"))
    nodes = numbered(nodes.union(top), "id")

    above = ["above", "before_x", "before_y"]
    below = nodes.filter("depth > 0").withColumn("above", F.col("depth") - 1)
    children = below.groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = children.join(
        nodes.select(F.col("depth").alias("above"), F.col("x").alias("before_x"), F.col("y").alias("before_y"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")), above
    )
    parents = materialize(parents)
    linked = join_groups(below.select("id", *above), parents, above, "n_children", nodes.count()).select("id", "parent", "parent_conv_id")
    counted = parents.select(F.col("parent").alias("id"), "n_children")
    nodes = nodes.join(linked, "id", "left").join(counted, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(nodes.drop("before_x", "before_y"))

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    totals = subtree_totals(nodes.select("id", "parent", "depth", leaf.alias("n_leaves"), saved.alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = paths.join(lengths.withColumnRenamed("length", "depth"), ["conv", "depth"], "left_semi").select("conv", *NODE)
    last = last.union(lengths.filter("length = 0").select("conv", *root[:3]))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(totals, "id")
        .join(ends(last), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of first turns of all conversations."""
    return prefix_tree(read(spark, folder, "conversations"))
