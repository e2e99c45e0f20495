"""Exact copies of texts by recipes of content-defined chunks, in DataFrame operations only.

A text without its white space is cut into chunks where its own content says so, which makes
texts with shared passages share chunks. Each distinct chunk is shuffled once, to prove that
its identifier stands for no other chunk. Then a text is its recipe, the list of identifiers
in order: texts are equal exactly when their recipes are, and only recipes are grouped,
however long the texts and however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.groups import join_groups
from telemetra.llm.tables import numbered, read
from telemetra.session import materialize

#: Characters that do not count: ASCII white space.
IGNORED = " \t\n\x0b\x0c\r"

#: A chunk ends with the first of these marks after 256 characters, or after 4,096.
CHUNK = r"(?s).{256,4095}?[.!?;:>}。！？；।؟]|.{1,4096}"


def solid(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(solid(text), F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int, bits: int) -> Column:
    return F.array(*(F.shiftrightunsigned(F.xxhash64(F.lit(n), chunk), 64 - bits) for n in (2 * seed, 2 * seed + 1)))


def verified_seed(docs: DataFrame, bits: int = 64) -> int:
    """The first seed whose chunk identifiers (twice ``bits`` bits) differ for all distinct chunks of ``docs``."""
    distinct = docs.select(F.explode(_chunks(F.col("text"))).alias("chunk")).distinct()
    seed = 0
    while True:
        shared = distinct.groupBy(_identifier(F.col("chunk"), seed, bits).alias("id")).count().filter("count > 1")
        if not shared.limit(1).count():
            return seed
        seed += 1


def exact_copies(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null counts as
    empty. Of equal texts the one with most characters stays, then the smallest doc_id (a
    missing one last); of rows alike in both, one stays. ``text_sha256`` is the lowercase hash of the text without
    white space. Texts are taken to be valid UTF-8. Other columns are not read.
    """
    seed = verified_seed(docs, bits)
    recipe = F.flatten(F.transform(_chunks(F.col("text")), lambda chunk: _identifier(chunk, seed, bits)))
    size = F.coalesce(F.length("text"), F.lit(0))
    rows = numbered(docs.select("doc_id", size.alias("size"), F.sha2(solid(F.col("text")), 256).alias("text_sha256"), recipe.alias("recipe")))
    order = F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    groups = materialize(
        rows.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(order).alias("best")).select("recipe", "group_size", "best.keep_id", "best.keep_row")
    )
    found = join_groups(rows, groups, ["recipe"], "group_size", rows.count())
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the copy of their text that stays."""
    return exact_copies(read(spark, folder, "documents"))
