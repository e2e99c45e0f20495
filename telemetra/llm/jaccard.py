"""N-gram Jaccard join: every pair of texts whose word n-gram sets overlap enough.

Texts are cut into sets of word n-grams. MinHash signatures are split into bands, and
texts that agree on a whole band become candidates; the number of bands follows from
the recall wanted at the threshold. Candidates are then compared on their full sets.

Equal texts stand for each other from the start, so a text copied a million times is
compared once. Candidates are gathered into connected sets, and a large set is compared
block by block: no task holds more than two blocks, and no row per pair is written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.blocks import LINKS, LINKS_DDL, deal, joined_up, links_table, sides, smallest_ids
from telemetra.llm.components import components
from telemetra.llm.tables import numbered, read
from telemetra.llm.words import Words, words
from telemetra.session import materialize

#: Texts of one candidate set are compared in blocks of about this many.
BLOCK = 128
_COLUMNS_AT_ONCE = 1 << 15
#: What names a text: a document that holds it, and 128 bits of hash.
_TEXT = ["id", "h1", "h2"]


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes with which a pair at the threshold meets with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def shingles(part: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each text's word n-grams; a text of fewer words is one n-gram."""
    row, hashed = part.ngrams(n)
    short = np.flatnonzero((part.per_row() < n) & (part.per_row() > 0))
    if len(short):
        mine = np.isin(part.row, short)
        position = np.arange(len(part.row)) - np.searchsorted(part.row, part.row)
        mixed = part.hash[mine] * (2 * position[mine] + 3).astype(np.uint64)
        total = np.zeros(part.rows, np.uint64)
        np.add.at(total, part.row[mine], mixed)
        row, hashed = np.concatenate([row, short]), np.concatenate([hashed, total[short]])
        order = np.argsort(row, kind="stable")
        row, hashed = row[order], hashed[order]
    return row, hashed


def _signatures(bands: int, rows: int, n: int):
    generator = np.random.default_rng(20)
    flips = generator.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    factors = generator.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    mixers = generator.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"]):
                row, hashed = shingles(part, n)
                if not len(row):
                    continue
                first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                folded = (hashed >> np.uint64(32)).astype(np.uint32)
                least = np.empty((bands * rows, len(first)), np.uint32)
                moved = np.empty_like(folded)
                for k in range(bands * rows):
                    np.bitwise_xor(folded, flips[k], out=moved)
                    np.multiply(moved, factors[k], out=moved)
                    least[k] = np.minimum.reduceat(moved, first)
                parts = least.reshape(bands, rows, -1).astype(np.uint64)
                keys = (parts * mixers[:, :, None]).sum(1, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(29))) * mixers[:, :1] + np.arange(bands, dtype=np.uint64)[:, None]
                flat = pa.array(np.ascontiguousarray(keys.T).reshape(-1).view(np.int64))
                offsets = pa.array(np.arange(len(first) + 1, dtype=np.int32) * bands)
                known = batch.take(pa.array(part.first_row + row[first]))
                lists = pa.ListArray.from_arrays(offsets, flat)
                yield pa.RecordBatch.from_arrays([*(known[name] for name in _TEXT), lists], [*_TEXT, "bands"])

    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"]):
                row, hashed = shingles(part, n)
                order = np.lexsort((hashed, row))
                row, hashed = row[order], hashed[order]
                fresh = np.r_[True, (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])][: len(row)]
                row, hashed = row[fresh], hashed[fresh]
                held = np.unique(row)
                offsets = np.searchsorted(row, np.r_[held, part.rows]).astype(np.int32)
                taken = batch.slice(part.first_row, part.rows).take(pa.array(held))
                grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashed.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [taken["node"], taken["candidates"], taken["blocks"], taken["copies"], grams],
                    ["id", "candidates", "blocks", "copies", "grams"],
                )

    return run


def overlaps(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets ``left`` with sets ``right`` (row numbers)."""
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    _, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for begin in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [begin, begin + _COLUMNS_AT_ONCE])
        table = np.zeros((len(grams), min(_COLUMNS_AT_ONCE, int(shared.sum()) - begin)), np.float32)
        table[owner[lo:hi], column[lo:hi] - begin] = 1
        common += table[left] @ table[right].T
    return common


def _compare(threshold: float):
    def run(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        copies = group["copies"].to_numpy()
        lists = group["grams"].combine_chunks()
        bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        grams = [flat[bounds[k] : bounds[k + 1]] for k in range(len(ids))]
        left, right = sides(group)
        if not len(left) or not len(right):
            return LINKS.empty_table()
        common = overlaps(grams, left, right)
        sizes = np.array([len(g) for g in grams], np.float64)
        linked = common >= threshold * (sizes[left][:, None] + sizes[right][None] - common) - 1e-9
        return links_table(ids, copies, left, right, linked)

    return run


def jaccard_join(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, rows: int = 8
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``.

    ``n_links`` counts the other documents whose sets of word ``n``-grams have a Jaccard
    similarity of ``threshold`` or more, copies included; ``class_id`` is the smallest
    doc_id reachable over such links, the document itself included. ``recall`` is the
    probability with which a pair exactly at the threshold is found; closer pairs are
    found more surely. Null and empty texts link with nothing; equal texts shorter than
    n words link with each other. A row without doc_id links with nothing and has no class.
    A row that repeats another one is a copy like any other, as are different texts with
    the same doc_id. Other columns are not read.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), "text"
    )
    blank = F.coalesce(F.regexp_instr("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(0)) == 0
    seen = materialize(texts.select(*_TEXT, (blank | F.col("id").isNull()).alias("blank")))
    # Each distinct text is a node; the smallest doc_id that has it lends its row's text.
    held = seen.filter(~F.col("blank")).groupBy(*_TEXT).agg(F.count("*").alias("rows"))
    distinct = numbered(
        held.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.min_by("rows", "id").alias("rows"), F.sum("rows").alias("copies")), "node"
    )
    signed = texts.mapInArrow(
        _signatures(bands_for(threshold, recall, rows), rows, n), "id long, h1 long, h2 long, bands array<long>"
    )
    met = signed.join(distinct.select("node", *_TEXT), _TEXT).select(F.col("node").alias("id"), F.explode("bands").alias("group"))
    met = materialize(met)
    crowded = materialize(met.groupBy("group").count().filter("count > 1").select("group"))
    sets = components(met.join(crowded, "group"))

    sizes = sets.groupBy("component").agg(F.count("*").alias("size"))
    candidates = materialize(
        sets.join(materialize(sizes), "component")
        .select(F.col("id").alias("node"), F.col("component").alias("candidates"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
        .join(distinct, "node")
    )
    compared = texts.join(candidates, _TEXT).select("node", "candidates", "blocks", "copies", "rows", "text")
    if candidates.filter("rows > 1").limit(1).count():
        compared = compared.filter("rows = 1").union(compared.filter("rows > 1").dropDuplicates(["node"]))
    grams = compared.mapInArrow(
        _sets(n), "id long, candidates long, blocks int, copies long, grams array<long>"
    )
    links = materialize(
        deal(grams).groupBy("candidates", "low", "high").applyInArrow(_compare(threshold), LINKS_DDL)
    )
    counted = links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    classes = distinct.join(counted, "node", "left").join(smallest_ids(joined_up(links), distinct), "node", "left").select(
        "h1", "h2", "copies", F.coalesce("smallest", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
    return seen.join(materialize(classes).withColumn("blank", F.lit(False)), ["h1", "h2", "blank"], "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of near copies of every document."""
    return jaccard_join(read(spark, folder, "documents"))
