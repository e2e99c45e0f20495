"""Phrases whose words go together, from counts of the longest word windows alone.

Every word opens one window: itself and the next words of its piece, padded with nulls
where the piece ends. Only these longest windows are counted. A ROLLUP over their columns
then gives the count of every shorter phrase, since each occurrence of a phrase is the
beginning of exactly one window.

Most long windows of a corpus occur once and would make up most of the shuffle. So a window
is also padded from the word on with which it would hold a run of two or three words that is
rarer than any phrase asked for. That changes no count of a phrase that is frequent enough,
as such a phrase holds no rarer run.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.groups import join_groups
from telemetra.llm.tables import read
from telemetra.llm.words import hash_spans, scramble
from telemetra.session import materialize

#: Words in the longest phrases, and the columns of a window.
LONGEST = 4
COLUMNS = [f"w{n}" for n in range(1, LONGEST + 1)]

#: Frequent runs of each length are remembered in this many bits. Others that share a bit only lengthen windows.
RUN_BITS = 1 << 26

#: Texts are read in slices of about this many bytes, cut between rows or else between pieces.
SLICE_BYTES = 1 << 20

_BREAK, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_SPACE[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Slice:
    """The words of a slice: all their bytes, extents in these, row, and whether the next word is in the same piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    goes_on: np.ndarray

    def runs(self, language: np.ndarray, frequent: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For two words, three and so on: a hash of the run from each word on, and whether it can be frequent.

        It can if it lies in one piece and it and the runs in it are in ``frequent``, which has
        bits for two words, three and so on, maybe not up to this length. The hash covers the
        language of the row.
        """
        hashes = hash_spans(self.data, self.start, self.end)
        code, open_ = hashes + language[self.row], self.goes_on
        for length in range(2, LONGEST + 1):
            after = np.append(hashes[length - 1 :], np.zeros(min(length - 1, len(hashes)), np.uint64))
            code = scramble(code * np.uint64(0x9E3779B97F4A7C15) + after)
            if length > 2:
                open_ = open_ & np.append(open_[1:], False)
            if length - 2 < len(frequent):
                bits = frequent[length - 2]
                place = code & np.uint64(8 * len(bits) - 1)
                open_ = open_ & (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            yield code, open_


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    begin, last = int(offsets[0]), int(offsets[-1])
    while begin < last:
        stop = int(offsets[np.searchsorted(offsets, begin + SLICE_BYTES, side="right") - 1])
        if stop <= begin:
            stop = int(offsets[np.searchsorted(offsets, begin, side="right")])
            for near in range(begin + SLICE_BYTES, stop, SLICE_BYTES):
                breaks = np.flatnonzero(_BREAK[data[near - SLICE_BYTES : near]])
                if len(breaks):
                    stop = near - SLICE_BYTES + int(breaks[-1]) + 1
                    break
        yield begin, stop
        begin = stop


def slices(texts: pa.Array) -> Iterator[Slice]:
    """The lower-cased words of an Arrow string array; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    body = texts.buffers()[2] if len(texts) else None
    if body is None or not body.size:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(body, np.uint8)
    for begin, stop in _cuts(whole, offsets):
        data = _LOWER[whole[begin:stop]]
        edges = offsets[(offsets > begin) & (offsets < stop)] - begin
        solid = ~(_BREAK[data] | _SPACE[data])
        starts, ends = solid.copy(), solid.copy()
        starts[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        # Texts touch without white space between them; a word ends where its text does.
        starts[edges] = solid[edges]
        ends[edges - 1] = solid[edges - 1]
        breaks = _BREAK[data].astype(np.int32)
        breaks[edges] += 1
        start = np.flatnonzero(starts)
        if not len(start):
            continue
        piece = np.cumsum(breaks)[start]
        end = np.flatnonzero(ends) + 1
        row = np.searchsorted(offsets, start + begin, side="right") - 1
        upto = np.zeros(len(start) + 1, np.int64)
        np.cumsum(end - start, out=upto[1:])
        yield Slice(data[solid], upto[:-1], upto[1:], row, np.append(piece[1:] == piece[:-1], False))
    pa.default_memory_pool().release_unused()


def frequent_runs(texts: DataFrame, least: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A bit for each run of words that occurs ``least`` times, by its hash: ``RUN_BITS`` at any size.

    ``shorter`` has the bits of the shorter runs, from two words on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy().view(np.uint64)
            for part in slices(batch["text"]):
                code, open_ = next(itertools.islice(part.runs(language, shorter), len(shorter), None))
                run, times = np.unique(code[open_], return_counts=True)
                yield pa.record_batch([pa.array(run.view(np.int64)), pa.array(times)], ["run", "count"])

    runs = texts.mapInArrow(count, "run long, count long").groupBy("run").agg(F.sum("count").alias("count"))
    place = F.pmod("run", F.lit(RUN_BITS)) + 1
    parts = runs.filter(F.col("count") >= least).groupBy(F.bitmap_bucket_number(place).alias("part"))
    found = parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((RUN_BITS // 32768, 4096), np.uint8)
    for row in found:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def windows(texts: DataFrame, least: int) -> DataFrame:
    """Counts of the longest windows: ``lang``, ``w1`` to ``w4`` and ``count``, summed within slices only."""
    frequent: list[np.ndarray] = []
    for _ in range(2, LONGEST):
        frequent.append(frequent_runs(texts, least, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy().view(np.uint64)
            name = np.unique(language, return_inverse=True)[1]
            for part in slices(batch["text"]):
                offsets = np.append(part.start, part.end[-1:])
                words = pa.LargeStringArray.from_buffers(len(part.start), pa.py_buffer(offsets), pa.py_buffer(part.data))
                words = words.dictionary_encode()
                columns = [words.indices.to_numpy().astype(np.int64)]
                for n, (_, open_) in enumerate(part.runs(language, frequent), 1):
                    columns.append(np.where(open_, np.append(columns[0][n:], np.zeros(min(n, len(open_)), np.int64)), -1))
                group = name[part.row]
                for column in columns:
                    group = _ranks(group * (len(words.dictionary) + 1) + column + 1)
                _, first, times = np.unique(group, return_index=True, return_counts=True)
                taken = [words.dictionary.take(pa.array(c[first], mask=c[first] < 0)).cast(pa.string()) for c in columns]
                lang = batch["lang"].take(pa.array(part.row[first]))
                yield pa.record_batch([lang, *taken, pa.array(times)], ["lang", *COLUMNS, "count"])

    return texts.mapInArrow(count, ", ".join(f"{name} string" for name in ["lang", *COLUMNS]) + ", count long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words``, ``f``: phrases of up to four words that occur ``least`` times, and ``[]`` for all words."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    longest = windows(texts, least).groupBy("lang", *COLUMNS).agg(F.sum("count").alias("count"))
    sums = longest.rollup("lang", *COLUMNS).agg(F.sum("count").alias("f"), F.grouping_id().alias("left_out"))
    # A row's last column that is not rolled up is null where it sums windows that end before it.
    words = F.lit(None)
    for n in range(LONGEST + 1):
        here = F.array(*COLUMNS[:n]) if n else F.array().cast("array<string>")
        kept = F.col("left_out") == (1 << (LONGEST - n)) - 1
        words = F.when(kept & (F.col(COLUMNS[n - 1]).isNotNull() if n else F.lit(True)), here).otherwise(words)
    return sums.select("lang", words.alias("words"), "f").filter((F.col("f") >= least) | (F.size("words") == 0)).filter("words IS NOT NULL")


def _exact(number: Column) -> Column:
    return number.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words go together best.

    Texts are lower-cased (A-Z), split into pieces at ``. , ; : ! ?`` and line ends, and
    those into words at blanks and tabs. A phrase of 2 to 4 words that occurs ``a`` times, at
    least ``least``, is cut after each of its words. With the counts ``l`` and ``r`` of both
    parts a cut scores ``floor(2000000 a / (l + r))``; the lowest counts, and of equal ones the
    first. A phrase is left out when one with a word more holds it and occurs at least 80% as
    often. Returns ``lang``, ``rank`` (by score, ``a``, then the phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    A null language counts as ``und``, a null text as empty. Repeated rows count each. Other
    columns are not read.
    """
    counts = materialize(phrase_counts(docs, least))
    totals = counts.filter("size(words) = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.filter("size(words) > 1").withColumnRenamed("f", "a")

    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = phrases.filter("size(words) > 2").select("lang", inner.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    alone = phrases.join(longer, ["lang", "words"], "left").filter(
        F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * 80)
    )

    cuts = alone.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size)})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = materialize(cuts)
        uses = cuts.groupBy("lang", part).agg(F.count("*").alias("uses"))
        found = uses.join(counts.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
        cuts = join_groups(cuts, materialize(found), ["lang", part], "uses", cuts.count()).drop("uses")
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)")
    lowest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k"))
    scored = cuts.withColumn("score", score).groupBy("lang", "words", "a").agg(lowest.alias("cut"))
    scored = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return collocations(read(spark, folder, "documents"))
