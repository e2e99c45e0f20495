"""Language-model scores from a hierarchical Pitman-Yor model of words.

The model is a hierarchy of Chinese restaurants. Every word has a restaurant for what
follows it. All these context restaurants share one parent, whose customers are their
tables and whose dishes follow a uniform base over the vocabulary and one unseen word.
Gibbs sampling seats the customers of every pair of words again, given the tables of its
context and the parent's probability of its dish, and the tables drawn are averaged.

Counts of words and pairs cover every training text and stay in distributed tables, as do
the tables of all restaurants. Only the most frequent words and pairs, whose number is
bounded, travel with each task. All others are dealt into parts by their code, and texts
ask each part for the values they need. Pairs and questions travel as packed arrays, many
to a row, which takes a fraction of the memory, disk and time of a row for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read, shuffles_removed, stored
from telemetra.llm.words import Words, scramble, words

_PLACE_BITS = 20
#: Most words, and most pairs of words, whose values travel with each task.
COMMON = 1 << _PLACE_BITS
COMMON_PAIRS = 1 << 21
STRENGTH = 1.0
#: Rounds of seating over all restaurants, and how often a pair is seated in each.
SWEEPS = 2
DRAWS = 4
END = np.uint64(0xE4D0F7E871234567)
#: Tokens that a task gathers before it writes what it has counted or wants to know.
_FLUSH = 1 << 19
#: Texts whose questions travel together; they are told apart by 16 bits.
_TEXTS = 1 << 15
#: Training tokens for each part of the pairs.
_PART_TOKENS = 1 << 21
_PAIR_MASK = np.uint64((1 << 2 * _PLACE_BITS) - 1)
_PLACE_MASK = np.uint64((1 << _PLACE_BITS) - 1)
_ODD = 0x9E3779B97F4A7C15 & (1 << 2 * _PLACE_BITS) - 1
_EVEN_OUT, _UNDO = np.uint64(_ODD), np.uint64(pow(_ODD, -1, 1 << 2 * _PLACE_BITS))
_SIGN = -(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stream(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, token): words in order, each text closed by an end token."""
    ends = np.cumsum(part.per_row()) + np.arange(part.rows)
    token = np.full(len(part.hash) + part.rows, END, np.uint64)
    row = np.empty(len(token), np.int64)
    place = np.arange(len(part.hash)) + part.row
    token[place], row[place], row[ends] = part.hash, part.row, np.arange(part.rows)
    return row, token


def _places(sorted_codes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where each code stands among the sorted ones, or -1."""
    if not len(sorted_codes):
        return np.full(len(codes), -1)
    place = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return np.where(sorted_codes[place] == codes, place, -1)


def _named(common: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, name, name before) of each token: common words are named by their place, others by
    their hash with the sign bit set. The first word of a text follows an end token."""
    place = _places(common, np.r_[END, token])
    name = np.where(place >= 0, place.astype(np.uint64), np.r_[END, token] | np.uint64(1 << 63))
    return place[1:], name[1:], name[:-1]


def _pair_code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A number of 40 bits for each pair of common words, evenly spread; ``_pair_of`` takes it apart."""
    x = (before << np.uint64(_PLACE_BITS) | word) * _EVEN_OUT & _PAIR_MASK
    return (x ^ x >> np.uint64(_PLACE_BITS)) * _EVEN_OUT & _PAIR_MASK


def _pair_of(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = code * _UNDO & _PAIR_MASK
    x = (x ^ x >> np.uint64(_PLACE_BITS)) * _UNDO & _PAIR_MASK
    return (x >> np.uint64(_PLACE_BITS)).astype(np.int64), (x & _PLACE_MASK).astype(np.int64)


def _rare_code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash for each pair of names of which one is not common."""
    return scramble(scramble(before + _MIX) + word)


def _packed(part: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """``part``, sorted, once each, and the values of every column in it as one binary value."""
    edge = np.r_[np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    arrays = [pa.array(part[edge[:-1]].astype(np.int32))]
    for values in columns:
        size = values.itemsize if len(values) else 0
        buffers = [None, pa.py_buffer((edge * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(edge) - 1, buffers))
    return arrays


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``code`` and ``n`` of the distinct tokens, written whenever many have gathered."""

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        code, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])

    held, size = [], 0
    for batch in batches:
        for part in words(batch["text"], lower=True):
            held.append(_stream(part)[1])
            size += len(held[-1])
            if size >= _FLUSH:
                yield tally(held)
                held, size = [], 0
    if held:
        yield tally(held)


@dataclass(frozen=True)
class Parts:
    """Pairs dealt into ``1 << bits`` parts of common words and as many of others, by their code.

    Rows have ``part``, ``codes`` (of common pairs, 32 bits that tell them apart within the
    part; of others, the name before), ``words`` (of others, the name) and ``n``, packed.
    """

    bits: int
    schema = "part int, codes binary, words binary, n binary"

    def of_common(self, code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(2 * _PLACE_BITS - self.bits)).astype(np.int64)

    def of_others(self, code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(64 - self.bits)).astype(np.int64) + (1 << self.bits)

    def codes(self, part: int, low: np.ndarray) -> np.ndarray:
        """Whole codes of common pairs."""
        start = np.uint64(part << 2 * _PLACE_BITS - self.bits)
        return start | low & np.uint64((1 << 2 * _PLACE_BITS - self.bits) - 1)

    def common_rows(self, code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        none = np.zeros(0, np.uint64)
        return pa.RecordBatch.from_arrays(_packed(self.of_common(code), code.astype(np.uint32), none, n.astype(np.int64)), _PACKED)

    def other_rows(self, before: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """Rows of the distinct pairs; ``n`` of repeated ones is added up."""
        code = _rare_code(before, word)
        order = np.argsort(code)
        first = np.flatnonzero(np.r_[True, np.diff(code[order]) != 0][: len(code)])
        total = np.add.reduceat(n[order], first) if len(first) else n
        kept = order[first]
        return pa.RecordBatch.from_arrays(_packed(self.of_others(code[kept]), before[kept], word[kept], total), _PACKED)

    def count(self, texts: DataFrame, common: np.ndarray) -> DataFrame:
        """All pairs of words in ``texts``, each in one row."""

        def tally(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            code, before, word = (np.concatenate(column) for column in zip(*held, strict=True))
            yield self.common_rows(*np.unique(code, return_counts=True))
            yield self.other_rows(before, word, np.ones(len(word), np.int64))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for part in words(batch["text"], lower=True):
                    _, word, before = _named(common, _stream(part)[1])
                    both = (word | before) >> np.uint64(63) == 0
                    held.append((_pair_code(before[both], word[both]), before[~both], word[~both]))
                    size += len(word)
                    if size >= _FLUSH:
                        yield from tally(held)
                        held, size = [], 0
            if held:
                yield from tally(held)

        def merge(table: pa.Table) -> pa.Table:
            part, n = table["part"][0].as_py(), _unpacked(table["n"], np.int64)
            if part >> self.bits:
                rows = self.other_rows(_unpacked(table["codes"], np.uint64), _unpacked(table["words"], np.uint64), n)
            else:
                code = self.codes(part, _unpacked(table["codes"], np.uint32).astype(np.uint64))
                order = np.argsort(code)
                code = code[order]
                first = np.flatnonzero(np.r_[True, np.diff(code) != 0])
                rows = self.common_rows(code[first], np.add.reduceat(n[order], first))
            return pa.Table.from_batches([rows])

        return texts.mapInArrow(run, self.schema).groupBy("part").applyInArrow(merge, self.schema)

    def others(self, pairs: DataFrame) -> DataFrame:
        """``before``, ``word``, ``n`` of each pair that has a word which is not common."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [pa.array(_unpacked(batch[name], np.int64)) for name in ("codes", "words", "n")]
                yield pa.RecordBatch.from_arrays(columns, ["before", "word", "n"])

        return pairs.filter(F.col("part") >= 1 << self.bits).mapInArrow(run, "before long, word long, n long")

    def common(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(F.col("part") < 1 << self.bits)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(part, codes, n) of each row of common pairs."""
        for batch in batches:
            for part, codes, n in zip(batch["part"].to_pylist(), batch["codes"], batch["n"], strict=True):
                low = np.frombuffer(codes.as_buffer(), np.uint32).astype(np.uint64)
                yield part, self.codes(part, low), np.frombuffer(n.as_buffer(), np.int64)


_PACKED = ["part", "codes", "words", "n"]


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, generator: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, one joining after the other.

    ``pull`` is the weight of a new table: (strength + discount x tables) x base
    probability. Late customers of a large dish, whose chances hardly differ, sit down
    in groups of up to a sixteenth of those before them.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.copy()
    left = np.flatnonzero(seated < customers)
    while len(left):
        c, t = seated[left], tables[left]
        group = np.minimum(np.maximum(1, c // 16), customers[left] - c)
        chance = pull[left] / (pull[left] + np.maximum(c - discount * t, 1e-9))
        tables[left] += generator.binomial(group, chance)
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


@dataclass(frozen=True)
class Parent:
    """Probabilities of dishes in the shared parent restaurant, by how many customers ask for them."""

    steps: np.ndarray  # expected tables of a dish by class of its customers
    discount: float
    new: float  # probability of a new table with a given dish, before division
    total: float

    def chance(self, customers: Column) -> Column:
        """Probability of a dish with so many customers (0: a word never seen)."""
        kind = F.when(customers <= 64, customers).otherwise(64 + F.ceil((F.log2(customers.cast("double")) - 6) * 8)).cast("int")
        tables = F.coalesce(F.get(F.lit([float(x) for x in self.steps]), kind), F.lit(0.0))
        return (F.greatest(customers - self.discount * tables, F.lit(0.0)) + self.new) / self.total


def count_class(counts: np.ndarray) -> np.ndarray:
    """Counts up to 64 each have a class; above, a class spans an eighth of a doubling."""
    counts = np.maximum(counts, 1).astype(np.float64)
    return np.where(counts <= 64, counts, 64 + np.ceil((np.log2(counts) - 6) * 8)).astype(np.int64)


def discount_of(words_by_count: dict[int, int]) -> float:
    once, twice = words_by_count.get(1, 0), words_by_count.get(2, 0)
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def fit_parent(words_by_count: dict[int, int], strength: float = STRENGTH, sweeps: int = 6, alike: int = 16) -> Parent:
    """Seat the dishes of each number of customers; such dishes are alike, so ``alike`` stand for all."""
    counts = np.array(sorted(words_by_count), np.int64)
    many = np.array([words_by_count[int(c)] for c in counts], np.float64)
    discount, total, kinds = discount_of(words_by_count), float((counts * many).sum()), float(many.sum()) + 1
    generator = np.random.default_rng(7)
    tables, kept = many.copy(), []
    for sweep in range(sweeps if len(counts) else 0):
        pull = (strength + discount * tables.sum()) / kinds
        sat = seat(np.repeat(counts, alike), np.full(alike * len(counts), pull), discount, generator).reshape(-1, alike).mean(1)
        tables = sat * many
        if sweep >= sweeps // 2:
            kept.append(sat)
    mean = np.mean(kept, 0) if kept else np.zeros(0)
    steps = np.zeros(int(count_class(counts[-1:])[0]) + 1 if len(counts) else 1)
    steps[count_class(counts)] = mean
    return Parent(steps, discount, (strength + discount * float((mean * many).sum())) / kinds, total + strength)


@dataclass(frozen=True)
class LanguageModel:
    """Values of common words and pairs for every task, and tables with those of all others.

    The score of a text is a sum over its tokens: what a word adds as a dish of the parent
    and as a context that sends its guests there, and what a pair adds that was seen before.
    """

    common: np.ndarray  # hashes of common words, sorted
    base: np.ndarray  # their log10 (count + 1)
    word: np.ndarray  # what each adds to the score
    pairs: np.ndarray  # codes of frequent pairs, sorted
    gain: np.ndarray  # what each adds to the score
    unseen: float  # what a word adds that no training text holds
    tokens: int
    vocabulary: int
    parts: Parts
    seating: Seating  # of pairs of common words
    others: DataFrame  # packed values of all others: ``part``, ``codes``, ``gains`` and ``n`` of words;
    # for pairs of common words ``gains`` holds the guests who share a table with others


def _counts_of_counts(table: DataFrame, column: str) -> dict[int, int]:
    """How many rows have each value: at most about the root of twice the sum of all values."""
    return {r[column]: r["rows"] for r in table.groupBy(column).agg(F.count("*").alias("rows")).collect()}


def _least(shape: dict[int, int], most: int) -> int:
    """The least count so that at most ``most`` rows have it or a larger one."""
    least, held = max(shape, default=0) + 1, 0
    for count in sorted(shape, reverse=True):
        held += shape[count]
        if held > most:
            break
        least = count
    return least


def _guests(column: str) -> Column:
    return F.round(column).cast("long").alias(column)


def _tables_of(pairs: DataFrame, tables: Column) -> DataFrame:
    """Per word: ``crowd``, the tables in its own restaurant, and ``sent``, those that serve it elsewhere."""
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("before").alias("name"), tables.alias("crowd"), none.alias("sent")),
        F.struct(F.col("word").alias("name"), none.alias("crowd"), tables.alias("sent")),
    )
    return pairs.select(F.inline(sides)).groupBy("name").agg(F.sum("crowd").alias("crowd"), F.sum("sent").alias("sent"))


def _met(pairs: DataFrame, restaurants: DataFrame, parent: Parent, discount: float) -> DataFrame:
    """``pairs`` with ``open`` and ``chance`` of their words, null for common ones.

    Tasks hold the values of common words, which can stand in a large share of the pairs;
    the others meet their pairs in a shuffle, where none of them is large.
    """
    sides = {"before": ("open", STRENGTH + discount * F.col("crowd")), "word": ("chance", parent.chance(_guests("sent")))}
    for key, (name, value) in sides.items():
        few = pairs.filter(F.col(key) >= 0).withColumn(name, F.lit(None).cast("double"))
        many = restaurants.filter("name < 0").select(F.col("name").alias(key), value.alias(name))
        pairs = few.unionByName(pairs.filter(F.col(key) < 0).join(many, key))
    return pairs


def _seated(pairs: DataFrame, seating: Seating) -> DataFrame:
    """``pairs`` (``before``, ``word``, ``n``, ``open``, ``chance``) with their mean number of ``tables``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            tables = _mean_tables(n, seating.pull_of(batch), seating.discount, int(n.sum()) + len(n))
            yield pa.RecordBatch.from_arrays([batch["before"], batch["word"], batch["n"], pa.array(tables)], ["before", "word", "n", "tables"])

    return pairs.select("before", "word", "n", "open", "chance").mapInArrow(run, "before long, word long, n long, tables double")


def _mean_tables(n: np.ndarray, pull: np.ndarray, discount: float, seed: int) -> np.ndarray:
    generator = np.random.default_rng(seed)
    return seat(np.tile(n, DRAWS), np.tile(pull, DRAWS), discount, generator).reshape(DRAWS, -1).mean(0)


@dataclass(frozen=True)
class Seating:
    """How the pairs of common words are seated: repeatable, so that no task has to store it."""

    open: np.ndarray  # weight of a new table in each word's own restaurant
    chance: np.ndarray  # probability of each word in the parent restaurant
    discount: float
    frequent: int  # pairs seen so often are seated apart from the others

    def pull(self, code: np.ndarray) -> np.ndarray:
        before, word = _pair_of(code)
        return self.open[before].astype(np.float64) * self.chance[word]

    def pull_of(self, pairs: pa.RecordBatch | pa.Table) -> np.ndarray:
        """The weight of a new table for each pair's dish in its context, also where words are not common."""
        weight = np.ones(len(pairs))
        for key, name, common in (("before", "open", self.open), ("word", "chance", self.chance)):
            place, value = pairs[key].to_numpy(), pairs[name].fill_null(0.0).to_numpy().copy()
            value[place >= 0] = common[place[place >= 0]]
            weight *= value
        return weight

    def seated(self, part: int, code: np.ndarray, n: np.ndarray, often: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(code, n, tables) of the frequent pairs of a part, or of all others.

        One customer takes one table; only pairs seen more than once are seated by chance.
        """
        kept = (n >= self.frequent) == often
        code, n = code[kept], n[kept]
        tables, more = np.ones(len(n)), n > 1
        tables[more] = _mean_tables(n[more], self.pull(code[more]), self.discount, 2 * part + often)
        return code, n, tables


def _seating(restaurants: DataFrame, parent: Parent, discount: float, size: int, frequent: int) -> Seating:
    held = restaurants.filter("name >= 0").select("name", "crowd", parent.chance(F.round("sent").cast("long")).alias("chance")).toArrow()
    opens, chance = np.full(size, STRENGTH), np.zeros(size)
    opens[held["name"].to_numpy()] += discount * held["crowd"].to_numpy()
    chance[held["name"].to_numpy()] = held["chance"].to_numpy()
    return Seating(opens.astype(np.float32), chance.astype(np.float32), discount, frequent)


def _common_tables(pairs: DataFrame, parts: Parts, size: int, seating: Seating | None) -> DataFrame:
    """``_tables_of`` for pairs of common words, with one table each where there is no ``seating``.

    Each task adds up its pairs and writes the sums in stretches of words.
    """
    stretch = 1 << 14

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowd, sent = np.zeros(size), np.zeros(size)
        for part, code, n in parts.read(batches):
            for code, _, tables in [seating.seated(part, code, n, often) for often in (False, True)] if seating else [(code, n, None)]:
                before, word = _pair_of(code)
                crowd += np.bincount(before, tables, size)
                sent += np.bincount(word, tables, size)
        if crowd.any():
            place = np.arange(size) // stretch
            yield pa.RecordBatch.from_arrays(_packed(place, crowd.astype(np.float32), sent.astype(np.float32)), ["at", "crowd", "sent"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, *sides in zip(batch["at"].to_pylist(), batch["crowd"], batch["sent"], strict=True):
                sums[at] = sums.get(at, 0.0) + np.array([np.frombuffer(x.as_buffer(), np.float32) for x in sides], np.float64)
        for at, (crowd, sent) in sums.items():
            names = np.arange(len(crowd)) + at * stretch
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(crowd), pa.array(sent)], ["name", "crowd", "sent"])

    added = parts.common(pairs).mapInArrow(add, "at int, crowd binary, sent binary")
    return added.repartition("at").mapInArrow(total, "name long, crowd double, sent double")


def train(docs: DataFrame) -> LanguageModel:
    """Fit the model on all texts of ``docs``; null texts count as empty."""
    with shuffles_removed(docs.sparkSession):
        return _trained(docs)


def _trained(docs: DataFrame) -> LanguageModel:
    texts = docs.select("text")
    vocabulary = stored(texts.mapInArrow(_word_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    shape = _counts_of_counts(vocabulary, "n")
    tokens, least = int(sum(n * rows for n, rows in shape.items())), _least(shape, COMMON)
    top = vocabulary.filter(F.col("n") >= least).toArrow()
    common, count = top["code"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(common)
    common, count = common[order], count[order]
    size = len(common)

    parts = Parts(max(8, (tokens // _PART_TOKENS).bit_length()))
    pairs = stored(parts.count(texts, common))
    others = parts.others(pairs)

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rows = np.unique(_unpacked(batch["n"], np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(rows)], ["n", "rows"])

    pair_shape = {r["n"]: r["rows"] for r in pairs.mapInArrow(shapes, "n long, rows long").groupBy("n").agg(F.sum("rows").alias("rows")).collect()}
    discount, frequent = discount_of(pair_shape), _least(pair_shape, COMMON_PAIRS)

    def summed(*tables: DataFrame) -> DataFrame:
        every = reduce(DataFrame.unionByName, tables)
        return stored(every.groupBy("name").agg(F.sum("crowd").alias("crowd"), F.sum("sent").alias("sent")))

    first = stored(_tables_of(others, F.lit(1.0)))
    restaurants = summed(first, _common_tables(pairs, parts, size, None))
    parent = fit_parent(_counts_of_counts(restaurants.select(_guests("sent")), "sent"))
    for _ in range(SWEEPS):
        seating = _seating(restaurants, parent, discount, size, frequent)
        seated = stored(_seated(_met(others.filter("n > 1"), restaurants, parent, discount), seating))
        more = _tables_of(seated.filter("tables > 1"), F.col("tables") - 1)
        restaurants = summed(first, more, _common_tables(pairs, parts, size, seating))
        parent = fit_parent(_counts_of_counts(restaurants.select(_guests("sent")), "sent"))

    final = _seating(restaurants, parent, discount, size, frequent)
    unseen = float(np.log10(parent.new / parent.total))
    word = np.log10(final.open.astype(np.float64) / (STRENGTH + count)) + np.log10(final.chance.astype(np.float64)) - unseen
    opens, chance = STRENGTH + discount * F.col("crowd"), F.log10(parent.chance(_guests("sent"))) - unseen
    rare = vocabulary.filter(F.col("n") < least).select(F.col("code").bitwiseOR(F.lit(_SIGN)).alias("name"), "n")
    rare = rare.join(restaurants.filter("name < 0"), "name").select(
        F.col("name").alias("word"), (F.log10(opens / (STRENGTH + F.col("n"))) + chance).alias("gain"), "n"
    )
    some = seated.unionByName(others.filter("n = 1").withColumn("tables", F.lit(1.0)))
    some = _met(some, restaurants, parent, discount).unionByName(rare, allowMissingColumns=True)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            pairs, words = table.filter(pc.is_valid(table["before"])), table.filter(pc.is_null(table["before"]))
            code = np.r_[
                _rare_code(*(pairs[x].to_numpy().view(np.uint64) for x in ("before", "word"))), scramble(words["word"].to_numpy().view(np.uint64))
            ]
            guests = pairs["n"].to_numpy() - discount * pairs["tables"].to_numpy()
            gain = np.r_[np.log10(1 + guests / final.pull_of(pairs)), words["gain"].to_numpy()]
            n, order = np.r_[np.zeros(len(pairs), np.int64), words["n"].to_numpy()], np.argsort(code)
            columns = code[order], gain[order].astype(np.float32), n[order]
            return pa.RecordBatch.from_arrays(_packed(parts.of_others(columns[0]), *columns), ["part", "codes", "gains", "n"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= _FLUSH // 2:
                yield rows(held)
                held, size = [], 0
        if size:
            yield rows(held)

    def top_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, code, n in parts.read(batches):
            code, n, tables = seating.seated(part, code, n, True)
            gain = np.log10(1 + (n - discount * tables) / final.pull(code)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(gain)], ["code", "gain"])

    def other_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, code, n in parts.read(batches):
            code, n, tables = seating.seated(part, code, n, False)
            guests = (n - discount * tables).astype(np.float32)
            columns = _packed(np.full(len(code), part), code.astype(np.uint32), guests, np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(columns, ["part", "codes", "gains", "n"])

    top = parts.common(pairs).mapInArrow(top_gains, "code long, gain float").toArrow()
    code = top["code"].to_numpy().view(np.uint64)
    order = np.argsort(code)
    values = "part int, codes binary, gains binary, n binary"
    return LanguageModel(
        common, np.log10(count + 1.0), word, code[order], top["gain"].to_numpy()[order], unseen, tokens, int(sum(shape.values())), parts, final,
        parts.common(pairs).mapInArrow(other_guests, values).unionByName(stored(some.mapInArrow(packed, values))),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of each text (``doc_id``, ``text``) under the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (the
    add-one unigram model's) and ``score``. A null or empty text is one end token. Every
    row is scored on its own, also where its doc_id is missing or repeats. ``docs`` should be
    a stored table: a lost task must find its rows in the same order again.
    """
    floor = float(np.log10(float(model.tokens + model.vocabulary + 1)))
    common, log_count, of_word, pairs, gain, unseen = model.common, model.base, model.word, model.pairs, model.gain, model.unseen
    parts, seating, tokens_trained = model.parts, model.seating, model.tokens

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of each text, and its questions to the parts, for some texts at a time."""

        def rows(known: list[np.ndarray], asked: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            texts = np.concatenate(known, 1)
            some, code, owner = (np.concatenate(column) for column in zip(*asked, strict=True))
            some.sort()
            pair, group = some >> np.uint64(16), texts[0, 0]
            held = _places(pairs, pair)
            met = held >= 0
            texts[6] = (texts[6].view(np.float64) + np.bincount(some[met].astype(np.uint16), gain[held[met]], texts.shape[1])).view(np.int64)
            some, pair, order = some[~met], pair[~met], np.argsort(code)
            code, owner = code[order], owner[order]
            for kind, columns in (
                (2, _packed(np.full(texts.size, group % (1 << parts.bits)), texts.ravel(), np.zeros(0, np.uint16))),
                (1, _packed(parts.of_common(pair), pair.astype(np.uint32), some.astype(np.uint16))),
                (1, _packed(parts.of_others(code), code, owner.astype(np.uint16))),
            ):
                size = len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [columns[0], pa.array(np.full(size, kind, np.int32)), pa.array(np.full(size, group)), *columns[1:], pa.array([b""] * size, pa.binary())],
                    ["part", "kind", "group", "codes", "gains", "n"],
                )

        known, asked, texts, size = [], [], 0, 0
        for whole in batches:
            for batch in (whole.slice(start, _TEXTS) for start in range(0, len(whole), _TEXTS)):
                for part in words(batch["text"], lower=True):
                    if known and (size >= _FLUSH or texts + part.rows > 2 * _TEXTS):
                        yield from rows(known, asked)
                        known, asked, texts, size = [], [], 0, 0
                    row, token = _stream(part)
                    place, word, before = _named(common, token)
                    both, seen = (word | before) >> np.uint64(63) == 0, place >= 0
                    pair, owner = _pair_code(before[both], word[both]), row[both]
                    tokens = np.bincount(row, minlength=part.rows)
                    base = np.bincount(row[seen], log_count[place[seen]], part.rows) - tokens * floor
                    score = np.bincount(row[seen], of_word[place[seen]], part.rows) + tokens * unseen
                    own, doc = (batch[name].slice(part.first_row, part.rows) for name in ("row", "doc_id"))
                    known.append(np.array([
                        own.to_numpy(), doc.fill_null(0).to_numpy(), doc.is_valid().to_numpy(zero_copy_only=False), tokens,
                        np.bincount(row[seen], minlength=part.rows), base.view(np.int64), score.view(np.int64),
                    ]))
                    asked.append((
                        pair << np.uint64(16) | (owner + texts).astype(np.uint64),
                        np.r_[scramble(word[~seen]), _rare_code(before[~both], word[~both])], np.r_[row[~seen], row[~both]] + texts,
                    ))
                    texts += part.rows
                    size += len(token)
        if known:
            yield from rows(known, asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The values of each part stand before the questions to it."""
        now, held, table = -1, [], None
        for batch in batches:
            out = []
            for part, kind, group, *packed in zip(*(batch[x].to_pylist() for x in ("part", "kind", "group", "codes", "gains", "n")), strict=True):
                if part != now:
                    now, held, table = part, [], None
                if kind == 2:
                    out.append((group, packed[0], b"", b"", b""))
                    continue
                codes = np.frombuffer(packed[0], np.uint64 if part >> parts.bits else np.uint32)
                if kind == 0:
                    held.append((codes, np.frombuffer(packed[1], np.float32), np.frombuffer(packed[2], np.int64)))
                    continue
                if held and table is None:
                    table = [np.concatenate(column) for column in zip(*held, strict=True)]
                    order = np.argsort(table[0]) if len(held) > 1 else slice(None)
                    table, held = [column[order] if len(column) else column for column in table], []
                if table is not None:
                    place = _places(table[0], codes)
                    met = place >= 0
                    value, n = table[1][place[met]], table[2]
                    if part >> parts.bits:
                        n = n[place[met]]
                    else:
                        value = np.log10(1 + value / seating.pull(parts.codes(part, codes[met].astype(np.uint64)))).astype(np.float32)
                    out.append((group, b"", np.frombuffer(packed[1], np.uint16)[met].tobytes(), value.tobytes(), n.tobytes()))
            if out:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), [pa.int64(), *[pa.binary()] * 4], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "texts", "owner", "gains", "n"])

    def total(table: pa.Table) -> pa.Table:
        """Sums for each text of a group."""
        texts = _unpacked(table["texts"], np.int64).reshape(7, -1)
        _, doc, valid, tokens, seen, base, score = texts
        base, score, seen = base.view(np.float64).copy(), score.view(np.float64).copy(), seen.copy()
        with_n = pc.greater(pc.binary_length(table["n"]), 0)
        for rows in (table.filter(with_n), table.filter(pc.invert(with_n))):
            owner = _unpacked(rows["owner"], np.uint16)
            score += np.bincount(owner, _unpacked(rows["gains"], np.float32), len(doc))
            n = _unpacked(rows["n"], np.int64)
            if len(n):
                base += np.bincount(owner, np.log10(n + 1.0), len(doc))
                seen += np.bincount(owner[n > 0], minlength=len(doc))
        columns = [pa.array(doc, mask=valid == 0), pa.array(tokens), pa.array(seen), pa.array(np.full(len(doc), tokens_trained)), pa.array(base), pa.array(score)]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    columns = "part int, kind int, group long, codes binary, gains binary, n binary"
    asked = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(ask, columns)
    values = model.others.withColumns({"kind": F.lit(0), "group": F.lit(0).cast("long")})
    # Frequent words and pairs are scored already, so no part is asked for one value by a large share of the texts.
    met = values.unionByName(asked).repartition("part").sortWithinPartitions("part", "kind")
    answers = met.mapInArrow(answer, "group long, texts binary, owner binary, gains binary, n binary")
    return answers.groupBy("group").applyInArrow(
        total, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and perplexity of every document; a seventh of them is kept from training.

    A document without doc_id has a null ``held_out`` and takes no part in training.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scored = score(docs, train(docs.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
