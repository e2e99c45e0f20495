"""Quality classifier: a linear support vector machine on naive Bayes features.

A text's features are the words and word shapes that occur in it, as n-grams, hashed
into a fixed number of columns. A shape is a word's pattern of lower-case letters,
capitals, digits and punctuation, marked when the word repeats the one before. Each
column is scaled by the log ratio of its frequency in the two classes, and a hinge-loss
model is fitted on top by dual coordinate descent. Margins become probabilities by a
logistic curve fitted on rows that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.llm.tables import read
from telemetra.llm.words import Words, hash_spans, scramble, words

COLUMNS = 1 << 18
#: Labelled texts that a model is fitted on at most; more are sampled down to about this.
SAMPLE = 12_000
ACCEPTED = 0.7

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[97:123] = _CLASS[128:] = ord("x")
_CLASS[65:91] = ord("X")
_CLASS[48:58] = ord("9")


def _shapes(part: Words) -> np.ndarray:
    """A hash of each word's pattern of character classes, runs of a class taken as one."""
    kinds = _CLASS[part.data]
    turns = np.r_[True, kinds[1:] != kinds[:-1]][: len(kinds)]
    turns[part.start] = True
    place = np.r_[0, np.cumsum(turns)]
    shape = hash_spans(kinds[turns], place[part.start], place[part.end])
    again = np.r_[False, (part.hash[1:] == part.hash[:-1]) & (part.row[1:] == part.row[:-1])][: len(shape)]
    return shape + again.astype(np.uint64)


def features(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the distinct features of each text, in order of rows."""
    shapes = Words(part.first_row, part.rows, part.data, part.start, part.end, part.row, _shapes(part))
    found = [(part.row, part.hash), *(shapes.ngrams(n) for n in (1, 2, 3))]
    codes = [
        row.astype(np.int64) * COLUMNS + (scramble(hashed + np.uint64(k)) >> np.uint64(46)).astype(np.int64)
        for k, (row, hashed) in enumerate(found)
    ]
    distinct = np.unique(np.concatenate(codes))
    return distinct // COLUMNS, distinct % COLUMNS


@dataclass(frozen=True)
class QualityModel:
    """Weights of the feature columns, and the logistic curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, part: Words) -> np.ndarray:
        row, column = features(part)
        count = np.maximum(np.bincount(row, minlength=part.rows), 1)
        margin = np.bincount(row, self.weights[column], part.rows) / np.sqrt(count) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def _descend(rows: list[np.ndarray], scale: np.ndarray, sign: np.ndarray, cost: np.ndarray, epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model by dual coordinate descent."""
    weights, bias = np.zeros(len(scale)), 0.0
    values = [scale[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    dual = np.zeros(len(rows))
    generator = np.random.default_rng(5)
    for _ in range(epochs):
        for i in generator.permutation(len(rows)):
            slack = 1 - sign[i] * (weights[rows[i]] @ values[i] + bias)
            new = min(max(dual[i] + slack / norms[i], 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def _logistic(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton's method."""
    design = np.c_[margin, np.ones(len(margin))]
    # Smoothed targets keep the curve finite where the classes are separable.
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        bend = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, design.T @ (chance - target))
        curve -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


def fit(rows: list[np.ndarray], label: np.ndarray, cost: float = 4.0, epochs: int = 12) -> QualityModel:
    """A model of feature columns per text and labels 0 or 1.

    Without examples of both classes every text gets the smoothed share of label 1.
    """
    if len(label) < 10 or label.min() == label.max():
        share = (label.sum() + 1) / (len(label) + 2)
        return QualityModel(np.zeros(COLUMNS), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(label)) % 5 == 0
    learned = np.flatnonzero(~held)
    counts = [np.ones(COLUMNS), np.ones(COLUMNS)]
    for i in learned:
        counts[int(label[i])][rows[i]] += 1
    ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
    sign = np.where(label[learned] == 1, 1.0, -1.0)
    balance = np.where(sign > 0, len(sign) / max(1, 2 * (sign > 0).sum()), len(sign) / max(1, 2 * (sign < 0).sum()))
    weights, bias = _descend([rows[i] for i in learned], ratio, sign, cost * balance, epochs)
    weights *= ratio
    margin = np.array([weights[r].sum() / np.sqrt(max(len(r), 1)) + bias for r in rows])
    return QualityModel(weights, bias, *_logistic(margin[held], label[held]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch["text"]):
            row, column = features(part)
            offsets = np.searchsorted(row, np.arange(part.rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(column.astype(np.int32)))
            known = batch.slice(part.first_row, part.rows)
            yield pa.RecordBatch.from_arrays([known["doc_id"], known["label"], lists], ["doc_id", "label", "columns"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, label) marks 0 or 1.

    About ``sample`` labelled texts are used at most, picked by a hash of their id.
    """
    known = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    picked = known.filter(F.shiftrightunsigned(F.xxhash64(F.lit(9), "doc_id"), 33) < int(share * (1 << 31)))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "label")), "doc_id")
    table = texts.mapInArrow(_feature_rows, "doc_id long, label int, columns array<int>").toArrow().sort_by("doc_id")
    lists = table["columns"].combine_chunks()
    flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
    return fit([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], table["label"].to_numpy())


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality.

    Null and empty texts have no features and get the score of that case. A column that
    already has the name is replaced.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(part) for part in words(batch["text"])]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found).astype(float))], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def held_out(doc_id: Column | str) -> Column:
    """Rows kept from training: a quarter, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(4)) == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = train(docs, labels.filter(~held_out("doc_id")))
    slim = docs.withColumn("held_out", held_out("doc_id"))
    return score(slim, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
