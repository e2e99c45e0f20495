"""Sampled SentencePiece segmentation and its exact inverse.

A text is cut before every space that follows another character, and long stretches
without one also wherever no piece of the vocabulary reaches over. Such cuts are part of
every segmentation, so what lies between them can be drawn on its own. For each distinct
stretch, forward filtering sums the probability of every way to reach each byte by pieces
of the vocabulary. Backward sampling then draws one way from the end, with random numbers
that follow from the row's key and the place in its text, so a row gets the same pieces in
any partition. Stretches that stay long are walked byte by byte with rescaled sums. Bytes
outside the vocabulary have pieces of their own, and decoding gives back every text byte
by byte. Memory grows with a text's size only by its pieces; very long texts are worked on
in parts.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.llm.tables import read
from telemetra.llm.words import SpanHashes, hash_spans, scramble

#: Bytes of text that are segmented at once, and that long stretches are walked by.
SLICE_BYTES = 1 << 20
WALK_BYTES = 1 << 16
#: Stretches up to this many bytes share one lattice, whose sums need no rescaling.
STRETCH = 48
#: A byte that no text holds, so no piece matches across it.
_GAP = 0xFF
_SPACE, _MARK = 32, "▁"
_BYTE_WEIGHT = 1e-6


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes in one buffer, their probabilities, and a hash table to find them."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    weight: np.ndarray
    of_byte: np.ndarray
    hash: np.ndarray
    tables: tuple[np.ndarray, ...]
    sizes: np.ndarray

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(len(hashed), -1, np.int32)
        for k, table in enumerate(self.tables):
            place = table[(hashed >> np.uint64(44 - 12 * k)) & np.uint64(0xFFFFF)]
            found = np.where((place >= 0) & (self.hash[place] == hashed), place, found)
        return found


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    Models of merge ranks hold no probabilities: the piece of rank r gets one in
    proportion to 1 / (r + 10). Models with log probabilities keep theirs.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    ranks = bool((scores == np.round(scores)).all())
    weight = 1 / (np.where(scores < -1e8, 0, -scores) + 10) if ranks else np.exp(np.maximum(scores, -25))
    texts, of_byte = [], np.full(256, -1, np.int32)
    for i in ids:
        if model.is_byte(i):
            of_byte[int(model.id_to_piece(i)[3:5], 16)] = i
            texts.append(bytes([int(model.id_to_piece(i)[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(model.id_to_piece(i).replace(_MARK, " ").encode())
    if (of_byte < 0).any():
        raise ValueError("the model needs a piece for every byte")
    length = np.array([len(t) for t in texts])
    start = np.cumsum(length) - length
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashed = hash_spans(data, start, start + length)
    plain = np.array([len(t) > 0 and not model.is_byte(i) for i, t in enumerate(texts)])
    tables, left = [], np.flatnonzero(plain)
    for k in range(3):
        table = np.full(1 << 20, -1, np.int32)
        slot = ((hashed[left] >> np.uint64(44 - 12 * k)) & np.uint64(0xFFFFF)).astype(np.int64)
        table[slot] = left
        tables.append(table)
        left = left[table[slot] != left]
        if not len(left):
            break
    if len(left):
        raise ValueError("pieces collide in all hash tables")
    weight = np.where(plain, weight / weight[plain].sum(), _BYTE_WEIGHT)
    return Vocabulary(data, start, length, weight, of_byte, hashed, tuple(tables), np.unique(length[plain]))


def _uncrossed(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """For each place from 0 to the end: whether no piece reaches over it."""
    hashes = SpanHashes(data)
    change = np.zeros(len(data) + 2, np.int32)
    for size in vocabulary.sizes[(vocabulary.sizes > 1) & (vocabulary.sizes <= len(data))]:
        start = np.arange(len(data) - size + 1)
        hit = start[vocabulary.find(hashes.of(start, start + size)) >= 0]
        change[hit + 1] += 1
        change[hit + size] -= 1
    return np.cumsum(change)[:-1] == 0


def _stretches(data: np.ndarray, edge: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Where the stretches start: at texts, at spaces after other characters, and where no piece reaches over."""
    space = data == _SPACE
    begins = np.r_[True, space[1:] & ~space[:-1]]
    begins[edge[:-1][edge[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    length = np.diff(np.r_[start, len(data)])
    far = length > STRETCH
    if far.any():
        # The long stretches one after the other, each followed by a gap.
        size = length[far] + 1
        first = np.cumsum(size) - size
        spots = np.repeat(start[far] - first, size) + np.arange(int(size.sum()))
        gap = first + size - 1
        text = data[np.minimum(spots, len(data) - 1)]
        text[gap] = _GAP
        free = _uncrossed(text, vocabulary)[:-1]
        free[gap] = False
        begins[spots[free]] = True
        start = np.flatnonzero(begins)
    return start


def _walk(data: np.ndarray, stream: np.uint64, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids drawn for one stretch of any length.

    The last piece of a way to each place is drawn as soon as the sums of the places before
    it are known, so only the sums within the reach of one piece are kept.
    """
    longest = int(vocabulary.sizes[-1])
    last = array("i", [0])
    sums = [0.0] * (longest - 1) + [1.0]
    for first in range(0, len(data), WALK_BYTES):
        stop, begin = min(len(data), first + WALK_BYTES), max(0, first - longest)
        text = data[begin:stop]
        hashes, ends, pieces = SpanHashes(text), [], []
        for size in vocabulary.sizes:
            end = np.arange(max(first + 1, size), stop + 1) - begin
            if not len(end):
                continue
            found = vocabulary.find(hashes.of(end - size, end))
            if size == 1:
                found = np.where(found >= 0, found, vocabulary.of_byte[text[end - 1]])
            ends.append(end[found >= 0])
            pieces.append(found[found >= 0])
        end, piece = np.concatenate(ends), np.concatenate(pieces)
        order = np.argsort(end, kind="stable")
        end, piece = end[order], piece[order]
        places = np.arange(first + 1, stop + 1)
        bounds = np.searchsorted(end, places - begin, side="right").tolist()
        lucks = ((scramble(stream + places.astype(np.uint64)) >> np.uint64(11)) / 2.0**53).tolist()
        size, weight, piece = vocabulary.length[piece].tolist(), vocabulary.weight[piece].tolist(), piece.tolist()
        low = 0
        for place, (high, luck) in enumerate(zip(bounds, lucks, strict=True), longest):
            total, steps = 0.0, []
            for k in range(low, high):
                total += sums[place - size[k]] * weight[k]
                steps.append(total)
            last.append(piece[low + min(bisect_right(steps, luck * total), high - low - 1)])
            sums.append(total)
            if total < 1e-9:
                sums[-longest:] = [value / total for value in sums[-longest:]]
            low = high
        sums = sums[-longest:]
    ids, place = array("i"), len(data)
    while place:
        ids.append(last[place])
        place -= int(vocabulary.length[last[place]])
    return np.frombuffer(ids, np.int32)[::-1]


def _filter(data: np.ndarray, first: np.ndarray, length: np.ndarray, vocabulary: Vocabulary):
    """Forward filtering of distinct stretches: (first place, cumulative chances, pieces)."""
    base = np.cumsum(length + 1) - (length + 1)
    places = int((length + 1).sum())
    reach, count, width = np.zeros(places), np.zeros(places, np.int64), 8
    reach[base] = 1
    chance, piece = np.zeros((places, width)), np.zeros((places, width), np.int32)
    # One copy of each stretch, so that spans can be hashed from running sums.
    spots = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    text, begin = data[spots], np.cumsum(length) - length
    hashes = SpanHashes(text)
    for end in range(1, int(length.max()) + 1):
        alive = np.flatnonzero(length >= end)
        here = base[alive] + end
        for size in vocabulary.sizes[vocabulary.sizes <= end]:
            stop = begin[alive] + end
            found = vocabulary.find(hashes.of(stop - size, stop))
            if size == 1:
                found = np.where(found >= 0, found, vocabulary.of_byte[text[stop - 1]])
            hit = np.flatnonzero(found >= 0)
            if not len(hit):
                continue
            to, what = here[hit], found[hit]
            slot = count[to]
            if slot.max() >= width:
                chance, piece = (np.concatenate([t, np.zeros_like(t)], axis=1) for t in (chance, piece))
                width *= 2
            reach[to] += reach[to - size] * vocabulary.weight[what]
            chance[to, slot], piece[to, slot] = reach[to], what
            count[to] += 1
    chance = np.divide(chance, reach[:, None], out=chance)
    chance[np.arange(width)[None] >= (count - 1)[:, None]] = 2  # the last piece takes the rest
    return base, chance.astype(np.float32), piece


def encode(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, seed: int = 0) -> pa.Array:
    """Piece ids of each text; ``keys`` are numbers that stand for the rows. Null stays null."""
    texts = texts.cast(pa.large_string())
    filled = texts.fill_null("")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    body = filled.buffers()[2]
    whole = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    ids, sizes, row = [], [], 0
    while row < len(filled):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        data = whole[offsets[row] : offsets[last]]
        streams = scramble(keys[row:last].astype(np.uint64) + np.uint64(seed))
        if len(data) > SLICE_BYTES:
            found = _encode_long(data, streams, vocabulary)
            held = np.array([len(found)])
        else:
            found, held = _encode_slice(data, offsets[row : last + 1] - offsets[row], streams, vocabulary)
        ids.append(found)
        sizes.append(held)
        row = last
    bounds = np.r_[0, np.cumsum(np.concatenate(sizes))] if sizes else np.zeros(1, np.int64)
    flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32())
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat, mask=texts.is_null() if len(texts) else None)


def _part_end(data: np.ndarray, begin: int, vocabulary: Vocabulary) -> int:
    """Where the part of a long text that starts at ``begin`` ends: at a place that no piece reaches over.

    That is the last such place within a slice, or else the next one after it.
    """
    longest = int(vocabulary.sizes[-1])

    def free(low: int, high: int) -> np.ndarray:
        """Such places after ``low``, up to ``high``."""
        context = max(begin, low - longest)
        places = np.flatnonzero(_uncrossed(data[context : high + longest], vocabulary)) + context
        return places[(places > low) & (places <= high)]

    limit = begin + SLICE_BYTES
    if limit >= len(data):
        return len(data)
    for high in range(limit, begin, -WALK_BYTES):
        found = free(max(begin, high - WALK_BYTES), high)
        if len(found):
            return int(found[-1])
    for low in range(limit, len(data), WALK_BYTES):
        found = free(low, min(len(data), low + WALK_BYTES))
        if len(found):
            return int(found[0])
    return len(data)


def _place_streams(streams: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The random stream of a stretch follows from the row's key and the place in its text."""
    return streams + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _encode_long(data: np.ndarray, stream: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids of one text that is longer than a slice, part by part."""
    ids, begin = [], 0
    while begin < len(data):
        end = _part_end(data, begin, vocabulary)
        part = data[begin:end]
        if len(part) > SLICE_BYTES:
            ids.append(_walk(part, _place_streams(stream, np.array([begin])), vocabulary))
        else:
            ids.append(_encode_slice(part, np.array([0, len(part)]), stream, vocabulary, begin)[0])
        begin = end
    return np.concatenate(ids)


def _encode_slice(data: np.ndarray, edge: np.ndarray, streams: np.ndarray, vocabulary: Vocabulary, offset: int = 0):
    """(piece ids in order, pieces of each row); ``offset`` is where the slice starts in its text."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(streams), np.int64)
    start = _stretches(data, edge, vocabulary)
    length = np.diff(np.r_[start, len(data)])
    row = np.searchsorted(edge, start, side="right") - 1
    stream = _place_streams(streams[row], start - edge[row] + offset)
    drawn, count = [], np.zeros(len(start), np.int64)
    walked = {}
    for far in np.flatnonzero(length > STRETCH).tolist():
        walked[far] = _walk(data[start[far] : start[far] + length[far]], stream[far : far + 1], vocabulary)
        count[far] = len(walked[far])
    active = np.flatnonzero(length <= STRETCH)
    if len(active):
        begin, size = start[active], length[active]
        _, first, kind = np.unique(hash_spans(data, begin, begin + size), return_index=True, return_inverse=True)
        base, chance, piece = _filter(data, begin[first], size[first], vocabulary)
        at, floor = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        at[active], floor[active] = base[kind] + size, base[kind]
    step = 0
    while len(active):
        place = at[active]
        luck = (scramble(stream[active] + np.uint64(step)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        slot = (chance[place] <= luck[:, None]).sum(1)
        chosen = piece[place, slot]
        drawn.append((active, chosen))
        count[active] += 1
        at[active] = place - vocabulary.length[chosen]
        active = active[at[active] > floor[active]]
        step += 1
    after = np.cumsum(count)
    ids = np.empty(int(after[-1]), np.int32)
    for back, (which, chosen) in enumerate(drawn):
        ids[after[which] - 1 - back] = chosen
    for far, found in walked.items():
        ids[after[far] - len(found) : after[far]] = found
    return ids, np.bincount(row, count, len(streams)).astype(np.int64)


def decode(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that lists of piece ids stand for, byte by byte. Null stays null."""
    filled = pa.ListArray.from_arrays(pieces.offsets, pieces.values)
    bounds, ids = filled.offsets.to_numpy(), filled.values.to_numpy()
    ids, bounds = ids[bounds[0] : bounds[-1]], bounds - bounds[0]
    length = vocabulary.length[ids]
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    data = np.empty(total, np.uint8)
    for first in range(0, len(ids), 1 << 18):  # the places of all bytes at once would take much memory
        some = slice(first, first + (1 << 18))
        begin = int(ends[first] - length[first])
        spots = np.repeat(vocabulary.start[ids[some]] - (ends[some] - length[some]), length[some])
        data[begin : begin + len(spots)] = vocabulary.data[spots + np.arange(begin, begin + len(spots))]
    offsets = np.r_[0, ends][bounds].astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(pieces), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(pieces.is_valid(), texts, None)


def default_model() -> str:
    """The model file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model: str | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, ``n_pieces`` and ``lossless`` instead of ``text``.

    The segmentation of a row follows from its doc_id and ``seed``. ``lossless`` tells that
    the pieces decode to the same text. A null text has null pieces, an empty one none.
    Columns that already have these names are replaced.
    """
    vocabulary = load(model or default_model())
    docs = docs.drop("pieces", "n_pieces", "lossless")
    kept = [f for f in docs.schema if f.name != "text"]
    schema = T.StructType(
        [*kept, T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.IntegerType()), T.StructField("lossless", T.BooleanType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["doc_id"].cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
            pieces = encode(batch["text"], keys, vocabulary, seed)
            same = pc.equal(decode(pieces, vocabulary), batch["text"].cast(pa.large_string()))
            columns = [batch[f.name] for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pieces, pc.list_value_length(pieces), same], schema.names)
            del pieces, same, columns
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled piece ids of every document, checked against their decoded text."""
    return encoded(read(spark, folder, "documents").select("doc_id", F.col("text")))
