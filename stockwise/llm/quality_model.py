"""Learned document quality: a factorisation machine.

Method: a document is a sparse vector of its hashed words, of structure
statistics (shares of capitals, digits, marks and repeated words, word and line
lengths, each as one of a few bins) and of metadata columns. Besides a weight,
each feature has a short vector of factors, and every pair of features adds the
product of their factor vectors, so that say many capitals count otherwise in a
short text than in a long one. All pairs together take linear time: their sum
is half the squared sum of the factors less the sum of their squares.

The machine learns on a bounded sample of labelled texts; scoring reads every
text whole, numpy working on a batch at a time.

Results for odd input: a NULL or empty text is scored by its structure and
metadata alone; NULL metadata is a value of its own; NULL labels and labels of
unknown documents are ignored; without labels of both kinds every score is 0.5;
equal rows get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockwise.llm.tokens import slices

#: Labelled texts that the machine learns from, about.
TRAINING_ROWS = 8_000
WORD_BUCKETS, BINS, META_BUCKETS = 1 << 14, 16, 1 << 8
RANK = 8
EPOCHS = 12
_BATCH = 128

#: What each byte of a text counts as; letters beyond ASCII are plain ones.
_LETTER, _CAPITAL, _DIGIT, _STOP, _MARK, _SPACE, _LINE = range(7)
_CLASS = np.zeros(256, np.int64)
_CLASS[33:127] = _MARK
for _bytes, _kind in (
    (b"abcdefghijklmnopqrstuvwxyz", _LETTER),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _CAPITAL),
    (b"0123456789", _DIGIT),
    (b".,;:!?'\"()-", _STOP),
    (b" \t\r\x0b\x0c", _SPACE),
    (b"\n", _LINE),
):
    _CLASS[list(_bytes)] = _kind

#: Shares that describe a text's structure; see ``_structure``.
STATISTICS = 9
FEATURES = WORD_BUCKETS + STATISTICS * BINS + META_BUCKETS


class Features(NamedTuple):
    """Sparse rows: the first entry of each, and every entry's feature and value."""

    first: np.ndarray
    feature: np.ndarray
    value: np.ndarray


class Machine(NamedTuple):
    constant: float
    weights: np.ndarray
    factors: np.ndarray


def _structure(texts: pa.Array, n_words: np.ndarray, distinct: np.ndarray, stutters: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1, a row per text, that do not depend on which
    words a text has."""
    ends = pc.binary_length(texts).to_numpy().astype(np.int64).cumsum()
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    row = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    count = np.bincount(row * 7 + _CLASS[data], minlength=7 * len(texts)).reshape(-1, 7).T
    letters = count[_LETTER] + count[_CAPITAL]
    total, words = np.maximum(count.sum(axis=0), 1), np.maximum(n_words, 1)
    return np.stack(
        [
            count[_CAPITAL] / np.maximum(letters, 1),
            count[_DIGIT] / total,
            count[_STOP] / words / 4,
            count[_MARK] / words / 4,
            letters / words / 20,
            count[_LINE] / words,
            distinct / words,
            stutters / words,
            np.log2(n_words + 1) / 16,
        ],
        axis=1,
    )


def describe(batch: pa.RecordBatch, metadata: Sequence[str]) -> Features:
    """The features of a batch's ``text`` and ``metadata`` columns. Every row
    has its structure and metadata, and each of its words once."""
    rows = batch.num_rows
    texts = pc.fill_null(batch.column("text"), "")
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    code, row = words.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    if "" in distinct:  # white space at either end leaves an empty string
        real = code != distinct.index("")
        code, row = code[real], row[real]
    pairs = np.unique(row * len(distinct) + code)
    of_row = pairs // max(len(distinct), 1)
    each = np.bincount(of_row, minlength=rows)
    again = (np.diff(code) == 0) & (np.diff(row) == 0)
    shares = _structure(texts, np.bincount(row, minlength=rows), each, np.bincount(row[1:][again], minlength=rows))
    bins = np.minimum(BINS * np.sqrt(np.clip(shares, 0, 1)), BINS - 1).astype(np.int64)
    bucket = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % WORD_BUCKETS for w in distinct), np.int64, len(distinct))

    parts = [(of_row, bucket[pairs % max(len(distinct), 1)], 1 / np.sqrt(np.maximum(each, 1))[of_row])]
    every, one = np.arange(rows), np.ones(rows)
    parts += [(every, WORD_BUCKETS + k * BINS + bins[:, k], one) for k in range(STATISTICS)]
    for name in metadata:
        values = (crc32(f"{name}={v}".encode("utf-8", "surrogatepass")) % META_BUCKETS for v in batch.column(name).to_pylist())
        parts.append((every, FEATURES - META_BUCKETS + np.fromiter(values, np.int64, rows), one))
    row, feature, value = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(row, kind="stable")
    return Features(np.searchsorted(row[order], every), feature[order], value[order].astype(np.float32))


def _sums(machine: Machine, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each entry's scaled factors, their sum by row, and every row's log-odds."""
    scaled = machine.factors[x.feature] * x.value[:, None]
    total = np.add.reduceat(scaled, x.first, axis=0)
    squares = np.add.reduceat(scaled**2, x.first, axis=0)
    linear = np.add.reduceat(machine.weights[x.feature] * x.value, x.first)
    return scaled, total, machine.constant + linear + (total**2 - squares).sum(axis=1) / 2


def score(machine: Machine, x: Features) -> np.ndarray:
    """The chance of each row to be of good quality."""
    if not len(x.first):
        return np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(_sums(machine, x)[2].astype(np.float64), -30, 30)))


def _rows(x: Features, chosen: np.ndarray) -> Features:
    ends = np.append(x.first[1:], len(x.feature))
    size = (ends - x.first)[chosen]
    first = np.cumsum(size) - size
    entries = np.repeat(x.first[chosen] - first, size) + np.arange(size.sum())
    return Features(first, x.feature[entries], x.value[entries])


def fit(x: Features, truth: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> Machine:
    """Learn by gradient steps on small batches, each parameter's steps
    shrinking as its slopes add up (AdaGrad)."""
    draw = np.random.default_rng(seed)
    share = truth.mean() if len(truth) else 0.5
    if len(set(truth.tolist())) < 2:
        return Machine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, RANK), np.float32))
    # The linear weights are the first column, the factors the others.
    table = np.column_stack([np.zeros(FEATURES), draw.normal(0, 0.05, (FEATURES, RANK))]).astype(np.float32)
    seen = np.full_like(table, 1e-3)
    constant = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        order = draw.permutation(len(truth))
        for at in range(0, len(order), _BATCH):
            chosen = order[at : at + _BATCH]
            part = _rows(x, chosen)
            scaled, total, odds = _sums(Machine(constant, table[:, 0], table[:, 1:]), part)
            miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - truth[chosen]) / len(chosen)
            row = np.repeat(np.arange(len(chosen)), np.diff(np.append(part.first, len(part.feature))))
            by_entry = (miss[row] * part.value)[:, None]
            slopes = np.column_stack([by_entry, by_entry * (total[row] - scaled)])
            used, place = np.unique(part.feature, return_inverse=True)
            slope = np.stack([np.bincount(place, column, len(used)) for column in slopes.T], axis=1) + 1e-5 * table[used]
            seen[used] += slope**2
            table[used] -= 0.05 * slope / np.sqrt(seen[used])
            constant -= 0.05 * float(miss.sum())
    return Machine(constant, table[:, 0].copy(), table[:, 1:].copy())


def _columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Numbers among the metadata count by their order of magnitude."""
    numbers = {f.name for f in docs.schema if isinstance(f.dataType, NumericType)}
    size = lambda name: F.floor(F.log2(F.abs(F.col(name)) + 1))
    kinds = [(size(c) if c in numbers else F.col(c)).cast("string").alias(c) for c in metadata]
    return [F.col("doc_id").cast("long"), F.col("text").cast("string"), *kinds]


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), rows: int = TRAINING_ROWS) -> Machine:
    """Learn from about ``rows`` rows of ``labels`` (``doc_id`` and ``quality``,
    1 for good and 0 for bad), chosen by a hash of the id."""
    known = labels.select(F.col("doc_id").cast("long").alias("__id"), F.col("quality").cast("int").alias("__quality")).dropna()
    share = min(1.0, rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["__id"])
    # The sample's size is bounded above, so the documents need no shuffle.
    texts = docs.select(*_columns(docs, metadata)).join(F.broadcast(sample), F.col("doc_id") == F.col("__id"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            x = describe(batch, metadata)
            ends = pa.array(np.append(x.first, len(x.feature)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(a)) for a in (x.feature.astype(np.int32), x.value)]
            yield pa.RecordBatch.from_arrays([batch.column("__id"), batch.column("__quality"), *lists], ["id", "quality", "feature", "value"])

    found = texts.mapInArrow(number, "id long, quality int, feature array<int>, value array<float>").toArrow()
    found = found.sort_by("id").combine_chunks()
    if not found.num_rows:
        return fit(Features(*(np.zeros(0, np.int64),) * 3), np.zeros(0))
    feature, value = (found.column(c).combine_chunks() for c in ("feature", "value"))
    size = pc.list_value_length(feature).to_numpy().astype(np.int64)
    x = Features(np.cumsum(size) - size, feature.flatten().to_numpy(), value.flatten().to_numpy())
    return fit(x, found.column("quality").to_numpy().astype(np.float32))


def predict(docs: DataFrame, machine: Machine, metadata: Sequence[str] = (), cut: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (the chance of good quality) and ``predicted`` (1
    from ``cut`` on, else 0) of every row of ``docs``."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            chance = score(machine, describe(batch, metadata))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chance, pa.float64()), pa.array((chance >= cut).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select(*_columns(docs, metadata)).mapInArrow(rate, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of documents whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def rate_documents(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), cut: float = 0.3) -> DataFrame:
    """Learn from four fifths of ``labels`` and rate all of ``docs``;
    ``held_out`` marks the fifth to measure accuracy on."""
    machine = train(docs, labels.where(~held_out(F.col("doc_id"))), metadata)
    rated = predict(docs, machine, metadata, cut)
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
