"""Removing passages that an earlier document already has.

A word goes if it lies in a window of ``WINDOW`` words whose exact sequence
also starts in a document with a smaller id.

Method: matching blocks, then windows, against an index of reference blocks.
Texts are cut into blocks at content-defined anchors (the smallest hash among
a window's ten-word sequences), so equal passages are cut alike wherever they
stand. A block that an earlier document has as a whole is a factor, and every
window inside it is a repeat; factors are not extended any further. Where a
repeated passage starts or ends, the block around its anchor differs between
documents: only at those factor boundaries are single windows compared. An
anchor that just one document has ends the search for its block at once.

The index is a table that Spark deals out by anchor, so each block meets only
the references that could match it, and a passage in a third of all documents
is reduced to its smallest id before the shuffle.

Results for odd input: a NULL or empty text, or one shorter than a window,
loses nothing; repeats within one document, or between rows of equal id, stay;
a row without an id neither loses words nor makes others lose them; long texts
are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tokens import returning_memory, slices
from stockwise.operators.joins import lookup_join
from stockwise.sources.store import cut_lineage, drop_copies

WINDOW = 50
#: Words of the sequences that anchors are chosen among.
ANCHOR = 10

_BLOCK = "doc_id long, row int, anchor long, block long, start int, windows int"
_WINDOW_ROW = "doc_id long, row int, anchor long, content long, start int"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Words of a text searched at a time; their places take the low bits of a hash.
STRETCH = 1 << 24
_PLACE = np.uint64(STRETCH - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Windows:
    """Hashes of all word sequences of a slice of texts."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        words = lists.flatten().dictionary_encode()
        parent = pc.list_parent_indices(lists).to_numpy()
        distinct = words.dictionary.to_pylist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        filled = np.fromiter(map(bool, distinct), bool, len(distinct))
        at = words.indices.to_numpy()
        if not filled.all():  # white space at either end leaves an empty string
            real = filled[at]
            at, parent = at[real], parent[real]
        self.text = parent
        self.first = np.searchsorted(parent, np.arange(len(texts)))
        n = len(at)
        powers = np.full(n + 1, _BASE)
        powers[:1] = 1
        self._back = np.full(n + 1, _INVERSE)
        self._back[:1] = 1
        powers, self._back = np.cumprod(powers), np.cumprod(self._back)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes[at] * powers[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from ``start`` up to ``end``."""
        return _mix((self._sums[end] - self._sums[start]) * self._back[start])

    def _anchors(self, first: int, end: int) -> np.ndarray:
        """Where the anchor of each window of the words from ``first`` up to ``end`` starts."""
        places = np.arange(first, end - ANCHOR + 1)
        least = (self.of(places, places + ANCHOR) & ~_PLACE) | (places - first).astype(np.uint64)
        wide, width = WINDOW - ANCHOR + 1, 1
        while 2 * width <= wide:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wide:
            least = np.minimum(least[: width - wide], least[wide - width :])
        return (least & _PLACE).astype(np.int64) + first

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start, and where each one's anchor does."""
        n = len(self.text)
        if n < WINDOW:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Stretches overlap by a window less a word, so every window lies in one.
        stretches = range(0, n - WINDOW + 1, STRETCH - WINDOW + 1)
        found = np.concatenate([self._anchors(first, min(first + STRETCH, n)) for first in stretches])
        starts = np.flatnonzero(self.text[: n - WINDOW + 1] == self.text[WINDOW - 1 :])
        return starts, found[starts]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


@returning_memory
def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every text: runs of windows with one anchor."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        found = _Windows(batch.column("text"))
        starts, anchors = found.anchors()
        if not len(starts):
            continue
        new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
        begin, anchor = starts[new], anchors[new]
        windows = np.diff(np.append(new, len(starts)))
        content = found.of(begin, begin + windows + WINDOW - 1)
        placed = _mix(content + (anchor - begin).astype(np.uint64) + (windows.astype(np.uint64) << np.uint64(32)))
        text = found.text[begin]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(text)),
                batch.column("row").take(pa.array(text)),
                _signed(found.of(anchor, anchor + ANCHOR)),
                _signed(placed),
                pa.array((begin - found.first[text]).astype(np.int32)),
                pa.array(windows.astype(np.int32)),
            ],
            [c.split()[0] for c in _BLOCK.split(", ")],
        )


@returning_memory
def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the blocks listed in ``open`` (start and number)."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        found = _Windows(batch.column("text"))
        lists = batch.column("open")
        text = pc.list_parent_indices(lists).to_numpy()
        start, number = (f.to_numpy().astype(np.int64) for f in lists.flatten().flatten())
        before = np.cumsum(number) - number
        begin = np.repeat(found.first[text] + start - before, number) + np.arange(number.sum())
        text = np.repeat(text, number)
        starts, anchors = found.anchors()
        anchor = anchors[np.searchsorted(starts, begin)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(text)),
                batch.column("row").take(pa.array(text)),
                _signed(found.of(anchor, anchor + ANCHOR)),
                _signed(found.of(begin, begin + WINDOW)),
                pa.array((begin - found.first[text]).astype(np.int32)),
            ],
            [c.split()[0] for c in _WINDOW_ROW.split(", ")],
        )


def _rows(docs: DataFrame) -> DataFrame:
    """``row`` tells apart rows of one id whose texts differ."""
    text = F.col("text").cast("string").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("row"), text)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document with repeats: ``spans``, the first word and the number of
    words of every repeated factor or window (they may overlap)."""
    rows = _rows(docs)
    blocks = cut_lineage(rows.where("doc_id IS NOT NULL").mapInArrow(_blocks, _BLOCK))
    shared = blocks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    matched = cut_lineage(lookup_join(blocks, shared, "anchor"))
    drop_copies(blocks)
    index = matched.groupBy("anchor", "block").agg(F.min("doc_id").alias("earliest"))
    varied = index.groupBy("anchor").agg((F.count("*") > 1).alias("varied"))
    parsed = lookup_join(lookup_join(matched, index, ["anchor", "block"]), varied, "anchor")
    parsed = cut_lineage(parsed.select("doc_id", "row", "start", "windows", "earliest", "varied"))
    drop_copies(matched)
    factors = parsed.where("earliest < doc_id").select("doc_id", "row", "start", "windows")
    # A block's first document stands for all that have the whole block.
    boundary = parsed.where("earliest = doc_id AND varied").groupBy("doc_id", "row")
    boundary = boundary.agg(F.collect_set(F.struct("start", "windows")).alias("open"))
    windows = rows.join(boundary, ["doc_id", "row"]).select("doc_id", "row", "text", "open")
    windows = cut_lineage(windows.mapInArrow(_single_windows, _WINDOW_ROW))
    first = windows.groupBy("anchor", "content").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    first = first.where("earliest < latest").drop("latest")
    singles = lookup_join(windows, first, ["anchor", "content"]).where("earliest < doc_id")
    repeats = factors.unionByName(singles.select("doc_id", "row", "start", F.lit(1).alias("windows")))
    span = F.struct("start", (F.col("windows") + WINDOW - 1).alias("words"))
    return repeats.groupBy("doc_id", "row").agg(F.collect_set(span).alias("spans"))


def _cut(text: str | None, spans: list[dict] | None) -> tuple[list[bytes], int]:
    """The words left of a text, and how many it had."""
    words = (text or "").encode().split()
    if spans is None or not len(spans):
        return words, len(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        edges[span["start"]] += 1
        edges[span["start"] + span["words"]] -= 1
    keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
    return [words[k] for k in keep], len(words)


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs)
    return _rows(docs).join(spans, ["doc_id", "row"], "left").select("doc_id", "text", "spans")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What removal does to each document: ``n_words``, ``n_removed`` and the
    SHA-256 of the words kept, joined by single blanks (``kept_sha256``)."""

    @returning_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            total, removed, digests = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                kept, n = _cut(text.as_py(), spans.as_py())
                total.append(n)
                removed.append(n - len(kept))
                digests.append(sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return _with_spans(docs).mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and all other
    columns as they were. Texts without repeats stay as they are; documents of
    which nothing is left go."""

    @F.pandas_udf("string")
    def rest(texts, spans):
        return texts.combine(spans, lambda text, found: b" ".join(_cut(text, found)[0]).decode())

    text = F.col("text").cast("string")
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("row"))
    marked = whole.join(repeated_spans(docs), ["doc_id", "row"], "left")
    untouched = marked.where("spans IS NULL").select("doc.*")
    changed = marked.where("spans IS NOT NULL").withColumn("rest", rest(F.col("doc.text").cast("string"), "spans"))
    fields = (F.col("rest").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)
    return untouched.unionByName(changed.where("rest <> ''").select(*fields))
