"""Packing documents into training sequences of a fixed token capacity.

Method: large-item matching with best fit. A piece longer than a third of
the capacity shares a sequence with at most one other such piece, so large
pieces are paired greedily, the largest first, each with the largest partner
that fits; shorter pieces then fill the smallest gap that holds them. Only
how many pieces have each length matters, so the plan is made from a table
of at most ``capacity`` counts, however large the corpus, and Spark deals the
pieces out to the planned places.

Results for odd input: a NULL or empty text is a piece holding just the end
id; a document longer than the capacity is cut into full pieces and a rest;
documents with equal ids or equal texts are packed one by one; no documents
give no pieces. Columns besides the id and text are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.tokens import encoder, read_vocabulary, returning_memory, slices
from stockwise.sources.store import cut_lineage

CAPACITY = 2048

_PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
)


class Placement(NamedTuple):
    """Pieces ``first_piece``.. of one length, ``per_sequence`` to each of
    ``sequences`` sequences from ``first_sequence`` on, from ``offset``."""

    length: int
    first_piece: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Places for ``counts[length]`` pieces of every length.

    Works on whole runs of alike sequences, so the time and the number of
    placements depend on the capacity, not on the number of pieces.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    used: Counter = Counter()
    plan: list[Placement] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    made = 0

    def place(length: int, first: int, sequences: int, each: int, offset: int) -> None:
        plan.append(Placement(length, used[length], first, sequences, each, offset))
        used[length] += sequences * each
        left[length] -= sequences * each

    def open_gap(first: int, sequences: int, room: int) -> None:
        if room:
            gaps.setdefault(room, []).append((first, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        # The largest partner that fits; lengths used up are dropped as met.
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and not left[large[at]]:
            del large[at]
            at -= 1
        partner = large[at] if at >= 0 else None
        if partner == length:
            pairs = left[length] // 2
            if pairs:
                place(length, made, pairs, 2, 0)
                open_gap(made, pairs, capacity - 2 * length)
                made += pairs
                continue
            # One is left over: it pairs with the next smaller length.
            at -= 1
            while at >= 0 and not left[large[at]]:
                del large[at]
                at -= 1
            partner = large[at] if at >= 0 else None
        pairs = min(left[length], left[partner]) if partner else left[length]
        place(length, made, pairs, 1, 0)
        if partner:
            place(partner, made, pairs, 1, length)
        open_gap(made, pairs, capacity - length - (partner or 0))
        made += pairs

    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            room = min((g for g in gaps if g >= length), default=None)
            if room is None:
                each = min(capacity // length, left[length])
                sequences = left[length] // each
                place(length, made, sequences, each, 0)
                open_gap(made, sequences, capacity - each * length)
                made += sequences
                continue
            first, sequences = gaps[room].pop()
            if not gaps[room]:
                del gaps[room]
            each = min(room // length, left[length])
            take = min(sequences, left[length] // each)
            place(length, first, take, each, capacity - room)
            open_gap(first, take, room - each * length)
            if take < sequences:
                open_gap(first + take, sequences - take, room)
    return plan


def token_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces: one
    row per piece, numbered (``nth``) among its task's pieces of that length."""

    @returning_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, ends = encode(batch.column("text"))
            rows, at = [], 0
            for doc, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                own = np.append(ids[at:end], np.uint32(end_id)).astype("<u4")
                at = end
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    n = len(part)
                    rows.append((doc, piece, start, n, crc32(part.tobytes()), task, int(seen[n])))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)], _PIECES_NAMES
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


_PIECES_NAMES = [c.split()[0] for c in _PIECES.split(", ")]
_ARROW = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, and its place: ``sequence_id`` and
    ``offset``. Sequences have no gaps.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(token_pieces(docs, read_vocabulary(tokenizer_path), end_id, capacity))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # Numbers a task's pieces of a length after those of the tasks before it.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = cut_lineage(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most ``capacity`` rows
    plan = plan_packing({r["length"]: r["n"] for r in counts}, capacity)
    # A few placements per length: bounded by the capacity, not by the corpus.
    places = spark.createDataFrame(
        plan or [], "length long, first_piece long, first_sequence long, sequences long, per_sequence long, at long"
    )
    number = F.col("before") + F.col("nth")
    within = F.col("number") - F.col("first_piece")
    return (
        pieces.join(by_task.drop("n"), ["length", "task"])
        .withColumn("number", number)
        .join(F.broadcast(places), "length")
        .where((within >= 0) & (within < F.col("sequences") * F.col("per_sequence")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("at") + within % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
