"""Finding and collapsing repetition within a text, as runs of a period.

A run is a stretch of words that repeats its first ``period`` words (the
smallest such number) at least three times over, has ``SHORTEST`` words or
more and cannot be made longer at either end.

Method: dynamic programming over sparse diagonals. A word and an earlier
occurrence of it lie on the diagonal of their distance, the lag. Reading the
words in order, each one that continues the diagonal of the word before it adds
one to that diagonal's match length; a diagonal that ends after a long enough
match is a run. Few diagonals are ever entered: within a run, the last ``n``
words before any place occurred before at a distance of exactly the period, and
nowhere nearer, for every ``n`` that is not below the period. So lags up to 8
are read off phrases of eight words, lags up to 16 off phrases of sixteen, and
so on, each word having one diagonal at most for each length of phrase. Common
words therefore cost no more than rare ones, and a text of ``n`` words takes
time in proportion to ``n log n`` even where all its words are the same.

Results for odd input: a NULL or empty text has no words and no runs; equal
rows get equal results; long texts are read whole; columns besides the id and
text are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tokens import slices

#: Words of the shortest run, whatever its period.
SHORTEST = 24
#: How often a run repeats its period, at least.
TIMES = 3
#: Words of the shortest phrases compared: a third of the shortest run.
_PHRASE = SHORTEST // TIMES

_RUN = "struct<start: long, length: long, period: long>"
_FOUND = f"doc_id long, runs array<{_RUN}>, collapsed string"


class Runs(NamedTuple):
    """Runs by first word, then period; places count from the first word of all."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _latest_lag(ends: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Words from each phrase's end back to the end of its latest earlier
    occurrence; 0 for a first occurrence."""
    order = np.argsort(phrase, kind="stable")
    lag = np.zeros(len(ends), np.int64)
    again = phrase[order[1:]] == phrase[order[:-1]]
    lag[order[1:][again]] = (ends[order[1:]] - ends[order[:-1]])[again]
    return lag


def _ended_diagonals(ends: np.ndarray, lag: np.ndarray, width: int) -> np.ndarray:
    """Start, length and period of the runs on the diagonals that ``ends`` form,
    phrases of ``width`` words matching at each of them."""
    first = np.flatnonzero(np.append(True, (np.diff(ends) != 1) | (np.diff(lag) != 0)))
    matched = np.diff(np.append(first, len(ends))) + width - 1
    period = lag[first]
    length = matched + period
    start = ends[first] - width + 1 - period
    enough = length >= np.maximum(SHORTEST, TIMES * period)
    return np.stack([start, length, period])[:, enough]


def find_runs(words: np.ndarray, text: np.ndarray) -> Runs:
    """All runs of many texts, whose words follow each other.

    ``words`` has a number for every word, equal for equal words, and ``text``
    the number of the text that it is from, in ascending order.
    """
    found = [np.zeros((3, 0), np.int64)]
    ends, width = np.arange(len(words)), 1
    # Words of different texts never count as equal, so no phrase that recurs spans two texts.
    key = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    number = np.empty(len(words), np.int64)
    while len(ends):
        _, phrase, count = np.unique(key, return_inverse=True, return_counts=True)
        recurs = count[phrase] > 1
        ends, phrase = ends[recurs], phrase[recurs]
        if width >= _PHRASE and len(ends):
            lag = _latest_lag(ends, phrase)
            own = (lag > (width // 2 if width > _PHRASE else 0)) & (lag <= width)
            if own.any():
                found.append(_ended_diagonals(ends[own], lag[own], width))
        # A phrase twice as long recurs only if both of its halves do.
        number[:] = -1
        number[ends] = phrase
        half = np.where(ends >= width, number[ends - width], -1)
        key, ends = (half * len(count) + phrase)[half >= 0], ends[half >= 0]
        width *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _offsets(parent: np.ndarray, rows: int) -> pa.Array:
    """Where each row's items begin, and where the last one's end."""
    return pa.array(np.searchsorted(parent, np.arange(rows + 1)).astype(np.int32))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period of each, in words from 0)
    and ``collapsed`` of every row of ``docs``.

    ``collapsed`` is the text without the repeated words: of each run only the
    first period stays. Its words are joined by single blanks.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = batch.num_rows
            lists = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            parent = pc.list_parent_indices(lists).to_numpy()
            words = lists.flatten()
            real = pc.not_equal(words, "")  # white space at either end leaves an empty string
            words, parent = words.filter(real), parent[real.to_numpy(zero_copy_only=False)]
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), parent)

            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, runs.start + runs.period, 1)
            np.add.at(edges, runs.start + runs.length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            left = pa.ListArray.from_arrays(_offsets(parent[kept], rows), words.filter(pa.array(kept)))

            text = parent[runs.start]
            fields = [runs.start - np.searchsorted(parent, text), runs.length, runs.period]
            spans = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(_offsets(text, rows), spans), pc.binary_join(left, " ")],
                ["doc_id", "runs", "collapsed"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(collapse, _FOUND)


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the run that repeats most often
    (``exponent_milli``: length by period, in thousandths), and SHA-256 digests of
    all runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then the one of the
    smaller period. Without runs these four columns are NULL.
    """
    # Cross products compare the exact ratios.
    more = lambda x, best: x["length"] * best["period"] > best["length"] * x["period"]
    most = F.aggregate(
        "runs", F.lit(None).cast(_RUN), lambda best, x: F.when(best.isNull() | more(x, best), x).otherwise(best)
    )
    line = lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
