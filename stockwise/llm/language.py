"""Language identification by naive Bayes over character trigrams.

Method: multinomial naive Bayes. Lower-cased trigrams are hashed into a fixed
number of buckets; each language's log-probabilities form a matrix that Spark
sends to the workers, where numpy sums a whole batch of texts at a time.

Results for odd input: a text that is NULL or has no letter is ``und`` with a
score of 0; long texts are read whole; equal texts get equal results; without
any labelled text every document is ``und``; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tokens import slices

BUCKETS = 1 << 16
#: Labelled texts of each language that the model learns from, about.
TRAINING_ROWS = 5_000
UNKNOWN = "und"
_SMOOTHING = 0.5


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    #: A row of ``BUCKETS`` log-probabilities per language.
    log_chance: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams of the texts, and pairs of start and end of
    each text's own. A blank on either side marks where a text begins and
    ends, so even one letter has a trigram."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))
    length = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    joined = f" {'  '.join(lower.to_pylist())} "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    buckets = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    ends = np.cumsum(length)
    return buckets, np.stack([ends - length, np.maximum(ends - 2, ends - length + 1)], axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over a task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in (part for whole in batches for part in slices(whole, "text")):
        buckets, spans = _trigrams(batch.column("text"))
        for language, (start, end) in zip(batch.column("lang").to_pylist(), spans.tolist()):
            total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            total += np.bincount(buckets[start:end], minlength=BUCKETS)
    if counts:
        yield pa.RecordBatch.from_pydict({"lang": list(counts), "counts": [c.tobytes() for c in counts.values()]})


def _log_chances(tasks: pa.Table) -> pa.Table:
    """A language's log-probabilities from the counts of all tasks."""
    counts = sum((np.frombuffer(c, np.int64) for c in tasks["counts"].to_pylist()), np.full(BUCKETS, _SMOOTHING))
    chance = np.log(counts / counts.sum()).astype(np.float32)
    return pa.table({"lang": tasks["lang"][:1], "log_chance": pa.array([chance.tobytes()], pa.binary())})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` random rows of each language in ``labelled``
    (``text``, ``lang``), or all where it has fewer; rows without a text or
    language are skipped."""
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    texts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(texts)
    sample = labelled.sampleBy("lang", {c: min(1.0, rows / n) for c, n in texts.items()}, seed=5)
    counts = sample.repartition(8).mapInArrow(_count, "lang string, counts binary")
    found = {r["lang"]: r["log_chance"] for r in counts.groupBy("lang").applyInArrow(_log_chances, "lang string, log_chance binary").collect()}
    # A language of which no row was drawn is as likely as chance has it.
    none = np.full(BUCKETS, -np.log(BUCKETS), np.float32).tobytes()
    log_chance = np.frombuffer(b"".join(found.get(c, none) for c in languages), np.float32).reshape(-1, BUCKETS)
    number = np.array([texts[c] for c in languages], float)
    return LanguageModel(languages, np.log(number / max(number.sum(), 1)), log_chance)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row
    of ``docs``, from its text alone."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any() and model.languages:
                buckets, spans = _trigrams(texts.filter(pa.array(known)))
                edges = np.minimum(spans.ravel(), len(buckets) - 1)
                total = np.stack(
                    [np.add.reduceat(row[buckets], edges, dtype=np.float64)[::2] for row in model.log_chance], axis=1
                )
                total += model.log_prior
                best = total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                found[known], score[known] = np.array(model.languages, object)[best], chance
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled ``docs`` and label them all;
    ``held_out`` marks the quarter to measure accuracy on."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
