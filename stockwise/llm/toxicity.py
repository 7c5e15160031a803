"""Toxicity prediction by a chain of classifiers.

Method: categories are predicted one after the other. Each has a linear
(logistic) model over the words that tell its labelled texts apart, plus the
probabilities of the categories before it. In training those earlier
probabilities are out-of-fold: predicted by models that have not seen the
text, as they will be for new texts. Each category's cut-off is the one that
balances precision and recall best on out-of-fold predictions.

Learning uses a bounded sample of labelled rows; scoring reads every text
whole, numpy working on a batch at a time.

Results for odd input: a NULL or empty text has no words and is scored by the
models' constants; labels that are NULL, and labels of unknown documents, are
ignored; without labels every probability is 0; equal texts get equal
results; an empty table gives an empty result.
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
from stockwise.sources.store import cut_lineage

#: Labelled texts that the models learn from, about.
TRAINING_ROWS = 10_000
#: Words per category with a weight of their own.
WORDS = 1_000
#: Standard deviations by which a word's texts differ from chance, at least.
CERTAINTY = 4.0
FOLDS = 5
_NOT_LETTERS = r"[^\pL\pM]+"


class Chain(NamedTuple):
    categories: list[str]
    vocabulary: dict[str, int]
    #: Per category: a weight per word, per earlier category, and a constant.
    weights: list[np.ndarray]
    cuts: list[float]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All lower-cased words of the texts and the text each is from."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), _NOT_LETTERS)
    return lists.flatten().dictionary_encode(), pc.list_parent_indices(lists).to_numpy()


def _presence(texts: pa.Array, vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Text and vocabulary number of every known word, once per text."""
    words, parent = _words(texts)
    number = np.array([vocabulary.get(w, -1) for w in words.dictionary.to_pylist()], np.int64)
    if not len(number):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    of_word = number[words.indices.to_numpy()]
    pairs = np.unique(parent[of_word >= 0] * len(vocabulary) + of_word[of_word >= 0])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _score(rows: np.ndarray, words: np.ndarray, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities; ``earlier`` has a column per category before."""
    known = len(weights) - earlier.shape[1] - 1
    total = np.bincount(rows, weights[words], minlength=len(earlier))
    return _sigmoid(total + earlier @ weights[known:-1] + weights[-1])


def _fit(rows, words, earlier, truth, n_words: int) -> np.ndarray:
    """A logistic model with a small penalty on weights, by gradient steps of
    adaptive size (Adam)."""
    weights = np.zeros(n_words + earlier.shape[1] + 1)
    weights[-1] = np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 151):
        miss = _score(rows, words, earlier, weights) - truth
        slope = np.concatenate([np.bincount(words, miss[rows], minlength=n_words), earlier.T @ miss, [miss.sum()]])
        slope = slope / len(truth) + 1e-5 * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _best_cut(chance: np.ndarray, truth: np.ndarray) -> float:
    """The cut-off with the highest F1, midway to the next lower chance."""
    order = np.argsort(-chance)
    hits = np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(truth) + 1) + max(truth.sum(), 1))
    f1[:-1][np.diff(chance[order]) == 0] = 0
    best = int(f1.argmax())
    below = chance[order][best + 1] if best + 1 < len(order) else 0.0
    return float((chance[order][best] + below) / 2)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> Chain:
    """Learn from about ``rows`` random rows of ``labels``: ``doc_id`` and a
    column of 0 or 1 for each of ``categories``, in the order of the chain."""
    labels = labels.select(F.col("doc_id").alias("__id"), *(F.col(c).cast("int") for c in categories)).dropna()
    sample = labels.sample(min(1.0, rows / max(labels.count(), 1)), seed=3).dropDuplicates(["__id"])
    texts = docs.select(F.col("doc_id").alias("__id"), F.col("text").cast("string").alias("text"))
    # The sample's size is bounded above, so the documents need no shuffle.
    known = cut_lineage(texts.join(F.broadcast(sample), "__id").drop("__id"))
    word_lists = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}]+"))
    # How many texts of and outside each category have a word.
    by_word = known.select(F.explode(word_lists).alias("word"), *categories).where("word <> ''").groupBy("word")
    counted = by_word.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n >= 5")
    counted = cut_lineage(counted)
    sizes = known.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    chosen: set[str] = set()
    for category in categories:
        share = (sizes[category] or 0) / max(sizes["n"], 1)
        if 0 < share < 1:
            away = (F.col(category) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
            telling = counted.withColumn("away", F.abs(away)).where(F.col("away") >= CERTAINTY)
            top = telling.orderBy(F.desc("away"), "word").select("word").limit(WORDS)
            chosen.update(r["word"] for r in top.collect())
    vocabulary = {w: k for k, w in enumerate(sorted(chosen))}
    if not vocabulary:
        return Chain(categories, {}, [], [])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            at, words = _presence(batch.column("text"), vocabulary)
            split = np.searchsorted(at, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(split), pa.array(words.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [lists, *(batch.column(c) for c in categories)], ["words", *categories]
            )

    schema = "words array<int>, " + ", ".join(f"`{c}` int" for c in categories)
    data = known.select("text", *categories).mapInArrow(number, schema).toArrow().combine_chunks()
    lists = data.column("words").combine_chunks()
    at, words = pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
    fold = np.random.default_rng(1).permutation(data.num_rows) % FOLDS
    earlier, weights, cuts = np.zeros((data.num_rows, 0)), [], []
    for category in categories:
        truth = data.column(category).to_numpy().astype(float)
        unseen = np.zeros(data.num_rows)
        for k in range(FOLDS):
            inside, place = fold != k, np.cumsum(fold != k) - 1
            use = inside[at]
            model = _fit(place[at[use]], words[use], earlier[inside], truth[inside], len(vocabulary))
            unseen[~inside] = _score(at, words, earlier, model)[~inside]
        weights.append(_fit(at, words, earlier, truth, len(vocabulary)))
        cuts.append(_best_cut(unseen, truth))
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, vocabulary, weights, cuts)


def predict(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and, per category, whether it applies and its probability
    (``<category>_score``)."""
    fields = [f"`{c}` boolean, `{c}_score` double" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            earlier = np.zeros((batch.num_rows, 0))
            columns, names = [batch.column("doc_id")], ["doc_id"]
            if chain.vocabulary:
                at, words = _presence(batch.column("text"), chain.vocabulary)
            for k, category in enumerate(chain.categories):
                chance, cut = np.zeros(batch.num_rows), 1.0
                if chain.vocabulary:
                    chance, cut = _score(at, words, earlier, chain.weights[k]), chain.cuts[k]
                earlier = np.column_stack([earlier, chance])
                columns += [pa.array(chance > cut), pa.array(chance)]
                names += [category, f"{category}_score"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, ", ".join(["doc_id long", *fields]))
