"""The factorisation machine: its sum of pairs, and accuracy on held-out texts."""

import random

import numpy as np

from stockwise.llm import quality_model
from stockwise.llm.quality_model import FEATURES, RANK, Features, Machine, rate_documents, score
from tests.llm.cases import SCHEMA, passage, rows


def test_pairs_are_summed():
    draw = np.random.default_rng(3)
    machine = Machine(0.3, draw.normal(0, 1, FEATURES), draw.normal(0, 0.5, (FEATURES, RANK)))
    first, feature, value = np.array([0, 4]), draw.choice(FEATURES, 7, replace=False), draw.normal(0, 1, 7)
    expected = []
    for start, end in ((0, 4), (4, 7)):
        odds = 0.3 + sum(machine.weights[feature[i]] * value[i] for i in range(start, end))
        for i in range(start, end):
            for j in range(i + 1, end):
                odds += machine.factors[feature[i]] @ machine.factors[feature[j]] * value[i] * value[j]
        expected.append(1 / (1 + np.exp(-odds)))
    assert np.allclose(score(machine, Features(first, feature, value)), expected)


def test_held_out_accuracy(spark):
    """Texts made up for the test: prose, and the same kind of prose in capitals,
    with marks after every word, or stuttering."""
    draw = random.Random(4)
    spoil = [str.upper, lambda t: t.replace(" ", "## "), lambda t: " ".join(w + " " + w for w in t.split())]
    data, labels = [], []
    for doc in range(1_200):
        text, good = passage(doc + 100, draw.randint(20, 150)).capitalize() + ".", draw.random() < 0.7
        data.append((doc, text if good else draw.choice(spoil)(text), "en", "web", len(text), 1, "extra"))
        labels.append((doc, int(good)))
    odd = [(5_000 + r[0], *r[1:]) for r in rows()] + [(None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(data + odd, SCHEMA)
    known = spark.createDataFrame([*labels, (3, None), (None, 1), (9_999, 0)], "doc_id long, quality int")
    rated = rate_documents(docs, known, ["n_chars", "words"]).collect()
    assert len(rated) == len(data) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rated)
    truth = dict(labels)
    unseen = [r for r in rated if r.held_out and r.doc_id in truth]
    assert len(unseen) > 150
    assert sum(r.predicted == truth[r.doc_id] for r in unseen) > 0.97 * len(unseen)


def test_without_labels(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in rate_documents(docs, none).collect()} == {0.5}
    assert quality_model.rate_documents(docs.limit(0), none).count() == 0
