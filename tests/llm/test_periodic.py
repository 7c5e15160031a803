"""Repetition within a text against a direct search for runs."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from stockwise.llm.periodic import collapse_runs, describe_runs, find_runs
from tests.llm.cases import SCHEMA, passage, rows


def runs_of(words):
    """Every stretch with a period, by trying all periods at all places."""
    out = []
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            run = words[i - q : end]
            smaller = any(run[r:] == run[:-r] for r in range(1, q))
            if len(run) >= max(24, 3 * q) and not smaller:
                out.append((i - q, len(run), q))
            i = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def repetitive(draw):
    """A made-up text of few distinct words with repeats, changed in places."""
    words = []
    while len(words) < draw.randint(0, 150):
        part = draw.choices("abc", k=draw.choice([1, 2, 3, 5, 8, 9, 16, 17, 30]))
        words += part * draw.choice([1, 2, 3, 4, 9])
        if draw.random() < 0.5:
            words[draw.randrange(len(words))] = draw.choice("abd")
    return words


def test_runs_match_a_direct_search():
    draw = random.Random(5)
    texts = [repetitive(draw) for _ in range(400)]
    parent = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = find_runs(np.array([ord(w) for t in texts for w in t]), parent)
    first = np.searchsorted(parent, np.arange(len(texts)))
    got = [[] for _ in texts]
    for start, length, period in zip(*(f.tolist() for f in found)):
        got[parent[start]].append((start - first[parent[start]], length, period))
    expected = [runs_of(t) for t in texts]
    assert got == expected
    assert sum(map(len, expected)) > 200


def test_descriptions_of_odd_and_long_texts(spark):
    draw = random.Random(6)
    verse = passage(31, 40)
    made_up = [" ".join(repetitive(draw)) for _ in range(20)] + [
        f" \t{passage(32, 9)}\n{verse} {verse}  {verse} {verse}\x0b{passage(33, 9)} ",
        "x " * 30_000 + "y " * 23,
        f"{'a b ' * 20}c {'d e ' * 20}",  # equally often: the first counts
        "a " * 23,
    ]
    data = rows() + [(100 + k, t, None, None, 0, 1, "extra") for k, t in enumerate(made_up)]
    docs = spark.createDataFrame(data, SCHEMA)
    got = sorted(map(tuple, describe_runs(docs).collect()), key=str)
    expected = []
    for doc, text, *_ in data:
        words = (text or "").split()
        runs = [(0, 30_000, 1)] if len(words) > 30_000 else runs_of(words) if len(words) < 9_000 else []
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        texts = [listed, collapsed(words, runs)]
        milli = 1000 * most[1] // most[2] if runs else None
        expected.append((doc, len(runs), *most, milli, *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    assert got == sorted(expected, key=str)


def test_collapsed_text(spark):
    docs = spark.createDataFrame([(1, "so it is " * 9 + "and so it is"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert found[1].collapsed == "so it is and so it is" and found[1].runs == [(0, 27, 3)]
    assert found[None].collapsed == "" and found[None].runs == []
    assert collapse_runs(docs.limit(0)).count() == 0
