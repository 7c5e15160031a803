"""Phrase mining against a direct count of all word sequences."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockwise.llm import phrases
from stockwise.llm.phrases import mine_phrases
from stockwise.llm.transducers import Transducer, sum_equal
from tests.llm.cases import SCHEMA, rows


def mined(texts, least, top):
    """``texts``: pairs of language and text."""
    f, total = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    parts = set()
    for (lang, words), a in found.items():
        inner = {words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {words}
        parts |= {(lang, p) for p in inner if 100 * a >= 80 * f[lang, p]}
    ranked = []
    for (lang, words), a in found.items():
        cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        if (lang, words) not in parts:
            ranked.append((lang, -score, -a, " ".join(words).encode(), *cuts[k]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(ranked):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


def made_up(seed, n):
    """Texts of few words, so that phrases recur, with marks and odd spaces."""
    draw = random.Random(seed)
    words = ["New", "york", "the", "of", "straße", "😀", "\x01", "a", "b", "c d e f", "İ"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "!"]
    return ["".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randint(0, 80))) for _ in range(n)]


@pytest.mark.parametrize("shard", [6_000_000, 2_000])
def test_phrases_match_a_direct_count(spark, monkeypatch, shard):
    """Small shards make many ranges, whose bounds fall inside phrases."""
    monkeypatch.setattr(phrases, "_SHARD", shard)
    texts = [(lang, t) for lang, seed in (("en", 1), ("de", 2), (None, 3), ("und", 4)) for t in made_up(seed, 60)]
    data = [(k, t, lang, None, 0, 1, "extra") for k, (lang, t) in enumerate(texts)]
    data += rows()
    docs = spark.createDataFrame(data, SCHEMA).repartition(3)
    expected = mined([(r[2], r[1]) for r in data], 10, 40)
    assert len(expected) > 60
    assert sorted(map(tuple, mine_phrases(docs, least=10, top=40).collect())) == sorted(expected)


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "one two", "en")], "doc_id long, text string, lang string")
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0


def test_automata_keep_their_paths():
    draw = np.random.default_rng(2)
    paths, weights = sum_equal(draw.integers(0, 4, (500, 5)), np.ones(500, np.int64))
    assert weights.sum() == 500 and len(set(map(tuple, paths.tolist()))) == len(paths)
    alphabet = pa.array(["", "\n", *(f"é{k}" for k in range(20))])
    symbols, back = Transducer.unpack(*Transducer.build(paths * 7, weights).pack(alphabet))
    spelt = lambda array, places: array.take(pa.array(places.ravel())).to_pylist()
    assert spelt(symbols, back.paths()) == spelt(alphabet, paths * 7) and (back.weights == weights).all()
