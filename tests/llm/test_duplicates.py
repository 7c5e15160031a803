"""Near-duplicates, repeated passages and components against brute force."""

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from stockwise.llm import embedding_dedup, simhash, substring
from stockwise.llm.components import connected_components
from stockwise.llm.embedding_dedup import link_vectors
from stockwise.llm.mixing import mix_sources
from stockwise.llm.substring import remove_repeated_passages, repeated_passages
from tests.llm.cases import SCHEMA, passage, rows


def roots(nodes, linked):
    """The smallest node that links reach, by plain search."""
    out = {}
    for node in sorted(nodes):
        todo = [node] if node not in out else []
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = node
                todo += [n for n in nodes if linked(at, n)]
    return out


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 3), (60, 99)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 1 for k in range(1, 41)} | {50: 50, 60: 50, 99: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def print_of(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("busy", [2_000, 1])
def test_simhash_groups(spark, monkeypatch, busy):
    monkeypatch.setattr(simhash, "BUSY", busy)
    prints = {r[0]: print_of(r[1]) for r in rows()}
    expected = roots(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_of_each_group_stays(spark):
    """Rows made up for the test: delivered twice, without an id, or both."""
    named, unnamed, alone = passage(21, 60), passage(22, 60), passage(23, 60)
    data = [(None, named, "a"), (7, named, "b"), (7, named, "b"), (3, named, "c"), (3, named, "d"), (9, alone, "e")]
    data += [(None, unnamed, "f"), (None, unnamed, "f"), (None, None, "g"), (None, "", "g")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").coalesce(1)
    kept = simhash.keep_one_of_each_group(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, named, "c"), (9, alone, "e"), (None, unnamed, "f"), (None, None, "g")], key=str
    )


def test_layouts_miss_no_pair():
    draw = np.random.default_rng(4)
    values = draw.integers(-(2**63), 2**63, 300)
    for total in (1_000, 10**7, 10**10):
        layout = simhash.choose_layout(values, total)
        assert sum(t + 1 for _, t in layout) == 5 and len({b for bits, _ in layout for b in bits}) == sum(len(b) for b, _ in layout)
        for _ in range(300):
            changed = set(draw.choice(64, 4, replace=False).tolist())
            assert any(len(changed & set(bits)) <= t for bits, t in layout)


def test_no_near_duplicates_in_an_empty_table(spark):
    assert simhash.group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages(spark):
    first, expected = {}, {}
    for doc, text in sorted({(r[0], r[1] or "") for r in rows()}):
        words = text.encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), doc) < doc:
                gone.update(range(k, k + 50))
        rest = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc] = (len(words), len(gone), hashlib.sha256(rest).hexdigest())
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in repeated_passages(docs).collect()} == expected
    cut = remove_repeated_passages(docs)
    assert cut.columns == docs.columns
    lengths = {r.doc_id: len((r.text or "").split()) for r in cut.collect()}
    assert lengths == {i: n - m for i, (n, m, _) in expected.items() if not m or m < n}
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_any_column_names_pass_through(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    names = ["doc", "row", "__row", "spans", "rest", "draw", "__draw", "chances", "copy", "of", "best"]
    wide = docs.drop("row").select("*", *(F.lit(f"kept {n}").alias(n) for n in names))
    for keep in (remove_repeated_passages, simhash.keep_one_of_each_group, mix_sources):
        found = keep(wide)
        assert found.columns == wide.columns
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(f"kept {n}" for n in names)}
        assert found.count() == keep(docs).count()


def test_long_texts_are_searched_in_stretches(monkeypatch):
    windows = substring._Windows(pa.array([passage(41, 2_000), None, passage(42, 30), passage(43, 700)]))
    starts, anchors = windows.anchors()
    assert len(starts) == 2_000 + 700 - 2 * 49
    for stretch in (50, 120, 2_691):
        monkeypatch.setattr(substring, "STRETCH", stretch)
        assert all(map(np.array_equal, windows.anchors(), (starts, anchors)))


class NarrowGraph:
    """Finds only what equals the query, unless the beam is wide."""

    def __init__(self, vectors):
        self.vectors = np.asarray(vectors, np.float32)

    def search(self, queries, beam):
        score = queries @ self.vectors.T
        score[score < (0.999 if beam < 64 else -1)] = -2
        best = np.argsort(-score, axis=1)[:, :beam]
        score = np.take_along_axis(score, best, 1)
        return np.where(score > -2, best, -1), score


@pytest.mark.parametrize("pairs", [1, 60])
def test_sparse_links_widen_the_beam(monkeypatch, pairs):
    monkeypatch.setattr(embedding_dedup, "GraphIndex", NarrowGraph)
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((900, 64))
    vectors[:pairs] = vectors[900 - pairs :] + 0.1 * draw.standard_normal((pairs, 64))
    rows = pd.DataFrame({"first": range(900), "copies": 1, "vector": list(vectors), "size": 64, "shard": 0})
    shard = embedding_dedup._index_shards(0.95)(rows)
    meeting = shard.assign(other=0, other_nodes=shard["nodes"])
    found = pd.concat(embedding_dedup._search_shards(0.95)(iter([meeting])))
    assert set(found["first"]) == {*range(pairs), *range(900 - pairs, 900)}


def test_graphs_find_links(spark, monkeypatch):
    """Shards far larger than a beam, so that the graphs are searched."""
    monkeypatch.setattr(embedding_dedup, "SHARDS", 2)
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((1_000, 24))
    vectors = np.repeat(centres, 4, axis=0) + 0.17 * draw.standard_normal((4_000, 24))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    data = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = np.array([r.n_links for r in link_vectors(data).orderBy("vec_id").collect()])
    assert expected.sum() > 4_000 and (found <= expected).all()
    assert found.sum() >= 0.97 * expected.sum()


def test_wide_vectors_make_smaller_shards():
    assert embedding_dedup.shard_count(100, 6_400) == embedding_dedup.SHARDS
    assert embedding_dedup.shard_count(1_000_000, 16_000_000) == 20
    assert embedding_dedup.shard_count(1_000_000, 768_000_000) == 92


def test_linked_vectors(spark):
    draw = np.random.default_rng(5)
    centre = draw.standard_normal(16)
    near = [(centre + 0.08 * draw.standard_normal(16)).tolist() for _ in range(60)]
    vectors = [*near, near[0], near[0], *draw.standard_normal((40, 16)).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] * 16]
    data = [(k + 1, v, "x") for k, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = roots(range(len(vectors)), lambda a, b: linked[a, b])
    expected = {k + 1: (int(linked[k].sum()) - 1, component[k] + 1) for k in range(len(vectors))}
    expected |= {k + 1: (0, k + 1) for k in range(len(vectors), len(data))}
    schema = "vec_id long, embedding array<float>, first string"
    found = link_vectors(spark.createDataFrame(data, schema)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0
