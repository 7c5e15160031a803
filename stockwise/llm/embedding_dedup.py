"""Near-duplicate vectors by cosine similarity.

Method: equal vectors are merged, the others divided into shards, and each
shard gets a hierarchical navigable small-world graph. Every vector searches
every shard (each pair of shards meets once). A search whose whole beam is
similar may have missed more, so such vectors are compared with the full
shard. How wide the beam must be is measured: slightly changed copies of a
graph's own vectors have to find their originals, and linked vectors their
links, which a comparison with the full shard tells; the beam is doubled until
enough do. Candidates are verified by their cosine in double precision and
joined into connected components.

Shards have a bounded size, so a task's memory does not grow with the data.

Results for odd input: a vector that is NULL, empty, zero or holds NULL or
non-finite numbers has no links and is its own component; vectors of unequal
length are not linked; a row without an id takes no part and has no
component; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.graph_index import GraphIndex
from stockwise.operators.joins import lookup_join
from stockwise.sources.store import cut_lineage

SIMILARITY = 0.95
#: Vectors per shard at most (about) and their bytes, and shards at least, for
#: parallel work.
SHARD_SIZE = 50_000
SHARD_BYTES = 64 << 20
SHARDS = 8
BEAM = 16
#: The share of links that the audits ask for, linked vectors audited per pair
#: of shards, and changed copies per graph.
RECALL = 0.98
AUDITED = 64
COPIES = 512
_BLOCK = 512
#: How far a cosine of single-precision unit vectors may be off.
_SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _index_shards(similarity: float):
    def index(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
        graph = GraphIndex(vectors)
        beam = _beam_for_copies(vectors, graph, similarity)
        graph.vectors = None  # stored once, in double precision
        nodes = pickle.dumps((rows["first"].to_numpy(), rows["copies"].to_numpy(), vectors))
        return pd.DataFrame(
            {"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]], "nodes": [nodes], "graph": [pickle.dumps((graph, beam))]}
        )

    return index


def _scan(queries: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ vectors.T >= least)


def _links(queries: np.ndarray, graph: GraphIndex, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of the graph that look similar. A beam as
    wide as the shard means comparing with all of it."""
    if beam >= len(graph.vectors):
        return _scan(queries, graph.vectors, least)
    found, score = graph.search(queries, beam)
    near = (score >= least) & (found >= 0)
    full = near.all(axis=1)
    a, k = np.nonzero(near & ~full[:, None])
    rest = np.flatnonzero(full)
    more, other = _scan(queries[rest], graph.vectors, least)
    return np.concatenate([a, rest[more]]), np.concatenate([found[a, k], other])


def _changed(vectors: np.ndarray, similarity: float, draw: np.random.Generator) -> np.ndarray:
    """A copy of each unit vector, turned in a random direction until it is
    only just similar."""
    cosine = min(1.0, similarity + 1e-3)
    aside = draw.standard_normal(vectors.shape)
    aside -= np.einsum("ij,ij->i", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)  # one dimension has no aside
    return _unit(cosine * vectors + np.sqrt(1 - cosine**2) * aside)


def _beam_for_copies(vectors: np.ndarray, graph: GraphIndex, similarity: float) -> int:
    """The narrowest beam (doubling from ``BEAM``) with which enough changed
    copies of the graph's vectors find their originals."""
    draw = np.random.default_rng(7)
    originals = draw.permutation(len(vectors))[:COPIES]
    copies = _changed(vectors[originals], similarity, draw).astype(np.float32)
    beam = BEAM
    while beam < len(vectors):
        a, b = _links(copies, graph, beam, similarity - _SLACK)
        if (originals[a] == b).sum() >= RECALL * len(originals):
            break
        beam *= 2
    return beam


def _beam_for_links(queries: np.ndarray, graph: GraphIndex, beam: int, least: float, within: bool) -> int:
    """The narrowest beam (doubling from ``beam``) with which linked vectors
    among ``queries`` find enough of their links. ``within`` a shard, a
    vector's match with itself is none."""
    drawn = np.random.default_rng(7).permutation(len(queries))[: 8 * AUDITED]
    links = lambda of, a, b: of[a[of[a] != b]] if within else of[a]
    ends = links(drawn, *_scan(queries[drawn], graph.vectors, least))
    linked = np.unique(ends)[:AUDITED]
    truth = np.isin(ends, linked).sum()
    while truth and beam < len(graph.vectors):
        if len(links(linked, *_links(queries[linked], graph, beam, least))) >= RECALL * truth:
            break
        beam *= 2
    return beam


def _summary(a: np.ndarray, b: np.ndarray, a_copies: np.ndarray, b_copies: np.ndarray) -> pd.DataFrame:
    """A row per vector in the links ``a``-``b``: how many vectors it is linked
    to, and the smallest vector that these links reach. Its size follows the
    vectors, not the links."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    n = np.bincount(a, b_copies, len(nodes)) + np.bincount(b, a_copies, len(nodes))
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return pd.DataFrame({"first": nodes, "n": n.astype(np.int64), "root": nodes[root]})


def _search_shards(similarity: float):
    least = similarity - _SLACK

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, copies, queries = pickle.loads(row.nodes)
                other_ids, other_copies, vectors = pickle.loads(row.other_nodes)
                graph, beam = pickle.loads(row.graph)
                graph.vectors = vectors.astype(np.float32)
                single = queries.astype(np.float32)
                within = row.shard == row.other
                beam = _beam_for_links(single, graph, beam, least, within)
                for at in range(0, len(ids), _BLOCK):
                    a, b = _links(single[at : at + _BLOCK], graph, beam, least)
                    a = a + at
                    if within:
                        a, b = a[a != b], b[a != b]
                    cosine = np.empty(len(a))
                    for k in range(0, len(a), 65_536):
                        part = slice(k, k + 65_536)
                        cosine[part] = np.einsum("ij,ij->i", queries[a[part]], vectors[b[part]])
                    a, b = a[cosine >= similarity], b[cosine >= similarity]
                    if len(a):
                        # Within a shard, the other end counts in its own search.
                        yield _summary(ids[a], other_ids[b], copies[a] * (not within), other_copies[b])

    return search


def shard_count(vectors: int, numbers: int) -> int:
    """Shards for so many vectors of so many numbers in all."""
    return max(SHARDS, ceil(vectors / SHARD_SIZE), ceil(8 * numbers / SHARD_BYTES))


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at least this similar),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is the vector's own) of every row of ``vectors``."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = cut_lineage(classes.withColumn("size", F.size("vector")))
    total = classes.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("numbers")).first()
    shards = shard_count(total.rows, total.numbers)
    sharded = classes.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))
    graphs = cut_lineage(
        sharded.groupBy("size", "shard").applyInPandas(_index_shards(similarity), "size int, shard int, nodes binary, graph binary")
    )
    # Each pair of shards once: shard by shard, not vector by vector.
    queries = graphs.select("size", "shard", "nodes", F.explode(F.sequence("shard", F.lit(shards - 1))).alias("other"))
    targets = graphs.select(
        "size", F.explode(F.sequence(F.lit(0), "shard")).alias("shard"), F.col("shard").alias("other"),
        F.col("nodes").alias("other_nodes"), "graph",
    )
    pairs = queries.join(targets.hint("merge"), ["size", "shard", "other"])
    found = cut_lineage(pairs.mapInPandas(_search_shards(similarity), "first long, n long, root long"))
    counted = found.groupBy("first").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("first", "root")).withColumnRenamed("node", "first")
    named = classes.join(counted, "first", "left").join(groups, "first", "left").select(
        "vector",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    linked = lookup_join(rows.where("usable"), named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
