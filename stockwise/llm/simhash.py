"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: each is 1 if it is set in over half the
XXH64 hashes (seed 42) of the document's word shingles. Fingerprints within
``max_bits`` differing bits are linked.

Method: generalised pigeonhole. The 64 bits are divided into parts, bits that
vary together sharing a part, and each part gets a threshold of its own: if
the thresholds add up to ``max_bits - parts + 1``, any two linked fingerprints
agree in some part up to that part's threshold. A dynamic programme chooses
the thresholds with the fewest estimated candidates; every fingerprint then
probes each part's table with all values within the threshold, and candidates
are verified on all 64 bits. The layout affects the cost, never the links.

A part value that very many fingerprints share would pair them all, so such
fingerprints are linked without pairs: two values differ in at most 4 bits
exactly if some value lies within 2 bits of both, so everything that reaches
a common value in half the distance belongs together.

Results for odd input: a NULL or empty text has no words and the fingerprint
zero, linked like any other; a text with fewer words than a shingle has one
shingle of them all; equal texts share a fingerprint; an empty table gives an
empty result. Rows with a NULL id get a fingerprint and no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.tokens import returning_memory
from stockwise.operators.joins import lookup_join
from stockwise.sources.store import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that the layout is fitted on; the links do not depend on it.
SAMPLE = 5_000
#: Fingerprints sharing a part value beyond which no pairs are formed.
BUSY = 2_000
BITS = 64


def _fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of a text in UTF-8, as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``ids`` (as longs) and ``fingerprint`` (64 bits in a long) of every document."""

    @returning_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in ids), pa.array(found, pa.int64())], [*ids, "fingerprint"]
            )

    text = F.col("text").cast("string").cast("binary").alias("text")
    schema = ", ".join(f"{i} long" for i in [*ids, "fingerprint"])
    return docs.select(*(F.col(i).cast("long") for i in ids), text).mapInArrow(digest, schema)


def _bits_of(sample: np.ndarray) -> np.ndarray:
    return np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bit positions into parts of about equal size, each grown
    from one bit by the bits that vary most with it."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = (len(free) + parts - k - 1) // (parts - k)
        part = [free.pop(0)]
        while len(part) < size:
            best = max(free, key=lambda b: alike[b, part].sum())
            part.append(best)
            free.remove(best)
        out.append(sorted(part))
    return out


def choose_layout(sample: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and their thresholds, by estimated cost.

    For each number of parts, a dynamic programme spreads the allowed sum of
    thresholds so that probes and expected candidates are fewest; -1 leaves a
    part out. Candidates are estimated from distances within the sample.
    """
    if len(sample) < 2:
        sample = np.arange(2)
    bits = _bits_of(sample).astype(np.float32)
    half = len(bits) // 2
    pairs = bits[:half].astype(bool) ^ bits[half : 2 * half].astype(bool)
    best = (np.inf, [])
    for parts in range(2, max_bits + 2):
        groups = _group_bits(bits, parts)
        # Thresholds from -1 up; index t + 1.
        costs = []
        for group in groups:
            apart = pairs[:, group].sum(axis=1)
            row = [0.0]
            for t in range(max_bits - parts + 2):
                probes = sum(comb(len(group), d) for d in range(t + 1))
                chance = probes / 2.0 ** len(group)  # what even bits would give
                near = max(chance, (apart <= t).mean())
                row.append(total * (4.0 * probes + 0.5 * total * near))
            costs.append(row)
        budget = max_bits + 1  # the thresholds, each plus one, add up to this
        reach = {0: (0.0, [])}
        for row in costs:
            step = {}
            for used, (cost, chosen) in reach.items():
                for t, more in enumerate(row):
                    if used + t <= budget and (cost + more < step.get(used + t, (np.inf,))[0]):
                        step[used + t] = (cost + more, [*chosen, t - 1])
            reach = step
        if budget in reach and reach[budget][0] < best[0]:
            best = (reach[budget][0], [(g, t) for g, t in zip(groups, reach[budget][1]) if t >= 0])
    return best[1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _flips(bits: list[int], most: int) -> Column:
    """Every change of at most ``most`` of ``bits``: the mask and how many."""
    changes = [(_mask(c), d) for d in range(most + 1) for c in combinations(bits, d)]
    listed = F.from_json(F.lit(str([list(c) for c in changes])), "array<array<long>>")
    return F.explode(listed).alias("flip")


def _meet_half_way(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all of ``crowd`` within ``max_bits`` bits of each
    other, without forming its pairs: whatever reaches a value within half
    the distance is linked to the smallest that does."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    met = cut_lineage(
        crowd.select("first", "fingerprint", _flips(list(range(BITS)), far)).select(
            "first",
            F.col("fingerprint").bitwiseXOR(F.col("flip")[0]).alias("met"),
            (F.col("flip")[1] <= near).alias("near"),
        )
    )
    hubs = met.groupBy("met").agg(F.min(F.when(F.col("near"), F.col("first"))).alias("hub"))
    return lookup_join(met, hubs.where("hub IS NOT NULL"), "met").where("first > hub").select(
        F.col("hub").alias("a"), F.col("first").alias("b")
    )


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect everything within ``max_bits`` bits,
    directly or through others. ``prints`` holds distinct values of
    ``fingerprint``, each with a name, ``first``."""
    total = prints.count()
    sample = prints.select("fingerprint").sample(min(1.0, SAMPLE / max(total, 1)), seed=11)
    layout = choose_layout(np.array([r[0] for r in sample.collect()], np.int64), total, max_bits)
    fingerprint = F.col("fingerprint")
    parts = F.array(
        *(
            F.struct(F.lit(k).alias("part"), fingerprint.bitwiseAND(F.lit(_mask(bits))).alias("value"))
            for k, (bits, _) in enumerate(layout)
        )
    )
    table = prints.select("first", "fingerprint", F.inline(parts))
    probes = None
    for k, (bits, threshold) in enumerate(layout):
        own = table.where(F.col("part") == k)
        if threshold:
            moved = F.col("value").bitwiseXOR(F.col("flip")[0]).alias("value")
            own = own.select("*", _flips(bits, threshold)).select("first", "fingerprint", "part", moved)
        probes = own if probes is None else probes.unionByName(own)
    crowded = cut_lineage(table.groupBy("part", "value").count().where(F.col("count") > BUSY).drop("count"))
    links = None
    if not crowded.isEmpty():
        crowd = lookup_join(probes, crowded, ["part", "value"]).select("first", "fingerprint").distinct()
        links = _meet_half_way(crowd, max_bits)
        table = table.join(crowded, ["part", "value"], "left_anti")
    p, t = probes.alias("p"), table.alias("t")
    apart = F.bit_count(F.col("p.fingerprint").bitwiseXOR(F.col("t.fingerprint")))
    same_part = (F.col("p.part") == F.col("t.part")) & (F.col("p.value") == F.col("t.value"))
    verified = p.join(t, same_part & (F.col("p.first") < F.col("t.first")) & (apart <= max_bits)).select(
        F.col("p.first").alias("a"), F.col("t.first").alias("b")
    )
    return verified if links is None else verified.unionByName(links)


def group_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among the documents that links reach."""
    prints = cut_lineage(fingerprints(docs, shingle))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = link_fingerprints(classes.where("first IS NOT NULL"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "first")
    named = classes.join(groups, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return lookup_join(prints, named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group exactly one row stays,
    with all its columns. It is the one with the smallest id; rows without an
    id come last, and of equal ids the first row stays."""
    # Stored, so that a row has the same number whenever it is read.
    rows = cut_lineage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    prints = fingerprints(rows.select("doc.doc_id", "doc.text", "row"), ids=("doc_id", "row"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min(rank).alias("best")))
    links = link_fingerprints(classes.select(F.col("fingerprint").alias("first"), "fingerprint"))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint").alias("group")
    best = classes.join(groups, "fingerprint", "left").groupBy(group).agg(F.min("best").alias("best"))
    return rows.join(best.select("best.row"), "row", "left_semi").select("doc.*")
