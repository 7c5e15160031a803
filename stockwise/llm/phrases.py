"""Mining the collocations of each language: phrases of two to four words that
occur together far more often than their parts do.

Method: weighted acyclic automata. Each shard of the texts sorts its word
sequences and builds a count automaton from them, in which equal beginnings
share their arcs. The automata are cut into ranges of beginnings, and every
range is united over all shards by summing the weights of equal paths. An arc's
weight then counts the phrase that leads to it, words and parts of phrases
included, since a part of a frequent phrase is at least as frequent. Parts are
looked up by joining the phrases, cut at every place, with those counts.

The ranges come from a sample and only balance the work: a beginning that two
ranges share is counted in both and added up. So a word at the head of a third
of all phrases is spread over many ranges, and one phrase is a single path of
each shard's automaton however often it occurs.

Results for odd input: NULL and empty texts have no words; a NULL language is
``und``; rows count as often as they are repeated; long texts are read whole,
other columns are ignored; ties are broken by count, then by phrase; an empty
table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.tokens import returning_memory, slices
from stockwise.llm.transducers import DEPTH, Transducer, beginnings, sum_equal
from stockwise.operators.joins import lookup_join
from stockwise.sources.store import cut_lineage

#: Occurrences of a phrase that make it a candidate.
LEAST = 30
#: Phrases reported per language.
TOP = 2_000
#: Percentage of a phrase's occurrences inside a longer one that make it a mere part.
PART_PERCENT = 80
UNKNOWN = "und"

#: Bytes of text in a shard and, about, in the shards' share of a range.
_SHARD = 6_000_000
#: Texts that the ranges are chosen on, and word sequences taken from a shard of them.
_SAMPLE_ROWS, _SAMPLE_PATHS = 2_000, 2_000
_BREAK = "\n"
_PACKED = "range int, packed binary, size int"
_COUNTED = "lang string, phrase string, words int, n long"


def _sequences(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All sequences of up to four words, as sorted paths over a sorted
    alphabet, and their counts. Every word starts one; at the end of a piece of
    text the empty string fills it up."""
    texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
    texts = pc.replace_substring_regex(texts, r"[.,;:!?\n\x0b\x0c\r]", f" {_BREAK} ")
    lists = pc.split_pattern(pc.replace_substring(texts, "\t", " "), " ")
    words = lists.flatten().dictionary_encode()
    langs = batch.column("lang").dictionary_encode()
    every = pa.concat_arrays([words.dictionary, langs.dictionary, pa.array(["", _BREAK])]).dictionary_encode()
    order = pc.sort_indices(every.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    code = rank[every.indices.to_numpy()]
    alphabet, empty, stop = every.dictionary.take(pa.array(order)), code[-2], code[-1]

    word, row = code[words.indices.to_numpy()], pc.list_parent_indices(lists).to_numpy()
    piece = np.cumsum((word == stop) | (np.diff(row, prepend=0) != 0))
    real = (word != stop) & (word != empty)
    word, row, piece = word[real], row[real], piece[real]
    paths = np.full((len(word), DEPTH), empty, np.int32)
    paths[:, 0] = code[len(words.dictionary) + langs.indices.to_numpy()][row]
    for k in range(DEPTH - 1):
        ahead = piece[k:] == piece[: len(piece) - k]
        paths[: len(ahead), k + 1][ahead] = word[k:][ahead]
    return alphabet, *sum_equal(paths, np.ones(len(paths), np.int64))


def _place(alphabet: list[str], paths: np.ndarray, bound: tuple[str, ...]) -> int:
    """How many of the sorted paths come before ``bound``."""
    low, high = 0, len(paths)
    for k, symbol in enumerate(bound):
        code, column = bisect_left(alphabet, symbol), paths[low:high, k]
        known = code < len(alphabet) and alphabet[code] == symbol
        low, high = low + np.searchsorted(column, code), low + np.searchsorted(column, code, "right" if known else "left")
        if low == high:
            break
    return int(low)


def _choose_ranges(rows: DataFrame) -> list[tuple[str, ...]]:
    """Bounds between ranges that hold about a shard's worth of text each."""
    total = rows.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total["bytes"] or 0) // _SHARD)

    @returning_memory
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _SHARD)):
            alphabet, paths, _ = _sequences(batch)
            some = paths[:: max(1, len(paths) // _SAMPLE_PATHS)]
            symbols = alphabet.take(pa.array(some.ravel()))
            ends = pa.array(np.arange(0, some.size + 1, DEPTH, np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, symbols)], ["path"])

    sample = rows.sample(min(1.0, _SAMPLE_ROWS / max(total["rows"], 1)), seed=11).coalesce(8)
    found = sorted(tuple(r["path"]) for r in sample.mapInArrow(thin, "path array<string>").collect())
    return sorted({found[k * len(found) // ranges] for k in range(1, ranges)}) if found else []


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Phrases of one to four words with ``least`` occurrences or more: ``lang``,
    ``phrase``, ``words`` (how many it has) and ``n``. The phrase of no words
    counts all words of a language."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang")
    rows = docs.select(lang, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    bounds = _choose_ranges(rows)

    @returning_memory
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _SHARD)):
            alphabet, paths, counts = _sequences(batch)
            known = alphabet.to_pylist()
            edges = [0, *(_place(known, paths, b) for b in bounds), len(paths)]
            for number, (start, end) in enumerate(zip(edges, edges[1:])):
                if start < end:
                    packed, size = Transducer.build(paths[start:end], counts[start:end]).pack(alphabet)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number], pa.int32()), pa.array([packed]), pa.array([size], pa.int32())],
                        ["range", "packed", "size"],
                    )

    def unite(shards: pa.Table) -> pa.Table:
        number = shards.column("range")[0].as_py()
        alphabets, parts = zip(*(Transducer.unpack(p.as_py(), n.as_py()) for p, n in zip(shards.column("packed"), shards.column("size"))))
        symbols = pa.concat_arrays(alphabets).dictionary_encode()
        codes = np.split(symbols.indices.to_numpy(), np.cumsum([len(a) for a in alphabets])[:-1])
        paths = np.concatenate([code[t.paths()] for code, t in zip(codes, parts)])
        paths, counts = sum_equal(paths, np.concatenate([t.weights for t in parts]))
        find = lambda symbol: pc.index(symbols.dictionary, symbol).as_py()
        shared = [[find(s) for s in b] for b in bounds[max(number - 1, 0) : number + 1]]
        empty, out = find(""), []
        for length, first in enumerate(beginnings(paths)):
            n = np.add.reduceat(counts, first)
            keep = (n >= least) | (length == 0)
            for bound in shared:  # the next range may have more of these
                keep |= (paths[first, : length + 1] == bound[: length + 1]).all(axis=1)
            keep &= (paths[first, length] != empty) | (length == 0)
            spelt = symbols.dictionary.take(pa.array(paths[first[keep], : length + 1].ravel())).to_pylist()
            spelt = [spelt[k : k + length + 1] for k in range(0, len(spelt), length + 1)]
            out += [(lang, " ".join(phrase), length, int(c)) for (lang, *phrase), c in zip(spelt, n[keep])]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["lang", "phrase", "words", "n"])

    shards = rows.mapInArrow(build, _PACKED)
    counted = shards.groupBy("range").applyInArrow(unite, _COUNTED)
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its two parts, ``n`` words in all, and
    ``score``, two million times a / (l + r), rounded down.

    A phrase counts with the parts that give the lowest score. It is left out
    where a longer candidate around it has ``PART_PERCENT`` of its occurrences.
    """
    counts = cut_lineage(count_phrases(docs, least))
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    counts = counts.where("words > 0")
    spelt = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(spelt, first, size), " ")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("words")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = lookup_join(cuts, counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000BD DIV (l + r)")
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best"))

    # The phrases inside each longer candidate, with the count of the most frequent one around them.
    inside = candidates.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = inside.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = inside.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    own = scored.join(around, ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {PART_PERCENT} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"
    )
