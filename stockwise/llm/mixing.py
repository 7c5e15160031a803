"""Mixing sources of documents to target weights.

Method: Poisson replication. A source whose share of the text should be
``weight`` gets a mean repetition rate of target size over present size; each
document's number of copies is drawn by inverting the Poisson distribution of
that mean at a number in [0, 1) hashed from the document's id. The copies are
then shuffled globally. The same input and seed give the same mixture, and a
document's draw does not depend on other documents of its source.

Results for odd input: documents with a NULL source form a source of their
own; an empty text counts as one character, so that sources of empty texts
have a size; documents with equal ids are drawn by their text as well; an
empty table gives an empty result; further columns are copied along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 20_240
#: Without weights, a source's share follows its size to this power: 1 keeps
#: the present shares, 0 makes all sources equal.
BALANCE = 0.5


def _cumulative(mean: Column) -> Column:
    """Chances that a Poisson draw is at most 0, 1, 2, ..., up to where the
    rest is far below what a hashed number can tell apart."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    state = F.struct(
        (-mean).alias("log_p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("chances")
    )

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = acc["total"] + F.exp(log_p)
        return F.struct(
            log_p.alias("log_p"), total.alias("total"), F.array_append(acc["chances"], total).alias("chances")
        )

    return F.aggregate(F.sequence(F.lit(1), most), state, add, lambda acc: acc["chances"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Per source: its characters, target share and mean copies per document.

    ``weights`` need not add up to 1; a source without a weight is left out
    (its rate is 0). The mixture is as large as the input.
    """
    length = F.greatest(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1))
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(length).cast("double").alias("chars")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("chars", F.lit(BALANCE)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        sizes = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    # One row: totals over all sources.
    whole = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return sizes.crossJoin(F.broadcast(whole)).select(
        "source", "chars", share.alias("share"), (share * F.col("all_chars") / F.col("chars")).alias("rate")
    )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, seed: int = SEED
) -> DataFrame:
    """``docs`` with every document repeated (or left out) so that sources
    take up their target shares, in a random global order. All columns are
    kept; equal rows are copies."""
    rates = source_rates(docs, weights).select(
        F.col("source").alias("of"),
        F.when(F.col("rate") > 0, _cumulative(F.greatest("rate", F.lit(1e-12)))).alias("chances"),
    )
    key = [F.col("doc.doc_id"), F.col("doc.text").cast("string")]
    # 52 bits of a hash: a number in [0, 1) that a double holds exactly.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 12) / F.lit(float(1 << 52))
    copies = F.size(F.filter(F.coalesce("chances", F.array(F.lit(2.0))), lambda c: c <= F.col("draw")))
    drawn = docs.select(F.struct("*").alias("doc")).withColumn("draw", draw)
    drawn = drawn.join(rates, F.col("doc.source").cast("string").eqNullSafe(F.col("of")))
    copied = drawn.select("doc", F.explode(F.sequence(F.lit(0), copies)).alias("copy")).where("copy > 0")
    return copied.orderBy(F.xxhash64(F.lit(seed + 1), *key, F.col("copy"))).select("doc.*")
