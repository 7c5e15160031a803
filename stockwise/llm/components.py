"""Connected components of a graph given as a table of links.

Alternates two steps until the links no longer change: every node tells its
larger neighbours, then its smaller ones, the smallest node it knows of. The
links end as stars around each component's smallest node, after a number of
rounds that grows with the logarithm of the longest chain. Each round is
stored in the shared checkpoint folder, so a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.joins import lookup_join
from stockwise.sources.store import cut_lineage, drop_copies


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every
    node in ``links``, a table of two columns of one type. NULL ends, links of
    a node to itself and repeated links are allowed and ignored; a node linked
    only to itself is left out."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))
    )
    links = cut_lineage(links.distinct())
    mark = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        known = _smallest(both).withColumn("m", F.least("u", "m"))
        upward = lookup_join(both.where("v > u"), known, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        upward = upward.distinct()
        known = _smallest(upward)
        downward = lookup_join(upward, known, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        previous, links = links, cut_lineage(downward.unionByName(known.select("u", F.col("m").alias("v"))).distinct())
        drop_copies(previous)
        before, mark = mark, _mark(links)
        if mark == before:
            centres = links.select(F.col("v").alias("u"), "v").distinct()
            return links.unionByName(centres).select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(links: DataFrame) -> tuple:
    """The number of links and a checksum of them."""
    check = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), check).first())
