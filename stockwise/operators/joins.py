"""Joining rows to a lookup that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "__key_hash"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregated ``lookup`` so that hot keys can be split.

    An aggregate leaves its result dealt out by its grouping key, so Spark
    joins it in place and then cannot divide a partition that one key of
    ``rows`` fills. Joining on the key and its hash makes both sides shuffle
    for the join itself, which lets adaptive execution split hot partitions
    (or broadcast the lookup where it turns out small). NULL keys match
    nothing, as in any equi-join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    spread = F.xxhash64(*keys)
    return rows.withColumn(_SPREAD, spread).join(
        lookup.withColumn(_SPREAD, spread), [*keys, _SPREAD], how
    ).drop(_SPREAD)
