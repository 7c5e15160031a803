"""Dense surrogate ids in arrival order, computed without a global sort
into one partition.

Rows are range-partitioned on the ordering columns and sorted inside each
partition; each row's position inside its partition plus the number of
rows in all earlier partitions is its rank. The partitioned rows are
checkpointed once, because range bounds come from a sample whose outcome
depends on row order after a shuffle: counting and numbering must see the
very same partitioning. Only the per-partition counts
(one row per partition, a bound set by the partition count) travel to the
driver's side of a broadcast. The result does not depend on how the input
was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.sources.store import cut_lineage

_PART = "__id_part"
_POS = "__id_pos"
_OFFSET = "__id_offset"
_START = "__id_start"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def start_after_max(stored: DataFrame, id_col: str = "id") -> DataFrame:
    """One row holding the largest stored id plus 1 (1 for an empty table)."""
    return stored.agg((F.coalesce(F.max(id_col), F.lit(0)) + F.lit(1)).alias(_START))


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    start: int | DataFrame,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + (rank of the row by ``order_by``), 0-based.

    ``start`` is a number or a one-row DataFrame from ``start_after_max``.
    Ordering columns must identify rows uniquely for ids to be repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__id_mid", F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright("__id_mid", _ROW_BITS))
        .withColumn(_POS, F.col("__id_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("__id_mid")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count("*").alias("__id_n"))
        .withColumn(_OFFSET, F.coalesce(F.sum("__id_n").over(before), F.lit(0)))
        .drop("__id_n")
    )
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(start)
    else:
        offsets = offsets.withColumn(_START, F.lit(start).cast("bigint"))
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_START) + F.col(_OFFSET) + F.col(_POS)).cast("bigint"))
        .drop(_PART, _POS, _OFFSET, _START)
    )
