"""Reorder suggestions from each product's most recent receipts.

A product's recent receipts are its ``n`` batches (any status) with the
latest ``received_date``; undated batches sort after all dated ones and
ties go to the larger batch id. Dated recent receipts are summed per
calendar month, and the suggestion is the mean monthly sum times
``months``, truncated toward zero (0 without a dated recent receipt).

The per-product top-``n`` is a ``row_number`` window with a rank limit,
which Spark plans as a partial group limit *before* the shuffle: each map
task forwards at most ``n`` rows per product, so a product holding a large
share of all batches never sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.schemas import RECENT_RECEIPTS, REORDER_MONTHS


def recent_receipts(batches: DataFrame, n: int = RECENT_RECEIPTS) -> DataFrame:
    """Each product's ``n`` most recent batches with their recency rank."""
    order = Window.partitionBy("product_id").orderBy(
        F.col("received_date").desc_nulls_last(), F.col("batch_id").desc()
    )
    return (
        batches.where(F.col("product_id").isNotNull())
        .select("product_id", F.col("id").alias("batch_id"), "received_date", "quantity_received")
        .withColumn("recency_rank", F.row_number().over(order))
        .where(F.col("recency_rank") <= n)
    )


def monthly_receipts(batches: DataFrame, n: int = RECENT_RECEIPTS) -> DataFrame:
    """Received quantity and batch count per product and calendar month,
    over each product's ``n`` most recent dated receipts."""
    return (
        recent_receipts(batches, n)
        .where(F.col("received_date").isNotNull())
        .groupBy("product_id", F.trunc(F.to_date("received_date"), "month").alias("month"))
        .agg(
            F.coalesce(F.sum("quantity_received"), F.lit(0)).cast("bigint").alias("received"),
            F.count("*").alias("batches"),
        )
    )


def suggestions_by_product(
    batches: DataFrame, months: int = REORDER_MONTHS, n: int = RECENT_RECEIPTS
) -> DataFrame:
    """Suggested quantity per product id that has a dated recent receipt."""
    return (
        monthly_receipts(batches, n)
        .groupBy("product_id")
        .agg((F.avg("received") * F.lit(months)).cast("bigint").alias("suggested_quantity"))
    )


def reorder_suggestions(
    products: DataFrame,
    batches: DataFrame,
    months: int = REORDER_MONTHS,
    n: int = RECENT_RECEIPTS,
) -> DataFrame:
    """A suggestion for every catalog product, 0 without receipt history."""
    ids = products.select(F.col("id").alias("product_id"))
    return ids.join(suggestions_by_product(batches, months, n), "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("suggested_quantity"), F.lit(0)).cast("bigint").alias("suggested_quantity"),
    )


def with_suggestions(
    rows: DataFrame, batches: DataFrame, months: int = REORDER_MONTHS, n: int = RECENT_RECEIPTS
) -> DataFrame:
    """Add ``suggested_quantity`` to rows keyed by ``product_id``.

    Only the batches of the listed products are ranked: the batches are
    semi-joined to the product ids first, so the window sees no others.
    """
    ids = rows.select("product_id").distinct()
    relevant = batches.join(ids, "product_id", "left_semi")
    return _add_suggestions(rows, relevant, months, n)


def _add_suggestions(rows: DataFrame, relevant: DataFrame, months: int, n: int) -> DataFrame:
    return rows.join(suggestions_by_product(relevant, months, n), "product_id", "left").withColumn(
        "suggested_quantity", F.coalesce(F.col("suggested_quantity"), F.lit(0)).cast("bigint")
    )


def reorder_by_name(
    products: DataFrame,
    batches: DataFrame,
    product_name: str,
    months: int = REORDER_MONTHS,
    n: int = RECENT_RECEIPTS,
) -> DataFrame:
    """The suggestion for the product a name resolves to (lowest id wins);
    no row when no product has exactly that name."""
    picked = (
        products.where(F.col("name") == F.lit(product_name))
        .groupBy("name")
        .agg(F.min("id").alias("product_id"))
    )
    # One row at most, so every batch is filtered where it is read.
    relevant = batches.join(F.broadcast(picked.select("product_id")), "product_id", "left_semi")
    return _add_suggestions(picked, relevant, months, n).select(
        "product_id", "name", "suggested_quantity"
    )
