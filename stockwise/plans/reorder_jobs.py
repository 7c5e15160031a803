"""Reorder suggestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import reorder, stock
from stockwise.sources import Warehouse, read_table
from stockwise.sources.store import new_run_dir, save_result

# The product the name-based suggestion looks up when no name is given.
DEFAULT_PRODUCT_NAME = "Nitrile Gloves M"


def _tables(spark: SparkSession, source: str | Warehouse) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "products"), read_table(spark, source, "inventory_batches")


def recent_receipts(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reorder.recent_receipts(read_table(spark, source, "inventory_batches"))


def monthly_receipts(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reorder.monthly_receipts(read_table(spark, source, "inventory_batches"))


def reorder_suggestions(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    """Suggestions for every product, written as a table and read back."""
    products, batches = _tables(spark, source)
    out = out_dir or f"{new_run_dir(spark, 'reorder-suggestions')}/reorder_suggestions"
    return save_result(reorder.reorder_suggestions(products, batches), out)


def low_stock_with_suggestions(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Low-stock products with their reorder suggestion.

    Two scans of the batches: one for stock, one for the recent-receipt
    window (rank-limited before its shuffle); the suggestions for all
    products are then joined to the low ones, both keyed by product id.
    """
    products, batches = _tables(spark, source)
    low = stock.low_stock_products(products, batches)
    suggested = reorder.suggestions_by_product(batches)
    return (
        low.join(suggested, "product_id", "left")
        .select(
            "product_id",
            "name",
            "stock",
            "reorder_level",
            F.coalesce(F.col("suggested_quantity"), F.lit(0)).cast("bigint").alias("suggested_quantity"),
        )
    )


def reorder_by_name(
    spark: SparkSession, source: str | Warehouse, product_name: str = DEFAULT_PRODUCT_NAME
) -> DataFrame:
    products, batches = _tables(spark, source)
    return reorder.reorder_by_name(products, batches, product_name)
