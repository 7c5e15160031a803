"""Catalog listings and name lookups.

Names are not unique: a lookup resolves a name to the lowest id carrying
exactly that name (case, spaces and Unicode form all count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.joins import lookup_join
from stockwise.schemas import columns_of


def product_catalog(products: DataFrame) -> DataFrame:
    """The product list with its 15 stored columns, unordered."""
    return products.select(*columns_of("products"))


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    """The supplier list with its 14 stored columns, unordered."""
    return suppliers.select(*columns_of("suppliers"))


def supplier_keys(suppliers: DataFrame) -> DataFrame:
    """Supplier id and name pairs for pickers and lookups."""
    return suppliers.select("id", "name")


def name_index(dimension: DataFrame, id_name: str, count_name: str) -> DataFrame:
    """One row per distinct non-NULL name: the lowest id and how many rows
    share the name. A partial aggregate per name, so a name shared by a
    large share of the rows is pre-counted before the shuffle."""
    return (
        dimension.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("id").alias(id_name), F.count("*").alias(count_name))
    )


def product_name_index(products: DataFrame) -> DataFrame:
    return name_index(products, "product_id", "products")


def supplier_name_index(suppliers: DataFrame) -> DataFrame:
    return name_index(suppliers, "supplier_id", "suppliers")


def resolve_names(rows: DataFrame, dimension: DataFrame, id_name: str) -> DataFrame:
    """Add ``id_name`` to rows by exact name match; NULL when nothing matches.

    The lookup side holds one row per name, so the join never multiplies
    rows; a name repeated across many input rows is a skewed key that
    adaptive execution splits.
    """
    index = dimension.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("id").alias(id_name)
    )
    return lookup_join(rows, index, "name", "left")


def resolve_product_names(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Feed rows with the product id their name resolves to."""
    return resolve_names(feed.select("seq", "name"), products, "product_id").select(
        "seq", "name", "product_id"
    )
