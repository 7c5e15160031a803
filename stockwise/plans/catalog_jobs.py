"""Jobs over the catalog and supplier tables: listings and name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import catalog
from stockwise.sources import Warehouse, read_feed, read_table


def product_catalog(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return catalog.product_catalog(read_table(spark, source, "products"))


def supplier_directory(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return catalog.supplier_directory(read_table(spark, source, "suppliers"))


def supplier_keys(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return catalog.supplier_keys(read_table(spark, source, "suppliers"))


def product_name_index(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return catalog.product_name_index(read_table(spark, source, "products"))


def supplier_name_index(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return catalog.supplier_name_index(read_table(spark, source, "suppliers"))


def resolve_product_names(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return catalog.resolve_product_names(
        read_feed(spark, source, "product_feed"), read_table(spark, source, "products")
    )
