"""Jobs over the stock tables: dashboard figures, stock, expiry, orphans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import stock
from stockwise.schemas import DEFAULT_AS_OF
from stockwise.sources import Warehouse, read_table


def _tables(spark: SparkSession, source: str | Warehouse) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "products"), read_table(spark, source, "inventory_batches")


def inventory_kpis(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    products, batches = _tables(spark, source)
    return stock.inventory_kpis(products, batches, as_of)


def kpi_report(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    products, batches = _tables(spark, source)
    return stock.kpi_report(products, batches, as_of)


def active_batches(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.active_batches(read_table(spark, source, "inventory_batches"))


def expiring_batches(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return stock.expiring_batches(read_table(spark, source, "inventory_batches"), as_of)


def expiring_count(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return stock.expiring_count(read_table(spark, source, "inventory_batches"), as_of)


def expiring_products(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    products, batches = _tables(spark, source)
    return stock.expiring_products(products, batches, as_of)


def stock_on_hand(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.stock_on_hand(*_tables(spark, source))


def inventory_value(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.inventory_value(read_table(spark, source, "inventory_batches"))


def product_count(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.product_count(read_table(spark, source, "products"))


def low_stock_products(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.low_stock_products(*_tables(spark, source))


def low_stock_count(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.low_stock_count(*_tables(spark, source))


def orphan_batches(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.orphan_batches(*_tables(spark, source))


def stock_by_location(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return stock.stock_by_location(*_tables(spark, source))
