"""Bulk load jobs: validation, duplicate rejection, numbering and append.

Each load reads the target table as it was before this load (leaving out
the load's own earlier attempt), decides every feed row, stores the
outcome, then appends the accepted rows as one load folder. Rerunning a
load after a failure therefore replaces its folder and appends no row
twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import deliveries, ingest
from stockwise.schemas import DEFAULT_NOW
from stockwise.sources import Warehouse, open_run, read_feed, read_table
from stockwise.sources.store import save_result


def load_product_feed(
    spark: SparkSession, feed: DataFrame, warehouse: Warehouse, load_id: str, result_dir: str,
    now: dt.datetime = DEFAULT_NOW, start: int | None = None,
) -> DataFrame:
    existing = warehouse.read(spark, "products", exclude_load=load_id)
    outcome = save_result(ingest.product_outcome(existing, feed, start), result_dir)
    warehouse.append(ingest.accepted_products(feed, outcome, now), "products", load_id)
    return outcome


def load_batch_feed(
    spark: SparkSession, feed: DataFrame, warehouse: Warehouse, load_id: str, result_dir: str,
    now: dt.datetime = DEFAULT_NOW, start: int | None = None,
) -> DataFrame:
    existing = warehouse.read(spark, "inventory_batches", exclude_load=load_id)
    outcome = save_result(ingest.batch_outcome(existing, feed, start), result_dir)
    warehouse.append(ingest.accepted_batches(feed, outcome, now), "inventory_batches", load_id)
    return outcome


def load_supplier_feed(
    spark: SparkSession, feed: DataFrame, warehouse: Warehouse, load_id: str, result_dir: str
) -> DataFrame:
    existing = warehouse.read(spark, "suppliers", exclude_load=load_id)
    outcome = save_result(ingest.supplier_outcome(existing, feed), result_dir)
    warehouse.append(ingest.accepted_suppliers(feed, outcome), "suppliers", load_id)
    return outcome


def load_account_feed(
    spark: SparkSession, feed: DataFrame, warehouse: Warehouse, load_id: str, result_dir: str,
    now: dt.datetime = DEFAULT_NOW, start: int | None = None,
) -> DataFrame:
    existing = warehouse.read(spark, "users", exclude_load=load_id)
    outcome = save_result(ingest.account_outcome(existing, feed, now, start), result_dir)
    warehouse.append(ingest.accepted_accounts(outcome), "users", load_id)
    return outcome


def product_intake(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "product-intake", run_dir)
    feed = read_feed(spark, source, "product_feed")
    return load_product_feed(spark, feed, run.warehouse, run.load_id, f"{run.folder}/outcome", now)


def batch_intake(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "batch-intake", run_dir)
    feed = read_feed(spark, source, "batch_feed")
    return load_batch_feed(spark, feed, run.warehouse, run.load_id, f"{run.folder}/outcome", now)


def account_load(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "account-load", run_dir)
    feed = read_feed(spark, source, "account_feed")
    return load_account_feed(spark, feed, run.warehouse, run.load_id, f"{run.folder}/outcome", now)


def book_delivery_notes(
    spark: SparkSession,
    notes: DataFrame,
    source: str | Warehouse,
    now: dt.datetime = DEFAULT_NOW,
    run_dir: str | None = None,
) -> DataFrame:
    """Book delivery note lines into stock, creating the products that no SKU
    resolves to; returns what became of each line.

    Products are appended before batches, so a visible batch has its product.
    """
    run = open_run(spark, source, "delivery-notes", run_dir)
    products, batches = (
        run.warehouse.read(spark, table, exclude_load=run.load_id) for table in ("products", "inventory_batches")
    )
    outcome = save_result(deliveries.delivery_note_outcome(products, batches, notes), f"{run.folder}/outcome")
    run.warehouse.append(deliveries.noted_products(notes, outcome, now), "products", run.load_id)
    run.warehouse.append(deliveries.noted_batches(notes, outcome, now), "inventory_batches", run.load_id)
    return outcome


def conform_batch_feed(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.conform_batch_feed(read_feed(spark, source, "batch_feed"))


def validate_product_feed(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.validate_rows(read_feed(spark, source, "product_feed"), "seq", ingest.product_rules())


def validate_batch_feed(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.validate_rows(read_feed(spark, source, "batch_feed"), "seq", ingest.batch_rules())


def validate_account_feed(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.validate_rows(read_feed(spark, source, "account_feed"), "seq", ingest.account_rules())


def validate_suppliers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    suppliers = read_table(spark, source, "suppliers")
    return suppliers.select("id", "name", ingest.supplier_rules().alias("reason"))


def reject_duplicate_products(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.reject_duplicate_keys(
        read_table(spark, source, "products"),
        read_feed(spark, source, "product_feed"),
        ["sku", "barcode"],
        ["duplicate_sku", "duplicate_barcode"],
    )


def reject_duplicate_batches(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.reject_duplicate_keys(
        read_table(spark, source, "inventory_batches"),
        read_feed(spark, source, "batch_feed"),
        ["batch_number"],
        ["duplicate_batch_number"],
    )


def reject_duplicate_usernames(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return ingest.reject_duplicate_keys(
        read_table(spark, source, "users"),
        read_feed(spark, source, "account_feed"),
        ["username"],
        ["duplicate_username"],
    )


def assign_batch_ids(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Dense ids in seq order for every batch feed row, after the stored ones."""
    from stockwise.operators.ids import assign_ids, start_after_max

    feed = read_feed(spark, source, "batch_feed").select("seq")
    stored = read_table(spark, source, "inventory_batches")
    return assign_ids(feed, ["seq"], start_after_max(stored)).select("seq", "id")
