"""Purchase order jobs: creation from requests, listings and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import deliveries, purchasing, replenishment
from stockwise.schemas import DEFAULT_NOW
from stockwise.sources import Warehouse, open_run, read_feed, read_table
from stockwise.sources.store import save_result


def validate_order_requests(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return purchasing.validate_order_requests(read_feed(spark, source, "order_requests"))


def po_headers(spark: SparkSession, source: str | Warehouse, start_id: int = 1) -> DataFrame:
    return purchasing.build_po_headers(read_feed(spark, source, "order_requests"), start_id)


def po_lines(spark: SparkSession, source: str | Warehouse, start_id: int = 1) -> DataFrame:
    requests = read_feed(spark, source, "order_requests")
    headers = purchasing.build_po_headers(requests, start_id)
    return purchasing.build_po_lines(requests, headers).drop("seq")


def po_listing(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return purchasing.po_listing(
        read_table(spark, source, "purchase_orders"), read_table(spark, source, "suppliers")
    )


def orders_unknown_supplier(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return purchasing.orders_unknown_supplier(
        read_table(spark, source, "purchase_orders"), read_table(spark, source, "suppliers")
    )


def po_total_audit(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return purchasing.po_total_audit(
        read_table(spark, source, "purchase_orders"),
        read_table(spark, source, "purchase_order_items"),
    )


def create_orders(
    spark: SparkSession,
    requests: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    result_dir: str,
    starts: tuple[int, int] | None = None,
    known_supplier: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Create orders from requests and write them; returns the stored
    ``(outcome, lines)``.

    Ids come from the tables as they were before this load (or from
    ``starts``, the first order and line ids), so a rerun of the same load
    recomputes the same orders and finds them already written. Lines are written
    before headers, so a visible header always has all its lines.
    """
    orders = warehouse.read(spark, "purchase_orders", exclude_load=load_id)
    items = warehouse.read(spark, "purchase_order_items", exclude_load=load_id)
    order_start, line_start = starts if starts is not None else (None, None)
    outcome = save_result(purchasing.order_outcome(requests, orders, order_start, known_supplier), f"{result_dir}/outcome")
    lines = save_result(
        purchasing.order_lines(requests, outcome, items, line_start), f"{result_dir}/lines"
    )
    warehouse.append(lines, "purchase_order_items", load_id)
    warehouse.append(purchasing.order_headers(requests, outcome), "purchase_orders", load_id)
    return outcome, lines


def _create_requested(
    spark: SparkSession, source: str | Warehouse, run_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    run = open_run(spark, source, "purchase-orders", run_dir)
    requests = read_feed(spark, source, "order_requests")
    return create_orders(spark, requests, run.warehouse, run.load_id, f"{run.folder}/result")


def purchase_order_intake(
    spark: SparkSession, source: str | Warehouse, run_dir: str | None = None
) -> DataFrame:
    """Create the requested orders; returns what became of each request."""
    return _create_requested(spark, source, run_dir)[0]


def purchase_order_lines(
    spark: SparkSession, source: str | Warehouse, run_dir: str | None = None
) -> DataFrame:
    """Create the requested orders; returns their lines. With the ``run_dir``
    of an earlier intake, the lines of the orders that it created."""
    return _create_requested(spark, source, run_dir)[1].select(
        "id", "po_id", "product_id", "quantity_ordered", "quantity_received", "unit_price", "total_price"
    )


def supplier_order_summary(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return purchasing.supplier_order_summary(
        read_table(spark, source, "purchase_orders"), read_table(spark, source, "suppliers")
    )


def supplier_delivery_performance(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return purchasing.supplier_delivery_performance(
        read_table(spark, source, "purchase_orders"),
        read_table(spark, source, "purchase_order_items"),
        read_table(spark, source, "suppliers"),
    )


def create_orders_by_name(
    spark: SparkSession, forms: DataFrame, source: str | Warehouse, run_dir: str | None = None
) -> DataFrame:
    """Create orders from forms that name their supplier and products; returns
    what became of each form.

    Names are looked up in the tables as stored. A form whose supplier no name
    resolves to is rejected, as is one with an unknown product.
    """
    run = open_run(spark, source, "order-forms", run_dir)
    requests = save_result(
        purchasing.resolve_order_names(forms, read_table(spark, source, "suppliers"), read_table(spark, source, "products")),
        f"{run.folder}/requests",
    )
    outcome, _ = create_orders(spark, requests, run.warehouse, run.load_id, f"{run.folder}/result", known_supplier=True)
    ordered = requests.select("seq", F.col("items.product_id").alias("product_ids"))
    accepted = F.col("reject_reason").isNull()
    return outcome.join(ordered, "seq").select(
        "seq",
        "id",
        F.when(accepted, F.col("supplier_id")).alias("supplier_id"),
        F.when(accepted, F.col("product_ids")).alias("product_ids"),
        "total_amount",
        "reject_reason",
    )


def replenishment_orders(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    """Order every low product's suggested quantity from its supplier; returns
    a row per low product with its order, or why it has none."""
    run = open_run(spark, source, "replenishment", run_dir)
    orders, items = (
        run.warehouse.read(spark, table, exclude_load=run.load_id) for table in ("purchase_orders", "purchase_order_items")
    )
    products, batches, suppliers = (
        read_table(spark, source, table) for table in ("products", "inventory_batches", "suppliers")
    )
    lines = save_result(
        replenishment.replenishment_lines(products, batches, suppliers, orders), f"{run.folder}/lines"
    )
    # Lines first: a visible header always has all its lines.
    run.warehouse.append(replenishment.replenishment_items(lines, items), "purchase_order_items", run.load_id)
    run.warehouse.append(replenishment.replenishment_headers(lines, now), "purchase_orders", run.load_id)
    return lines


def order_receipt_booking(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    """Book the delivered lines of received orders into stock, a batch per line.

    Every new run books all delivered lines of the tables it is given; a run
    started again with its ``run_dir`` books none twice.
    """
    run = open_run(spark, source, "order-receipts", run_dir)
    receipts = deliveries.order_receipts(
        read_table(spark, source, "purchase_orders"),
        read_table(spark, source, "purchase_order_items"),
        run.warehouse.read(spark, "inventory_batches", exclude_load=run.load_id),
        now,
    )
    booked = save_result(receipts, f"{run.folder}/booked")
    run.warehouse.append(deliveries.received_batches(booked), "inventory_batches", run.load_id)
    return booked
