"""A working day as one run: the loads and checks in turn, then a report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.plans import alert_jobs, intake_jobs, purchasing_jobs, stock_jobs
from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW
from stockwise.sources import Warehouse, open_run
from stockwise.sources.store import complete_attempts, save_result


def daily_operations_run(
    spark: SparkSession,
    source: str | Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime = DEFAULT_NOW,
    run_dir: str | None = None,
) -> DataFrame:
    """Load the arrived products, receipts and orders, check for low stock, and
    report what was added, the dashboard figures and the orders listed.

    All steps share one warehouse, so each works on what the ones before it
    wrote. Stopped at any point and started again with its ``run_dir``, the run
    leaves out the steps that it has finished and completes the one it was in.
    """
    run = open_run(spark, source, "daily-operations", run_dir)
    # The name of each step is the one that its job appends under.
    steps = {
        "product-intake": lambda folder: intake_jobs.product_intake(spark, run.warehouse, now, folder),
        "batch-intake": lambda folder: intake_jobs.batch_intake(spark, run.warehouse, now, folder),
        "purchase-orders": lambda folder: purchasing_jobs.purchase_order_intake(spark, run.warehouse, folder),
        "low-stock-check": lambda folder: alert_jobs.low_stock_alert_run(spark, run.warehouse, now, folder),
    }
    for name, step in steps.items():
        finished = f"{run.folder}/finished/{name}"
        if not complete_attempts(spark, finished):
            step(f"{run.folder}/{name}")
            save_result(spark.range(1), finished)

    def added(table: str, step: str, name: str) -> DataFrame:
        load = open_run(spark, run.warehouse, step, f"{run.folder}/{step}").load_id
        return run.warehouse.read_loads(spark, table, load).agg(F.count("*").alias(name))

    parts = [
        added("products", "product-intake", "products_added"),
        added("inventory_batches", "batch-intake", "batches_added"),
        added("purchase_orders", "purchase-orders", "orders_added"),
        added("purchase_order_items", "purchase-orders", "order_lines_added"),
        added("alerts", "low-stock-check", "alerts_added"),
        stock_jobs.inventory_kpis(spark, run.warehouse, as_of),
        purchasing_jobs.po_listing(spark, run.warehouse).agg(F.count("*").alias("orders_listed")),
    ]
    report = parts[0]
    for part in parts[1:]:  # one row each
        report = report.crossJoin(part)
    return save_result(report, f"{run.folder}/report")
