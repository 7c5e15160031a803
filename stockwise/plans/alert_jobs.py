"""Alert jobs: build alert rows, and checks that append them to the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import alerts
from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW
from stockwise.sources import Warehouse, open_run, read_table
from stockwise.sources.store import save_result


def low_stock_alerts(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return alerts.low_stock_alerts(
        read_table(spark, source, "products"), read_table(spark, source, "inventory_batches")
    )


def expiry_alerts(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return alerts.expiry_alerts(
        read_table(spark, source, "products"),
        read_table(spark, source, "inventory_batches"),
        as_of,
    )


def run_low_stock_check(
    spark: SparkSession,
    products: DataFrame,
    batches: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    result_dir: str,
    now: dt.datetime,
) -> DataFrame:
    """Append one alert per low product to the log; returns the new rows."""
    existing = warehouse.read(spark, "alerts", exclude_load=load_id)
    new = alerts.stamp_alerts(existing, alerts.low_stock_alerts(products, batches), now, ["product_id"])
    stored = save_result(new, result_dir)
    warehouse.append(stored, "alerts", load_id)
    return stored


def low_stock_alert_run(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "low-stock-check", run_dir)
    return run_low_stock_check(
        spark,
        read_table(spark, source, "products"),
        read_table(spark, source, "inventory_batches"),
        run.warehouse,
        run.load_id,
        f"{run.folder}/new_alerts",
        now,
    )


def expiry_alert_run(
    spark: SparkSession,
    source: str | Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime = DEFAULT_NOW,
    run_dir: str | None = None,
) -> DataFrame:
    run = open_run(spark, source, "expiry-check", run_dir)
    existing = run.warehouse.read(spark, "alerts", exclude_load=run.load_id)
    rows = alerts.expiry_alerts(
        read_table(spark, source, "products"), read_table(spark, source, "inventory_batches"), as_of
    )
    stored = save_result(alerts.stamp_alerts(existing, rows, now, ["batch_id"]), f"{run.folder}/new_alerts")
    run.warehouse.append(stored, "alerts", run.load_id)
    return stored
