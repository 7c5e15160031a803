"""Scheduled and analytical jobs: the daily review, forecasts, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import expiry_loss, forecast, reorder, stock
from stockwise.plans.alert_jobs import run_low_stock_check
from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW
from stockwise.sources import Warehouse, open_run, read_table
from stockwise.sources.store import save_result


def daily_stock_review(
    spark: SparkSession,
    source: str | Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime = DEFAULT_NOW,
    run_dir: str | None = None,
) -> DataFrame:
    """Dashboard figures, low-stock alerts appended to the log and reorder
    suggestions written for every product, in one run; returns the figures
    with the number of alerts appended."""
    run, load_id, warehouse = open_run(spark, source, "daily-stock-review", run_dir)
    products = read_table(spark, source, "products")
    batches = read_table(spark, source, "inventory_batches")
    figures = save_result(stock.inventory_kpis(products, batches, as_of), f"{run}/figures")
    appended = run_low_stock_check(
        spark, products, batches, warehouse, load_id, f"{run}/new_alerts", now
    )
    save_result(reorder.reorder_suggestions(products, batches), f"{run}/reorder_suggestions")
    report = figures.crossJoin(appended.agg(F.count("*").alias("alerts_appended")))
    return save_result(report, f"{run}/report")


def receipt_forecast(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecast.receipt_forecast(
        read_table(spark, source, "products"), read_table(spark, source, "inventory_batches"), as_of
    )


def expiry_loss_forecast(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return expiry_loss.expiry_loss_forecast(
        read_table(spark, source, "products"), read_table(spark, source, "inventory_batches"), as_of
    )


def approx_inventory_kpis(spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecast.approx_inventory_kpis(
        read_table(spark, source, "products"), read_table(spark, source, "inventory_batches"), as_of
    )
