"""Continuous low-stock monitoring, suggestions and alerts while batches
arrive (the live dashboard figures are in ``stockwise.streaming.figures``).

Running stock per product is Spark's own stateful aggregation (one state
row per product, no watermark: receipts dated long ago still count fully),
emitted in update mode. Each trigger's changed rows are joined to the
static catalog and stored; the current view is the latest row per product.

Alerts and suggestions keep what they know of each product in such a table
too: a trigger merges its own sums, or its newest receipts, with the stored ones
of the products that it touches. No Python runs in any of these streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import is_active
from stockwise.operators.alerts import expiry_alerts, stamp_alerts
from stockwise.operators.reorder import recent_receipts, reorder_suggestions
from stockwise.operators.stock import per_product_figures
from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW, RECENT_RECEIPTS, REORDER_MONTHS
from stockwise.sources import Warehouse, open_run, read_table, stream_source_path
from stockwise.streaming.common import ChangeLog, read_stream, run_available
from stockwise.streaming.figures import TOTALS_DDL, add_to_totals

MONITOR_DDL = "product_id bigint, stock bigint, reorder_level bigint, is_low boolean"


def running_stock(batch_stream: DataFrame) -> DataFrame:
    """Active stock per product id over the whole stream so far."""
    return (
        batch_stream.where(is_active() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_remaining").alias("stock"))
    )


def flag_low(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Join stock rows to the catalog (orphans drop out) and flag low ones."""
    levels = products.select(F.col("id").alias("product_id"), "reorder_level")
    return updates.join(levels, "product_id", "inner").select(
        "product_id",
        "stock",
        "reorder_level",
        F.coalesce(F.col("stock") <= F.col("reorder_level"), F.lit(False)).alias("is_low"),
    )


def stream_low_stock(
    spark: SparkSession,
    batch_stream: DataFrame,
    products: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Run the monitor over everything available; returns the final view
    ``(product_id, stock, reorder_level, is_low)``.

    Each trigger stores only its changed rows; the view is the latest row per
    product, assembled once when asked for.
    """
    view = ChangeLog(f"{out_dir}/view", MONITOR_DDL, "product_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        view.write(flag_low(batch, products), batch_id)

    run_available(running_stock(batch_stream), handle, f"{out_dir}/checkpoint", "update")
    return view.latest(spark)


ALERT_DDL = f"{TOTALS_DDL}, name string, reorder_level bigint, turned boolean"


def emit_low_stock_alerts(
    spark: SparkSession,
    batch_stream: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    out_dir: str,
    now: dt.datetime = DEFAULT_NOW,
    label: str = "low-stock-stream",
) -> None:
    """Append one ``LOW_STOCK`` alert each time a catalog product becomes
    low while batches arrive.

    A trigger adds its active stock to the stored totals of the products that it
    touches, and alerts where a product is low now and was not before; orphan
    batches never alert.
    """
    totals = ChangeLog(f"{out_dir}/totals", ALERT_DDL, "product_id")
    catalog = products.select(F.col("id").alias("product_id"), "name", "reorder_level")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Whether a batch is expiring plays no part here, so any date will do.
        arrived = per_product_figures(batch.where("product_id IS NOT NULL"), DEFAULT_AS_OF)
        merged = add_to_totals(totals.latest(spark, batch_id), arrived).join(catalog, "product_id")
        low = lambda stock, active: F.coalesce((F.col(active) > 0) & (F.col(stock) <= F.col("reorder_level")), F.lit(False))
        turned = low("stock", "active_batches") & ~low("old_stock", "old_active")
        changed = totals.write(merged.withColumn("turned", turned).drop("old_stock", "old_active"), batch_id)
        alerts_rows = changed.where("turned").select(
            F.lit("LOW_STOCK").alias("alert_type"),
            "product_id",
            F.lit(None).cast("bigint").alias("batch_id"),
            F.format_string(
                "%s is low on stock (%d remaining, reorder at %d)", "name", "stock", "reorder_level"
            ).alias("message"),
            F.lit("medium").alias("severity"),
        )
        load_id = f"{label}-{batch_id}"
        existing = warehouse.read(spark, "alerts", exclude_load=load_id)
        warehouse.append(stamp_alerts(existing, alerts_rows, now, ["product_id"]), "alerts", load_id)

    run_available(batch_stream, handle, f"{out_dir}/checkpoint")


RECENT_DDL = (
    "product_id bigint, receipts array<struct<id: bigint, received_date: timestamp_ntz, quantity_received: bigint>>"
)


def keep_suggestions(
    spark: SparkSession,
    batch_stream: DataFrame,
    products: DataFrame,
    out_dir: str,
    months: int = REORDER_MONTHS,
    n: int = RECENT_RECEIPTS,
) -> DataFrame:
    """Keep reorder suggestions current; returns the final suggestions.

    Each product's ``n`` most recent receipts are stored. A trigger merges its
    own ``n`` newest per product with those of the products that it touches, so
    a late receipt older than the stored ones changes nothing.
    """
    recent = ChangeLog(f"{out_dir}/recent", RECENT_DDL, "product_id")
    listed = lambda rows: rows.select("product_id", F.inline("receipts"))

    def newest(receipts: DataFrame) -> DataFrame:
        return recent_receipts(receipts, n).drop("recency_rank").withColumnRenamed("batch_id", "id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = newest(batch)
        touched = arrived.select("product_id").distinct()
        stored = listed(recent.latest(spark, batch_id).join(touched, "product_id", "left_semi"))
        merged = newest(arrived.unionByName(stored)).groupBy("product_id")
        receipts = F.collect_list(F.struct("id", "received_date", "quantity_received"))  # n at most
        recent.write(merged.agg(receipts.alias("receipts")), batch_id)

    run_available(batch_stream, handle, f"{out_dir}/checkpoint")
    return reorder_suggestions(products, listed(recent.latest(spark)), months, n)


# ------------------------------------------------------------------ jobs


def low_stock_monitor_stream(
    spark: SparkSession, source: str | Warehouse, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "low-stock-monitor", run_dir).folder
    batches = read_stream(spark, stream_source_path(source, "inventory_batches"), "inventory_batches")
    return stream_low_stock(spark, batches, read_table(spark, source, "products"), run)


def alert_emission_stream(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    """Alerts appended while batches stream in, one per product each time
    it becomes low."""
    run, load_id, warehouse = open_run(spark, source, "alert-emission", run_dir)
    batches = read_stream(spark, stream_source_path(source, "inventory_batches"), "inventory_batches")
    emit_low_stock_alerts(spark, batches, read_table(spark, source, "products"), warehouse, run, now, load_id)
    return warehouse.read_loads(spark, "alerts", load_id)


def reorder_suggestions_stream(
    spark: SparkSession, source: str | Warehouse, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "reorder-stream", run_dir).folder
    batches = read_stream(spark, stream_source_path(source, "inventory_batches"), "inventory_batches")
    return keep_suggestions(spark, batches, read_table(spark, source, "products"), run)


def emit_expiry_alerts(
    spark: SparkSession,
    batch_stream: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime = DEFAULT_NOW,
    label: str = "expiry-stream",
) -> None:
    """Append one ``EXPIRY`` alert per arriving batch that is expiring as of
    ``as_of``. Whether a batch expires depends on that batch alone, so the
    stream keeps no state; each trigger numbers its alerts after the
    largest stored alert id, in batch id order."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{label}-{batch_id}"
        existing = warehouse.read(spark, "alerts", exclude_load=load_id)
        rows = expiry_alerts(products, batch, as_of)
        warehouse.append(stamp_alerts(existing, rows, now, ["batch_id"]), "alerts", load_id)

    run_available(batch_stream, handle, f"{out_dir}/checkpoint")


def expiry_alert_stream(
    spark: SparkSession,
    source: str | Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime = DEFAULT_NOW,
    run_dir: str | None = None,
) -> DataFrame:
    """Expiry alerts appended while batches stream in; returns the new alerts."""
    run, load_id, warehouse = open_run(spark, source, "expiry-alert-stream", run_dir)
    batches = read_stream(spark, stream_source_path(source, "inventory_batches"), "inventory_batches")
    emit_expiry_alerts(spark, batches, read_table(spark, source, "products"), warehouse, run, as_of, now, load_id)
    return warehouse.read_loads(spark, "alerts", load_id)
