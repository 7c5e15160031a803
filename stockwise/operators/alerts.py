"""Alert rows for low stock and expiring batches, and the append-only log.

Checks never read earlier alerts: running a check twice appends the same
set twice. New alerts are unread, ``medium`` severity, stamped with the
check time and numbered after the largest stored alert id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import wall_clock
from stockwise.operators.ids import assign_ids, start_after_max
from stockwise.operators.stock import expiring_batches, low_stock_products
from stockwise.schemas import EXPIRY_WINDOW_DAYS, columns_of

SEVERITY = "medium"


def low_stock_alerts(products: DataFrame, batches: DataFrame) -> DataFrame:
    """One ``LOW_STOCK`` alert per low product, with no batch."""
    return low_stock_products(products, batches).select(
        F.lit("LOW_STOCK").alias("alert_type"),
        "product_id",
        F.lit(None).cast("bigint").alias("batch_id"),
        F.format_string(
            "%s is low on stock (%d remaining, reorder at %d)",
            F.col("name"),
            F.col("stock"),
            F.col("reorder_level"),
        ).alias("message"),
        F.lit(SEVERITY).alias("severity"),
    )


def expiry_alerts(
    products: DataFrame, batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """One ``EXPIRY`` alert per expiring batch, orphans included; the
    message names the batch, its product when known, and the expiry date."""
    names = products.select(F.col("id").alias("product_id"), "name")
    product = F.when(F.col("name").isNotNull(), F.col("name")).otherwise(
        F.when(
            F.col("product_id").isNotNull(),
            F.concat(F.lit("unknown product "), F.col("product_id").cast("string")),
        ).otherwise(F.lit("unknown product"))
    )
    return (
        expiring_batches(batches, as_of, days)
        .join(names, "product_id", "left")
        .select(
            F.lit("EXPIRY").alias("alert_type"),
            "product_id",
            F.col("id").alias("batch_id"),
            F.concat_ws(
                " ",
                F.lit("Batch"),
                F.coalesce(F.col("batch_number"), F.lit("without number")),
                F.lit("of"),
                product,
                F.when(F.col("days_left") < 0, F.lit("expired on")).otherwise(F.lit("expires on")),
                F.date_format("expiry_date", "yyyy-MM-dd"),
            ).alias("message"),
            F.lit(SEVERITY).alias("severity"),
        )
    )


def stamp_alerts(
    existing: DataFrame, new: DataFrame, now: dt.datetime, order_by: list[str]
) -> DataFrame:
    """New alert rows as stored: ids after the largest stored id in
    ``order_by`` order, unread, created at ``now``."""
    stamped = assign_ids(new, order_by, start_after_max(existing))
    return stamped.select(
        *[
            F.lit(False).alias(c)
            if c == "is_read"
            else wall_clock(now).alias(c)
            if c == "created_at"
            else F.col(c)
            for c in columns_of("alerts")
        ]
    )


def append_alerts(existing: DataFrame, new: DataFrame) -> DataFrame:
    """The log after an append: a bag union, no de-duplication."""
    return existing.select(*columns_of("alerts")).unionByName(new.select(*columns_of("alerts")))
