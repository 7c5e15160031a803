"""Receipt forecasts and approximate dashboard figures.

``receipt_forecast`` fits a least-squares line to each product's monthly
receipts, from its first receipt month up to the business month, with
months without receipts counted as zero, and extends it one month ahead.
The fit needs only five sums per product, so it is one partial aggregate
per (product, month) and one per product: no per-product series is ever
gathered in one place.

``approx_inventory_kpis`` reads every batch but sums stock value in double
precision, which is cheaper than exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import is_active
from stockwise.operators.stock import is_expiring, low_stock_count
from stockwise.schemas import EXPIRY_WINDOW_DAYS


def _month_index(month: F.Column) -> F.Column:
    return F.year(month) * 12 + F.month(month) - 1


def receipt_forecast(products: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Per catalog product: months of history up to ``as_of``, mean monthly
    receipts, the fitted trend per month and the forecast for the month after
    ``as_of`` (never below zero); all 0 for a product without receipts."""
    last = _month_index(F.trunc(F.lit(as_of), "month"))
    monthly = (
        batches.where(
            F.col("product_id").isNotNull()
            & F.col("received_date").isNotNull()
            & (F.to_date("received_date") <= F.lit(as_of))
        )
        .groupBy("product_id", _month_index(F.trunc(F.to_date("received_date"), "month")).alias("m"))
        .agg(F.coalesce(F.sum("quantity_received"), F.lit(0)).cast("double").alias("y"))
    )
    per_product = monthly.groupBy("product_id").agg(
        F.min("m").alias("first_m"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("m")).alias("sym"),
    )
    n = (last - F.col("first_m") + 1).cast("double")
    # x = m - first_m runs over 0..n-1 with y = 0 in months without receipts.
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sxy = F.col("sym") - F.col("first_m") * F.col("sy")
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * sxy - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / n
    fitted = per_product.select(
        "product_id",
        n.cast("bigint").alias("history_months"),
        (F.col("sy") / n).alias("monthly_mean"),
        slope.alias("monthly_trend"),
        F.greatest(intercept + slope * n, F.lit(0.0)).alias("forecast"),
    )
    catalog = products.select(F.col("id").alias("product_id"), "name")
    return catalog.join(fitted, "product_id", "left").fillna(0).select(
        "product_id",
        "name",
        F.add_months(F.trunc(F.lit(as_of), "month"), 1).alias("forecast_month"),
        "history_months",
        F.round("monthly_mean", 3).alias("monthly_mean"),
        F.round("monthly_trend", 3).alias("monthly_trend"),
        F.round("forecast").cast("bigint").alias("forecast_quantity"),
    )


def approx_inventory_kpis(
    products: DataFrame, batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """``(total_value, product_count, low_stock, expiring)`` with the stock
    value summed in double precision.

    Exact decimals cost more than they are worth on a dashboard that rounds:
    the value is off by rounding only, at any table size. The counts are
    exact. Value and expiring batches come from one aggregate without a
    shuffle of rows.
    """
    value = F.col("quantity_remaining").cast("double") * F.col("cost_per_unit").cast("double")
    sums = batches.agg(
        F.coalesce(F.sum(F.when(is_active(), value)), F.lit(0.0)).alias("total_value"),
        F.count_if(is_expiring(as_of, days)).alias("expiring"),
    )
    low = low_stock_count(products, batches)
    count = products.agg(F.count("*").alias("product_count"))
    return sums.crossJoin(count).crossJoin(low).select(
        "total_value", "product_count", "low_stock", "expiring"
    )
