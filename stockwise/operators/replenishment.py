"""Purchase orders for low stock: every low product's suggested quantity,
ordered from its supplier, ten products to an order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import first_reason, wall_clock
from stockwise.operators.ids import assign_ids, start_after_max
from stockwise.operators.purchasing import po_number
from stockwise.operators.reorder import suggestions_by_product
from stockwise.operators.stock import low_stock_products
from stockwise.schemas import MAX_ORDER_ITEMS, MIN_UNIT_PRICE, MONEY


def replenishment_lines(
    products: DataFrame, batches: DataFrame, suppliers: DataFrame, orders: DataFrame
) -> DataFrame:
    """One row per low product: what to order, from whom, at which price and in
    which order (``po_id``), or why not (``reject_reason``).

    A supplier's accepted products, by id, fill orders of ten lines; only its
    last order may be shorter. Orders are numbered after the stored ones, by
    supplier and first product. Goods already on order are not deducted.

    A supplier may have any number of low products: positions come from one
    numbering of all lines by supplier and product, less the supplier's first
    number, so none needs all lines of a supplier in one task.
    """
    wanted = low_stock_products(products, batches).select("product_id").join(
        suggestions_by_product(batches), "product_id", "left"
    )
    terms = products.select(F.col("id").alias("product_id"), "supplier_id", F.col("cost_price").alias("unit_price"))
    known = suppliers.select(F.col("id").alias("supplier_id")).distinct().withColumn("known", F.lit(True))
    lines = wanted.join(terms, "product_id").join(known, "supplier_id", "left").select(
        "product_id",
        "supplier_id",
        F.coalesce("suggested_quantity", F.lit(0)).cast("bigint").alias("quantity"),
        "unit_price",
        first_reason(
            (F.col("known").isNull(), "unknown_supplier"),
            (F.coalesce("suggested_quantity", F.lit(0)) < 1, "nothing_suggested"),
            (F.coalesce(F.col("unit_price") < F.lit(MIN_UNIT_PRICE).cast(MONEY), F.lit(True)), "no_price"),
        ).alias("reject_reason"),
    )

    accepted = lines.where("reject_reason IS NULL").select("supplier_id", "product_id")
    numbered = assign_ids(accepted, ["supplier_id", "product_id"], 0, "number")
    first = numbered.groupBy("supplier_id").agg(F.min("number").alias("first"))
    placed = numbered.join(first, "supplier_id").withColumn("position", F.col("number") - F.col("first"))
    placed = placed.withColumn("batch", F.floor(F.col("position") / MAX_ORDER_ITEMS))
    heads = placed.where(F.col("position") % MAX_ORDER_ITEMS == 0).select("supplier_id", "batch")
    heads = assign_ids(heads, ["supplier_id", "batch"], start_after_max(orders), "po_id")
    in_order = placed.join(heads, ["supplier_id", "batch"]).select("product_id", "po_id")
    total = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    return lines.join(in_order, "product_id", "left").select(
        "product_id",
        "supplier_id",
        "quantity",
        "unit_price",
        F.when(F.col("reject_reason").isNull(), total).alias("total_price"),
        "po_id",
        "reject_reason",
    )


def replenishment_headers(lines: DataFrame, now: dt.datetime) -> DataFrame:
    """The orders of accepted ``lines``, shaped as ``purchase_orders`` and
    requested at ``now``."""
    ordered = lines.where("po_id IS NOT NULL").groupBy("po_id", "supplier_id")
    return ordered.agg(F.sum("total_price").cast(MONEY).alias("total_amount")).select(
        F.col("po_id").alias("id"),
        po_number(wall_clock(now), F.col("po_id")).alias("po_number"),
        "supplier_id",
        F.to_date(wall_clock(now)).alias("order_date"),
        F.lit(None).cast("date").alias("expected_delivery"),
        F.lit(None).cast("date").alias("actual_delivery"),
        F.lit("pending").alias("status"),
        "total_amount",
        F.lit(None).cast("string").alias("notes"),
        F.lit("normal").alias("priority"),
        wall_clock(now).alias("created_at"),
    )


def replenishment_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Accepted ``lines`` shaped as ``purchase_order_items``, numbered after the
    stored ones by order and product."""
    accepted = lines.where("po_id IS NOT NULL")
    return assign_ids(accepted, ["po_id", "product_id"], start_after_max(items)).select(
        "id",
        "po_id",
        "product_id",
        F.col("quantity").alias("quantity_ordered"),
        F.lit(None).cast("bigint").alias("quantity_received"),
        "unit_price",
        "total_price",
        F.lit(None).cast("string").alias("notes"),
    )
