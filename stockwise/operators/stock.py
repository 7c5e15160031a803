"""Stock figures: valuation, stock on hand, low stock and expiry.

Rules shared by every figure here:

* a batch is *active* when its status is exactly ``active``;
* a product is *low* when it has at least one active batch and the sum of
  ``quantity_remaining`` over its active batches is at most its
  ``reorder_level`` (a NULL level or NULL sum is never low); a product with
  no active batch is never low, and expired active batches still count;
* a batch is *expiring* when it is active, still holds stock and its
  expiry date is on or before ``as_of`` plus the window; already expired
  batches count, NULL expiry never does;
* stock value sums ``quantity_remaining * cost_per_unit`` over active
  batches at the batch's own cost, orphans included, in exact decimals
  rounded half-even to cents once at the end.

Every aggregate runs as a partial (map-side) aggregate before its shuffle,
so a product holding a large share of all batches never lands in one task
as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import is_active
from stockwise.schemas import EXPIRY_WINDOW_DAYS

VALUE_TYPE = "decimal(18,2)"


def expiry_cutoff(as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS) -> Column:
    return F.date_add(F.lit(as_of), days)


def is_expiring(as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS) -> Column:
    """Active, stock left, and expiring on or before the cutoff; never NULL."""
    return F.coalesce(
        is_active()
        & (F.col("quantity_remaining") > 0)
        & (F.col("expiry_date") <= expiry_cutoff(as_of, days)),
        F.lit(False),
    )


def _batch_value() -> Column:
    return F.col("quantity_remaining") * F.col("cost_per_unit")


def _round_value(total: Column) -> Column:
    return F.bround(F.coalesce(total, F.lit(0)), 2).cast(VALUE_TYPE)


def active_batches(batches: DataFrame) -> DataFrame:
    """Batches whose status is exactly ``active``; all columns, rows kept."""
    return batches.where(F.col("status") == F.lit("active"))


def expiring_batches(
    batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """Expiring batches with the days left until expiry (negative if past)."""
    return active_batches(batches).where(
        (F.col("quantity_remaining") > 0) & (F.col("expiry_date") <= expiry_cutoff(as_of, days))
    ).select(
        "id",
        "product_id",
        "batch_number",
        "expiry_date",
        "quantity_remaining",
        F.datediff(F.col("expiry_date"), F.lit(as_of)).cast("int").alias("days_left"),
    )


def expiring_count(
    batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """One row: the number of expiring batches (batches, not units)."""
    return batches.agg(F.count_if(is_expiring(as_of, days)).alias("expiring"))


def stock_by_product(batches: DataFrame) -> DataFrame:
    """Summed active ``quantity_remaining`` per product id (NULL ids dropped)."""
    return (
        active_batches(batches)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_remaining").alias("stock"))
    )


def stock_on_hand(products: DataFrame, batches: DataFrame) -> DataFrame:
    """Stock per catalog product that has at least one active batch.

    Batches are aggregated to one row per product before the join, which is
    valid because product ids are unique, so the join sees one row per
    product on each side whatever the batch skew.
    """
    catalog = products.select(F.col("id").alias("product_id"), "name", "reorder_level")
    return stock_by_product(batches).join(catalog, "product_id", "inner").select(
        "product_id", "name", "reorder_level", "stock"
    )


def low_stock_products(products: DataFrame, batches: DataFrame) -> DataFrame:
    """Products whose active stock is at or below their reorder level."""
    return stock_on_hand(products, batches).where(F.col("stock") <= F.col("reorder_level"))


def low_stock_count(products: DataFrame, batches: DataFrame) -> DataFrame:
    return low_stock_products(products, batches).agg(F.count("*").alias("low_stock"))


def inventory_value(batches: DataFrame) -> DataFrame:
    """One row: value of active stock at batch cost, half-even to cents."""
    return active_batches(batches).agg(_round_value(F.sum(_batch_value())).alias("total_value"))


def product_count(products: DataFrame) -> DataFrame:
    return products.agg(F.count("*").alias("product_count"))


def per_product_figures(
    batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """Per product id (orphans and NULL ids included): active value, active
    stock, whether any batch is active, and expiring batch count."""
    active = is_active()
    return batches.groupBy("product_id").agg(
        F.sum(F.when(active, _batch_value())).alias("value"),
        F.sum(F.when(active, F.col("quantity_remaining"))).alias("stock"),
        F.count_if(active).alias("active_batches"),
        F.count_if(is_expiring(as_of, days)).alias("expiring"),
    )


def inventory_kpis(
    products: DataFrame, batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """The four dashboard figures in one row.

    One scan of each table: batches are reduced to one row per product id
    (partial aggregation before the shuffle), then full-outer joined to
    the catalog so that orphan batches still count in value and expiry and
    catalog products without batches still count as products.
    """
    return summed_kpis(products, per_product_figures(batches, as_of, days))


def summed_kpis(products: DataFrame, figures: DataFrame) -> DataFrame:
    """The dashboard figures from those of each product id."""
    catalog = products.select(F.col("id").alias("pid"), "reorder_level")
    joined = figures.join(catalog, figures["product_id"] == catalog["pid"], "full_outer")
    low = (
        F.col("pid").isNotNull()
        & (F.col("active_batches") > 0)
        & (F.col("stock") <= F.col("reorder_level"))
    )
    return joined.agg(
        _round_value(F.sum("value")).alias("total_value"),
        F.count("pid").alias("product_count"),
        F.count_if(F.coalesce(low, F.lit(False))).alias("low_stock"),
        F.coalesce(F.sum("expiring"), F.lit(0)).cast("bigint").alias("expiring"),
    )


def kpi_report(
    products: DataFrame, batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """The dashboard figures with a dollar label and a JSON rendering."""
    kpis = inventory_kpis(products, batches, as_of, days)
    return kpis.select(
        "*",
        F.concat(
            F.lit("$"), F.call_function("format_number", F.col("total_value"), F.lit("#,##0.0#"))
        ).alias("value_label"),
        F.to_json(
            F.struct("total_value", "product_count", "low_stock", "expiring")
        ).alias("report_json"),
    )


def expiring_products(
    products: DataFrame, batches: DataFrame, as_of: dt.date, days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """Products with expiring batches: count, units and earliest expiry.

    Orphan batches keep their product id with a NULL name.
    """
    per_product = (
        expiring_batches(batches, as_of, days)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("expiring_batches"),
            F.sum("quantity_remaining").alias("expiring_units"),
            F.min("expiry_date").alias("earliest_expiry"),
        )
    )
    names = products.select(F.col("id").alias("product_id"), "name")
    return per_product.join(names, "product_id", "left").select(
        "product_id", "name", "expiring_batches", "expiring_units", "earliest_expiry"
    )


def orphan_batches(products: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches whose product id is NULL or names no product."""
    ids = products.select(F.col("id").alias("product_id"))
    return batches.join(ids, "product_id", "left_anti").select(
        "id", "product_id", "batch_number", "status", "quantity_remaining", "cost_per_unit"
    )




def location_key(location: str | Column = "location") -> Column:
    """A storage location folded to one spelling: trimmed, lower-case, inner
    spaces collapsed; empty or missing locations become ``unassigned``."""
    col = F.col(location) if isinstance(location, str) else location
    folded = F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
    return F.when(folded.isNull() | (folded == ""), F.lit("unassigned")).otherwise(folded)


def stock_by_location(products: DataFrame, batches: DataFrame) -> DataFrame:
    """Active stock and value per product and storage location.

    Orphan batches keep their product id with a NULL name. One partial
    aggregate per (product, location) before the shuffle.
    """
    per_place = (
        active_batches(batches)
        .groupBy("product_id", location_key().alias("location"))
        .agg(
            F.count("*").alias("batches"),
            F.sum("quantity_remaining").alias("stock"),
            _round_value(F.sum(_batch_value())).alias("value"),
        )
    )
    names = products.select(F.col("id").alias("product_id"), "name")
    return per_place.join(names, "product_id", "left").select(
        "product_id", "name", "location", "batches", "stock", "value"
    )
