"""How much stock will expire before it is used.

Expected use is the reorder suggestion (two months' need) spread evenly over
sixty days. It is taken from the batch that expires first, ties from the lower
id, and what a batch still holds at the end of its expiry date is lost.

With ``held`` the stock up to a batch in that order and ``wanted`` the units
wanted by its expiry date, the units used of all batches so far are
``held + min(0, smallest (wanted - held) so far)``: either all of them, or from
some batch on whatever is wanted. So losses need a running minimum, not a
simulation.

A product can hold a large share of all batches. Its stock is therefore summed
by expiry date first, and the running minimum passes over dates. Which batches
of a date are left matters only for their cost, and only on a date whose batches
are used in part: they are summed in blocks of ids, and just the one block where
the use ends is read batch by batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.operators.reorder import suggestions_by_product
from stockwise.operators.stock import active_batches
from stockwise.schemas import MONEY

#: Days over which a reorder suggestion is used up.
USE_DAYS = 60
#: Ids in a block of batches, which bounds the batches that one task reads in order.
BLOCK_IDS = 1 << 20


def wanted_units(suggested: Column, days: Column) -> Column:
    """Units wanted by the end of a day that lies ``days`` ahead."""
    total = F.greatest(suggested, F.lit(0)) * F.greatest(days, F.lit(0)).cast("bigint")
    return F.floor(total / F.lit(USE_DAYS)).cast("bigint")


def _before(groups: list[str], order: str) -> Column:
    """Units of the rows before this one."""
    earlier = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("units").over(earlier), F.lit(0))


def _used_here(groups: list[str], order: str) -> Column:
    """How many of a row's units go when a group's ``used`` units are taken in order."""
    return F.greatest(F.lit(0), F.least(F.col("units"), F.col("used") - _before(groups, order)))


def expiry_loss_forecast(
    products: DataFrame, batches: DataFrame, as_of: dt.date, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Per catalog product with active stock: its stock, the units that will
    expire unused and their value at batch cost (a NULL cost adds nothing).

    Batches already expired on ``as_of`` are lost whole; those without an
    expiry date are used last and never lost.
    """
    date, block = ["product_id", "expiry_date"], ["product_id", "expiry_date", "block"]
    stock = active_batches(batches).where("quantity_remaining > 0 AND product_id IS NOT NULL").select(
        "product_id",
        "id",
        "expiry_date",
        F.floor(F.col("id") / block_ids).alias("block"),
        F.col("quantity_remaining").alias("units"),
        F.coalesce("cost_per_unit", F.lit(0).cast(MONEY)).alias("cost"),
    )
    value = F.sum(F.col("units") * F.col("cost")).alias("value")
    blocks = stock.groupBy(*block).agg(F.sum("units").alias("units"), value)
    dates = blocks.groupBy(*date).agg(F.sum("units").alias("units"))

    in_order = Window.partitionBy("product_id").orderBy("expiry_date")
    wanted = wanted_units(F.coalesce("suggested_quantity", F.lit(0)), F.datediff("expiry_date", F.lit(as_of)))
    used = (
        dates.where("expiry_date IS NOT NULL")
        .join(suggestions_by_product(batches), "product_id", "left")
        .withColumn("held", F.sum("units").over(in_order))
        .withColumn("short", F.least(F.lit(0), F.min(wanted - F.col("held")).over(in_order)))
        .withColumn("so_far", F.col("held") + F.col("short"))
        .select(*date, (F.col("so_far") - F.coalesce(F.lag("so_far").over(in_order), F.lit(0))).alias("used"))
    )

    opened = blocks.join(used, date).withColumn("used", _used_here(date, "block"))
    split = opened.where("used > 0 AND used < units").select(*block, "used")
    single = stock.join(split, block).withColumn("left", F.col("units") - _used_here(block, "id"))
    lost = opened.where("used = 0").select("product_id", F.col("units").alias("left"), "value").unionByName(
        single.select("product_id", "left", (F.col("left") * F.col("cost")).alias("value"))
    )
    lost = lost.groupBy("product_id").agg(F.sum("left").alias("lost_units"), F.sum("value").alias("lost_value"))
    held = dates.groupBy("product_id").agg(F.sum("units").alias("stock"))
    return (
        products.select(F.col("id").alias("product_id"), "name")
        .join(held, "product_id")
        .join(lost, "product_id", "left")
        .select(
            "product_id",
            "name",
            "stock",
            F.coalesce("lost_units", F.lit(0)).cast("bigint").alias("lost_units"),
            F.coalesce("lost_value", F.lit(0)).cast(MONEY).alias("lost_value"),
        )
    )
