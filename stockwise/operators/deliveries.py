"""Goods coming in: delivery notes that name products by SKU, and the delivered
lines of purchase orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import first_reason, wall_clock
from stockwise.operators.ids import assign_ids, start_after_max
from stockwise.operators.ingest import batch_rules, complete_feed, decide_rows, number_accepted
from stockwise.operators.joins import lookup_join
from stockwise.schemas import ACTIVE_STATUS, columns_of


def delivery_note_outcome(products: DataFrame, batches: DataFrame, notes: DataFrame) -> DataFrame:
    """What becomes of each delivery note line (``seq``, ``sku``, ``name``,
    ``batch_number``, ``quantity_received``).

    An accepted line belongs to the product of the lowest id with exactly its
    SKU. A SKU that no product has makes one new product, however many lines
    carry it; rejected lines make none. New products are numbered by their first
    accepted line, batches by ``seq``, both after the stored ones.

    Fields that a note omits take their defaults. All but ``seq`` and
    ``reject_reason`` are NULL for a rejected line.
    """
    feed = complete_feed(notes, "batch_feed")
    rules = F.coalesce(first_reason((F.col("sku").isNull(), "missing_sku")), batch_rules())
    decided = decide_rows(feed, rules, ["batch_number"], ["duplicate_batch_number"], batches.select("batch_number"))
    placed = feed.select("seq", "sku", "cost_per_unit", "location").join(number_accepted(decided, batches), "seq")

    skus = placed.groupBy("sku").agg(F.min("seq").alias("first"))
    stored = products.join(skus.select("sku"), "sku", "left_semi").groupBy("sku").agg(
        F.min_by(F.struct("id", "reorder_level"), "id").alias("product")
    )
    stored = stored.select("sku", "product.id", "product.reorder_level", F.lit(False).alias("new_product"))
    new = skus.join(stored.select("sku"), "sku", "left_anti")
    new = complete_feed(assign_ids(new, ["first"], start_after_max(products)).drop("first"), "product_feed")
    new = new.select("sku", "id", "reorder_level", F.lit(True).alias("new_product"))
    owner = stored.unionByName(new).withColumnRenamed("id", "product_id")

    booked = lookup_join(placed.withColumnRenamed("id", "batch_id"), owner, "sku")
    return decided.join(booked, "seq", "left").select(
        "seq", "product_id", "new_product", "reorder_level", "batch_id", "cost_per_unit", "location", "reject_reason"
    )


def noted_products(notes: DataFrame, outcome: DataFrame, now: dt.datetime) -> DataFrame:
    """The new products of an outcome, shaped as stored; each has the name on its
    first accepted line."""
    lines = notes.select("seq", "sku", "name").join(outcome.where("new_product").select("seq", "product_id"), "seq")
    created = lines.groupBy(F.col("product_id").alias("id"), "sku").agg(F.min_by("name", "seq").alias("name"))
    stamped = complete_feed(created, "product_feed").withColumns({"created_at": wall_clock(now), "updated_at": wall_clock(now)})
    return stamped.select(*columns_of("products"))


def noted_batches(notes: DataFrame, outcome: DataFrame, now: dt.datetime) -> DataFrame:
    """The accepted lines of an outcome, shaped as stored batches received ``now``."""
    booked = outcome.where("batch_id IS NOT NULL").select("seq", F.col("batch_id").alias("id"), "product_id")
    lines = notes.select("seq", "batch_number", "quantity_received").join(booked, "seq")
    return complete_feed(lines, "batch_feed").select(
        *[
            F.col("quantity_received").alias(c) if c == "quantity_remaining"
            else F.lit(ACTIVE_STATUS).alias(c) if c == "status"
            else wall_clock(now).alias(c) if c == "received_date"
            else F.col(c).cast("date").alias(c) if c in ("expiry_date", "manufacturing_date")
            else F.col(c)
            for c in columns_of("inventory_batches")
        ]
    )


#: Batch numbers made here are this, the number of their series, a dash and the order line.
_SERIES = "RCV"


def order_receipts(orders: DataFrame, items: DataFrame, batches: DataFrame, now: dt.datetime) -> DataFrame:
    """A new batch, with the ``item_id`` it comes from, for every line of a
    received order of which at least one unit arrived.

    Batch numbers name the order line within a series of their own, numbered
    after every series that a stored batch number could belong to. So they equal
    no stored number, whatever that looks like.
    """
    received = orders.where("status = 'received'").select(F.col("id").alias("po_id"), "supplier_id", "actual_delivery")
    delivered = items.where("quantity_received >= 1").join(received, "po_id")
    numbered = assign_ids(delivered.withColumnRenamed("id", "item_id"), ["item_id"], start_after_max(batches))
    # Numbers of over 38 digits become NULL here, and no series gets that long.
    series = F.regexp_extract("batch_number", f"^{_SERIES}([0-9]+)-", 1).try_cast("decimal(38,0)")
    last = batches.agg((F.coalesce(F.max(series), F.lit(0)) + 1).cast("string").alias("series"))
    return numbered.crossJoin(F.broadcast(last)).select(
        "item_id",
        "id",
        "product_id",
        F.concat(F.lit(_SERIES), "series", F.lit("-"), F.col("item_id").cast("string")).alias("batch_number"),
        "quantity_received",
        F.col("quantity_received").alias("quantity_remaining"),
        F.col("unit_price").alias("cost_per_unit"),
        "supplier_id",
        F.coalesce(F.col("actual_delivery").cast("timestamp_ntz"), wall_clock(now)).alias("received_date"),
        F.lit(ACTIVE_STATUS).alias("status"),
    )


def received_batches(receipts: DataFrame) -> DataFrame:
    """``order_receipts`` shaped as stored batches: no location, expiry unknown."""
    lines = complete_feed(receipts.drop("item_id"), "batch_feed")
    dates = {c: F.col(c).cast("date") for c in ("expiry_date", "manufacturing_date")}
    return lines.withColumns(dates).select(*columns_of("inventory_batches"))
