"""Whole-table properties on the sf0.01 tables."""

from pyspark.sql import functions as F

from stockwise.operators import ingest, purchasing, stock
from stockwise.schemas import DEFAULT_NOW
from stockwise.sources import read_feed, read_table


def test_header_totals_equal_their_line_totals(spark, sf001):
    requests = read_feed(spark, sf001, "order_requests")
    orders = read_table(spark, sf001, "purchase_orders")
    items = read_table(spark, sf001, "purchase_order_items")
    outcome, headers, lines = purchasing.create_purchase_orders(requests, orders, items)
    sums = lines.groupBy("po_id").agg(F.sum("total_price").alias("s"))
    joined = headers.join(sums, headers["id"] == sums["po_id"], "left")
    assert joined.where(F.coalesce(F.col("s"), F.lit(0)) != F.col("total_amount")).count() == 0
    assert headers.count() == outcome.where("reject_reason is null").count()
    assert lines.select("id").distinct().count() == lines.count()


def test_every_feed_row_is_accepted_or_rejected_once(spark, sf001):
    feed = read_feed(spark, sf001, "product_feed")
    outcome = ingest.product_outcome(read_table(spark, sf001, "products"), feed)
    assert outcome.count() == feed.count()
    assert outcome.select("seq").distinct().count() == feed.count()
    accepted = outcome.where("reject_reason is null")
    assert accepted.where("id is null").count() == 0
    assert outcome.where("reject_reason is not null and id is not null").count() == 0
    stored_max = read_table(spark, sf001, "products").agg(F.max("id")).first()[0]
    ids = sorted(r.id for r in accepted.collect())
    assert ids == list(range(stored_max + 1, stored_max + 1 + len(ids)))


def test_low_stock_count_is_the_number_of_low_products(spark, sf001):
    products, batches = read_table(spark, sf001, "products"), read_table(spark, sf001, "inventory_batches")
    assert stock.low_stock_count(products, batches).first().low_stock == stock.low_stock_products(products, batches).count()


def test_accepted_batches_become_active_stock(spark, sf001):
    feed = read_feed(spark, sf001, "batch_feed")
    outcome, accepted = ingest.load_batches(read_table(spark, sf001, "inventory_batches"), feed, DEFAULT_NOW)
    rows = accepted.collect()
    assert len(rows) == outcome.where("reject_reason is null").count()
    assert all(r.status == "active" and r.quantity_remaining == r.quantity_received for r in rows)
    assert all(r.received_date is not None for r in rows)
