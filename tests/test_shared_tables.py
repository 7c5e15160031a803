"""Jobs that share a warehouse see each other's writes and can resume."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from stockwise.operators import ingest, maintenance, purchasing
from stockwise.plans import alert_jobs, intake_jobs, purchasing_jobs, settings_jobs
from stockwise.schemas import schema_of
from stockwise.sources import Warehouse, read_table
from stockwise.sources.store import cut_lineage, drop_copies

AT = dt.datetime(2025, 6, 15, 9, 30, 0)


@pytest.fixture
def warehouse(sf0001, scratch):
    return Warehouse(f"{scratch}/shared", base=sf0001)


def test_a_created_order_appears_in_the_listing(spark, warehouse):
    before = {r.po_number for r in purchasing_jobs.po_listing(spark, warehouse).collect()}
    created = purchasing_jobs.purchase_order_intake(spark, warehouse).where("id IS NOT NULL")
    known = read_table(spark, warehouse, "suppliers").selectExpr("id AS supplier_id")
    want = {r.po_number for r in created.join(known, "supplier_id").collect()}
    after = {r.po_number for r in purchasing_jobs.po_listing(spark, warehouse).collect()}
    assert want and after - before == want


def test_two_checks_append_twice_and_a_resumed_one_once(spark, warehouse, scratch):
    stored = warehouse.read(spark, "alerts").count()
    n = alert_jobs.low_stock_alert_run(spark, warehouse).count()
    assert alert_jobs.low_stock_alert_run(spark, warehouse, run_dir=f"{scratch}/check").count() == n > 0
    assert alert_jobs.low_stock_alert_run(spark, warehouse, run_dir=f"{scratch}/check").count() == n
    alerts = warehouse.read(spark, "alerts")
    assert alerts.count() == stored + 2 * n == alerts.select("id").distinct().count()


def test_every_purge_empties_the_table_but_a_repeated_one_does_not(spark, warehouse, scratch):
    settings_jobs.clear_alerts(spark, warehouse, run_dir=f"{scratch}/purge")
    n = alert_jobs.low_stock_alert_run(spark, warehouse).count()
    settings_jobs.clear_alerts(spark, warehouse, run_dir=f"{scratch}/purge")
    assert warehouse.read(spark, "alerts").count() == n
    maintenance.purge_tables(spark, warehouse, "alerts")
    assert warehouse.read(spark, "alerts").count() == 0


def test_a_load_stopped_before_its_append_resumes(spark, warehouse, scratch, monkeypatch):
    stored = warehouse.read(spark, "inventory_batches").count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            intake_jobs.batch_intake(spark, warehouse, run_dir=f"{scratch}/load")
    for _ in range(2):
        outcome = intake_jobs.batch_intake(spark, warehouse, run_dir=f"{scratch}/load")
        accepted = outcome.where("id IS NOT NULL").count()
        assert warehouse.read(spark, "inventory_batches").count() == stored + accepted


def test_omitted_feed_columns_take_their_defaults(spark):
    products = spark.createDataFrame([(1, "A", "Gauze"), (2, None, "Mask")], "seq long, sku string, name string")
    outcome, rows = ingest.load_products(spark.createDataFrame([], schema_of("products")), products, AT)
    assert {r.seq: r.reject_reason for r in outcome.collect()} == {1: None, 2: "missing_sku"}
    (row,) = rows.collect()
    assert (row.description, row.category, row.unit_price, row.reorder_level) == ("", "", D(0), 0)
    assert row.barcode is None and row.supplier_id is None and row.created_at == AT

    batches = spark.createDataFrame([(1, 5, "B1", 9)], "seq long, product_id long, batch_number string, quantity_received long")
    _, rows = ingest.load_batches(spark.createDataFrame([], schema_of("inventory_batches")), batches, AT)
    (row,) = rows.collect()
    assert (row.cost_per_unit, row.location, row.expiry_date, row.received_date) == (D(0), "", None, AT)


def test_order_names_resolve_to_the_lowest_id(spark):
    suppliers = spark.createDataFrame([(4, "Acme"), (3, "Acme")], "id long, name string")
    products = spark.createDataFrame([(8, "Mask"), (7, "Gauze"), (9, "Gauze")], "id long, name string")
    item = "items array<struct<product_name:string,quantity:long,unit_price:decimal(18,4)>>"
    requests = spark.createDataFrame(
        [
            (1, "Acme", AT, [("Mask", 2, D(1)), ("Gauze", 1, D(2)), ("Mask", 3, D(1))]),
            (2, "acme", AT, [("Unknown", 1, D(1))]),
            (3, None, AT, []),
            (4, "Acme", AT, None),
        ],
        f"seq long, supplier_name string, requested_at timestamp_ntz, {item}",
    )
    got = purchasing.resolve_order_names(requests, suppliers, products)
    rows = {r.seq: (r.supplier_id, r["items"] and [tuple(i) for i in r["items"]]) for r in got.collect()}
    assert rows == {
        1: (3, [(8, 2, D(1)), (7, 1, D(2)), (8, 3, D(1))]),
        2: (None, [(None, 1, D(1))]),
        3: (None, []),
        4: (3, None),
    }
    reasons = {r.seq: r.reason for r in purchasing.validate_order_requests(got).collect()}
    assert reasons == {1: None, 2: "bad_item", 3: "bad_item_count", 4: "bad_item_count"}


def test_stored_copies_can_be_removed(spark):
    copy, other = cut_lineage(spark.range(5)), cut_lineage(spark.range(7))
    folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://"))
    drop_copies(copy, copy, spark.range(3))
    assert not os.path.exists(folder)
    assert other.count() == 7
