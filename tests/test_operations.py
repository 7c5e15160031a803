"""Orders for low stock, goods coming in, and the daily run."""

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from stockwise.operators import sql
from stockwise.operators.deliveries import order_receipts
from stockwise.operators.purchasing import po_number
from stockwise.plans import intake_jobs, purchasing_jobs
from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW, schema_of
from stockwise.sources import Warehouse, read_table
from tests.fixtures import NOW, batches
from tests.oracle import diff, duckdb_over

NOTE = "seq long, sku string, name string, batch_number string, quantity_received long"


def stored(spark, folder, **tables):
    """A data folder with the given rows; every other table is empty."""
    for name in ("products", "inventory_batches", "suppliers", "purchase_orders", "purchase_order_items"):
        spark.createDataFrame(tables.get(name, []), schema_of(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def product(pid, supplier, price, level=5, sku=None):
    return (pid, sku or f"S{pid}", f"P{pid}", None, None, None, None, price, level, None, None, supplier, None, None, None)


def test_ten_products_to_an_order(spark, scratch):
    """Suppliers with 10, 11, 20 and 1 low products, dealt out in turn."""
    low = {4: 10, 2: 11, 7: 20, 9: 1}
    turns = [s for k in range(20) for s, n in low.items() if k < n]
    catalog = [product(100 + k, supplier, D("0.50")) for k, supplier in enumerate(turns)]
    catalog += [product(1, None, D(1)), product(2, 5, D(1)), product(3, 4, None), product(4, 4, D("0.009")), product(5, 4, D(1))]
    received = [
        (p[0], p[0], f"B{p[0]}", 3, 1, None, None, None, None, None if p[0] == 5 else NOW, None, "active", None) for p in catalog
    ]
    names = [(s, "Same name", *(None,) * 12) for s in low]
    old = [(40, "PO-old", 4, None, None, None, None, None, None, None, None)]
    data = stored(spark, f"{scratch}/data", products=catalog, inventory_batches=received, suppliers=names, purchase_orders=old)
    warehouse = Warehouse(f"{scratch}/shared", base=data)

    expected, order = {}, 40
    for supplier in sorted(low):
        own = [p[0] for p in catalog if p[11] == supplier and p[0] >= 100]
        for k in range(0, len(own), 10):
            order += 1
            expected |= {pid: (order, None) for pid in own[k : k + 10]}
    reasons = {1: "unknown_supplier", 2: "unknown_supplier", 3: "no_price", 4: "no_price", 5: "nothing_suggested"}
    expected |= {pid: (None, why) for pid, why in reasons.items()}
    for _ in range(2):  # the second time after everything is written
        lines = purchasing_jobs.replenishment_orders(spark, warehouse, NOW, f"{scratch}/run").collect()
        assert {r.product_id: (r.po_id, r.reject_reason) for r in lines} == expected
    headers = {r.id: r for r in read_table(spark, warehouse, "purchase_orders").where("id > 40").collect()}
    items = read_table(spark, warehouse, "purchase_order_items").collect()
    assert sorted(i.id for i in items) == list(range(1, 43)) and len(headers) == 1 + 2 + 2 + 1
    for header in headers.values():
        own = [i for i in items if i.po_id == header.id]
        assert 1 <= len(own) <= 10 and header.total_amount == sum(i.total_price for i in own)
        assert header.po_number == f"PO-20250615-093000-{header.id}" and header.created_at == NOW
    assert math.isclose(float(sum(h.total_amount for h in headers.values())), 42 * 6 * 0.5)


def test_a_new_sku_makes_one_product(spark, scratch, monkeypatch):
    data = stored(
        spark, f"{scratch}/data", products=[product(8, None, None, 7, "A"), product(6, None, None, None, "A")],
        inventory_batches=[(30, 8, "taken", *(None,) * 10)],
    )
    warehouse = Warehouse(f"{scratch}/shared", base=data)
    notes = spark.createDataFrame(
        [
            (1, "new", "rejected", "taken", 5), (2, "new", "First", "b2", 5), (3, "A", "x", "b3", None), (4, "new", "Later", "b4", 1),
            (5, None, "x", "b5", 1), (6, "bad", "x", "b6", 0), (7, "other", None, "b7", 1), (8, "new", "x", "b2", 1), (9, "A", "x", None, 1),
        ],
        NOTE,
    )
    append = Warehouse.append

    def stop(self, df, table, load_id):
        if table == "inventory_batches":
            raise RuntimeError("stopped")
        append(self, df, table, load_id)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            intake_jobs.book_delivery_notes(spark, notes, warehouse, NOW, f"{scratch}/run")
    got = intake_jobs.book_delivery_notes(spark, notes, warehouse, NOW, f"{scratch}/run").collect()
    assert {r.seq: (r.product_id, r.new_product, r.reorder_level, r.batch_id, r.reject_reason) for r in got} == {
        1: (None, None, None, None, "duplicate_batch_number"),
        2: (9, True, 0, 31, None),
        3: (6, False, None, 32, None),
        4: (9, True, 0, 33, None),
        5: (None, None, None, None, "missing_sku"),
        6: (None, None, None, None, "bad_quantity"),
        7: (10, True, 0, 34, None),
        8: (None, None, None, None, "duplicate_batch_number"),
        9: (None, None, None, None, "missing_batch_number"),
    }
    new = {r.id: r for r in read_table(spark, warehouse, "products").where("id > 8").collect()}
    assert {k: (r.sku, r.name, r.description, r.unit_price, r.barcode) for k, r in new.items()} == {
        9: ("new", "First", "", D(0), None), 10: ("other", None, "", D(0), None),
    }
    booked = {r.id: r for r in read_table(spark, warehouse, "inventory_batches").where("id > 30").collect()}
    assert {k: (r.product_id, r.quantity_remaining, r.cost_per_unit, r.location) for k, r in booked.items()} == {
        31: (9, 5, D(0), ""), 32: (6, None, D(0), ""), 33: (9, 1, D(0), ""), 34: (10, 1, D(0), ""),
    }


def test_booked_batch_numbers_meet_no_stored_one(spark):
    """Stored numbers made up to look like those that booking makes."""
    numbers = ["RCV1-7", "RCV12-7", "RCV013-7", f"RCV{'9' * 60}-7", "RCV-7", "xRCV99-7", None]
    held = batches(spark, [(k, 1, n, *(None,) * 10) for k, n in enumerate(numbers)])
    orders = spark.createDataFrame(
        [(1, "a", 3, None, None, dt.date(2025, 1, 2), "received", *(None,) * 4), (2, "b", 3, None, None, None, "received", *(None,) * 4),
         (3, "c", 3, None, None, None, "shipped", *(None,) * 4)],
        schema_of("purchase_orders"),
    )
    items = [(7, 1, None, 5, 4, D(2)), (9, 2, 1, 5, 1, None), (8, 1, 1, 5, 0, D(2)), (10, 1, 1, 5, None, D(2)), (11, 3, 1, 5, 5, D(2))]
    items = spark.createDataFrame([(*i, None, None) for i in items], schema_of("purchase_order_items"))
    got = sorted(tuple(r) for r in order_receipts(orders, items, held, NOW).collect())
    assert got == [
        (7, 7, None, "RCV14-7", 4, 4, D(2), 3, dt.datetime(2025, 1, 2), "active"),
        (9, 8, 1, "RCV14-9", 1, 1, None, 3, NOW, "active"),
    ]


def test_receipts_are_booked_once(spark, sf0001, scratch):
    warehouse = Warehouse(f"{scratch}/shared", base=sf0001)
    before = warehouse.read(spark, "inventory_batches").count()
    for _ in range(2):
        booked = purchasing_jobs.order_receipt_booking(spark, warehouse, run_dir=f"{scratch}/run").count()
        assert warehouse.read(spark, "inventory_batches").count() == before + booked > before
    again = purchasing_jobs.order_receipt_booking(spark, warehouse)
    numbers = warehouse.read(spark, "inventory_batches").select("batch_number")
    assert again.count() == booked and numbers.distinct().count() == numbers.count()


def test_order_numbers_keep_their_clock(spark):
    """New York skips this hour."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:05.25' AS at, 4L AS id")
        assert row.select(po_number(row["at"], row["id"])).first()[0] == "PO-20250309-023005-4"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def by_hand(data_dir):
    """The day's report from reference statements run one after the other, each
    over the tables that the ones before it have added to."""
    con = duckdb_over(data_dir)
    for table in ("products", "inventory_batches", "purchase_orders"):
        con.execute(f"CREATE TEMP TABLE now_{table} AS FROM {table}; DROP VIEW {table}; ALTER TABLE now_{table} RENAME TO {table}")
    load = lambda name: sql.load(name, as_of=DEFAULT_AS_OF, now=DEFAULT_NOW)
    added = [con.sql(f"SELECT count(id) FROM ({load('product_intake')})").fetchall()[0][0]]
    con.execute(f"""CREATE TEMP TABLE p AS {load('product_intake')};
        INSERT INTO products BY NAME SELECT p.id, f.* EXCLUDE (seq) FROM p JOIN product_feed f USING (seq) WHERE p.id IS NOT NULL""")
    con.execute(f"""CREATE TEMP TABLE b AS {load('batch_intake')};
        INSERT INTO inventory_batches BY NAME SELECT b.id, f.product_id, f.quantity_received AS quantity_remaining, b.expiry_date,
        f.cost_per_unit, 'active' AS status FROM b JOIN batch_feed f USING (seq) WHERE b.id IS NOT NULL""")
    lines = con.sql(f"SELECT count(*) FROM ({load('purchase_order_lines')})").fetchall()[0][0]
    con.execute(f"""CREATE TEMP TABLE o AS {load('purchase_order_intake')};
        INSERT INTO purchase_orders BY NAME SELECT id, supplier_id FROM o WHERE id IS NOT NULL""")
    added += [con.sql(f"SELECT count(id) FROM {t}").fetchall()[0][0] for t in "bo"] + [lines]
    added.append(con.sql(f"SELECT count(*) FROM ({load('low_stock_products')})").fetchall()[0][0])
    return *added, *con.sql(load("inventory_kpis")).fetchall()[0], con.sql(f"SELECT count(*) FROM ({load('po_listing')})").fetchall()[0][0]
