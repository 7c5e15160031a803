import datetime as dt
from decimal import Decimal as D

from stockwise.operators import purchasing
from stockwise.schemas import schema_of

AT = dt.datetime(2025, 6, 15, 9, 30, 0)


def _requests(spark, rows):
    return spark.createDataFrame(rows, schema_of("order_requests"))


def test_order_number_total_and_lines(spark):
    items = [(1, 10, D("0.50")), (2, 3, D("1.25")), (1, 2, D("0.55"))]
    req = _requests(spark, [(1, 7, AT, items)])
    headers = purchasing.build_po_headers(req, 1)
    h = headers.collect()[0]
    assert h.po_number == "PO-20250615-093000-1"
    assert h.total_amount == D("9.85") and h.status == "pending" and h.priority == "normal"
    lines = purchasing.build_po_lines(req, headers).orderBy("position").collect()
    assert [l.total_price for l in lines] == [D("5.00"), D("3.75"), D("1.10")]
    assert [l.product_id for l in lines] == [1, 2, 1]
    assert all(l.quantity_received is None for l in lines)


def test_same_second_requests_get_distinct_numbers(spark):
    req = _requests(spark, [(1, 7, AT, []), (2, 7, AT, None)])
    rows = purchasing.build_po_headers(req, 1).collect()
    assert len({r.po_number for r in rows}) == 2
    assert all(r.total_amount == D("0") for r in rows)


def test_order_rules(spark):
    ok = (1, 1, D("0.01"))
    req = _requests(spark, [
        (1, 1, AT, [ok]),
        (2, 1, AT, []),
        (3, 1, AT, None),
        (4, 1, AT, [ok] * 11),
        (5, 1, AT, [(1, 0, D("1"))]),
        (6, 1, AT, [(None, 1, D("1"))]),
        (7, 1, AT, [(1, 1, D("0.00"))]),
        (8, 1, AT, [(1, 1, None)]),
        (9, None, AT, [ok] * 10),
    ])
    got = {r.seq: r.reason for r in purchasing.validate_order_requests(req).collect()}
    assert got == {1: None, 2: "bad_item_count", 3: "bad_item_count", 4: "bad_item_count",
                   5: "bad_item", 6: "bad_item", 7: "bad_item", 8: "bad_item", 9: None}


def test_created_orders_continue_stored_ids_and_lines_match_headers(spark):
    orders = spark.createDataFrame([(41, "PO-x", 1, None, None, None, "pending", D("1"), None, "normal", AT)], schema_of("purchase_orders"))
    items = spark.createDataFrame([(90, 41, 1, 1, None, D("1"), D("1"), None)], schema_of("purchase_order_items"))
    req = _requests(spark, [
        (5, 1, AT, [(1, 2, D("1.50")), (2, 1, D("2.00"))]),
        (6, 1, AT, []),
        (7, 2, AT, [(3, 1, D("0.10"))]),
    ])
    outcome, headers, lines = purchasing.create_purchase_orders(req, orders, items)
    out = {r.seq: (r.id, r.reject_reason) for r in outcome.collect()}
    assert out == {5: (42, None), 6: (None, "bad_item_count"), 7: (43, None)}
    hdr = {r.id: r for r in headers.collect()}
    assert hdr[42].total_amount == D("5.00") and hdr[42].created_at == AT
    got = sorted((r.id, r.po_id, r.total_price) for r in lines.collect())
    assert got == [(91, 42, D("3.00")), (92, 42, D("2.00")), (93, 43, D("0.10"))]
    for h in hdr.values():
        assert h.total_amount == sum(t for _, po, t in got if po == h.id)


def test_listing_drops_unknown_suppliers_and_sorts_newest_first(spark):
    orders = spark.createDataFrame([
        (1, "P1", 1, None, None, None, "pending", D("1"), None, "normal", AT),
        (2, "P2", 1, None, None, None, "pending", D("1"), None, "normal", AT + dt.timedelta(days=1)),
        (3, "P3", 9, None, None, None, "pending", D("1"), None, "normal", AT),
        (4, "P4", 1, None, None, None, "pending", D("1"), None, "normal", None),
        (5, "P5", 1, None, None, None, "pending", D("1"), None, "normal", AT),
    ], schema_of("purchase_orders"))
    suppliers = spark.createDataFrame([(1, "Acme") + (None,) * 12], schema_of("suppliers"))
    assert [r.id for r in purchasing.po_listing(orders, suppliers).collect()] == [2, 5, 1, 4]
    assert [r.id for r in purchasing.orders_unknown_supplier(orders, suppliers).collect()] == [3]
