import datetime as dt
from decimal import Decimal as D

from stockwise.operators import alerts, catalog, reorder, stock
from stockwise.schemas import schema_of
from tests import fixtures as fx


def test_kpis_on_hand_fixture(spark):
    row = stock.inventory_kpis(fx.products(spark), fx.batches(spark), fx.AS_OF).collect()[0]
    assert (row.total_value, row.product_count, row.low_stock, row.expiring) == (D("64.25"), 6, 2, 3)


def test_kpis_on_empty_tables(spark):
    empty_p = spark.createDataFrame([], schema_of("products"))
    empty_b = spark.createDataFrame([], schema_of("inventory_batches"))
    rows = stock.inventory_kpis(empty_p, empty_b, fx.AS_OF).collect()
    assert [tuple(r) for r in rows] == [(D("0.00"), 0, 0, 0)]


def test_stock_on_hand_and_low_stock(spark):
    p, b = fx.products(spark), fx.batches(spark)
    on_hand = {r.product_id: r.stock for r in stock.stock_on_hand(p, b).collect()}
    assert on_hand == {1: 50, 2: 21, 4: 10, 6: 0}
    low = sorted(r.product_id for r in stock.low_stock_products(p, b).collect())
    assert low == [1, 6]
    assert stock.low_stock_count(p, b).collect()[0].low_stock == 2


def test_expiring_batches_have_no_lower_bound(spark):
    rows = stock.expiring_batches(fx.batches(spark), fx.AS_OF).collect()
    assert sorted(r.id for r in rows) == [1, 4, 8]
    days = {r.id: r.days_left for r in rows}
    assert days[1] == 30 and days[4] < 0
    assert stock.expiring_count(fx.batches(spark), fx.AS_OF).collect()[0].expiring == 3


def test_orphans_count_in_value_but_never_in_low_stock(spark):
    orphans = stock.orphan_batches(fx.products(spark), fx.batches(spark)).collect()
    assert [r.id for r in orphans] == [8]
    assert stock.inventory_value(fx.batches(spark)).collect()[0].total_value == D("64.25")


def test_kpi_report_label_and_json(spark):
    row = stock.kpi_report(fx.products(spark), fx.batches(spark), fx.AS_OF).collect()[0]
    assert row.value_label == "$64.25"
    assert '"low_stock":2' in row.report_json


def test_dollar_label_trims_to_one_or_two_decimals(spark):
    from stockwise.functions import dollar_label

    df = spark.createDataFrame(
        [(D("1234.50"),), (D("1234.56"),), (D("0.00"),), (D("-5.00"),)], "v decimal(18,2)"
    )
    labels = [r[0] for r in df.select(dollar_label("v")).collect()]
    assert labels == ["$1,234.5", "$1,234.56", "$0.0", "$-5.0"]


def test_low_stock_alert_messages(spark):
    rows = alerts.low_stock_alerts(fx.products(spark), fx.batches(spark)).collect()
    messages = sorted(r.message for r in rows)
    assert messages == [
        "Gauze is low on stock (0 remaining, reorder at 0)",
        "Gloves is low on stock (50 remaining, reorder at 50)",
    ]
    assert all(r.batch_id is None and r.severity == "medium" for r in rows)


def test_alert_runs_append_the_same_set_again(spark):
    p, b = fx.products(spark), fx.batches(spark)
    log = spark.createDataFrame([], schema_of("alerts"))
    for _ in range(2):
        new = alerts.stamp_alerts(log, alerts.low_stock_alerts(p, b), fx.NOW, ["product_id"])
        log = alerts.append_alerts(log, new)
    rows = log.collect()
    assert len(rows) == 4
    assert sorted(r.id for r in rows) == [1, 2, 3, 4]


def test_expiry_alerts_never_print_null(spark):
    rows = alerts.expiry_alerts(fx.products(spark), fx.batches(spark), fx.AS_OF).collect()
    assert sorted(r.batch_id for r in rows) == [1, 4, 8]
    assert all("null" not in r.message for r in rows)
    assert any("B8" in r.message for r in rows)


def test_reorder_suggestions_fixture(spark):
    got = {
        r.product_id: r.suggested_quantity
        for r in reorder.reorder_suggestions(fx.products(spark), fx.batches(spark)).collect()
    }
    assert got == {1: 205, 2: 80, 3: 0, 4: 20, 5: 16, 6: 24}
    one = {
        r.product_id: r.suggested_quantity
        for r in reorder.reorder_suggestions(fx.products(spark), fx.batches(spark), months=1).collect()
    }
    assert one[1] == 102


def test_only_twelve_most_recent_receipts_count(spark):
    days = ["2025-01-20"] + [f"2025-02-0{d}" for d in range(1, 6)] + [f"2025-05-0{d}" for d in range(1, 7)]
    rows = [fx._batch(1, 7, 1000, 0, None, "1", "2025-01-05", "closed")]
    rows += [fx._batch(i + 2, 7, 10, 0, None, "1", d, "closed") for i, d in enumerate(days)]
    products = spark.createDataFrame([fx._product(7, "X", "X", 0)], schema_of("products"))
    got = reorder.reorder_suggestions(products, fx.batches(spark, rows)).collect()
    assert got[0].suggested_quantity == 80
    monthly = {r.month.month: r.received for r in reorder.monthly_receipts(fx.batches(spark, rows)).collect()}
    assert monthly == {1: 10, 2: 50, 5: 60}


def test_undated_receipts_sort_last_and_do_not_count(spark):
    rows = [
        fx._batch(1, 7, 5, 0, None, "1", "2025-03-01", "closed"),
        (2, 7, "B2", 9, 0, None, None, None, None, None, None, "closed", None),
    ]
    ranked = reorder.recent_receipts(fx.batches(spark, rows)).orderBy("recency_rank").collect()
    assert [r.batch_id for r in ranked] == [1, 2]
    products = spark.createDataFrame([fx._product(7, "X", "X", 0)], schema_of("products"))
    assert reorder.reorder_suggestions(products, fx.batches(spark, rows)).collect()[0].suggested_quantity == 10


def test_name_lookup_takes_lowest_id_and_is_exact(spark):
    feed = spark.createDataFrame([(1, "Gloves"), (2, "gloves"), (3, None)], "seq bigint, name string")
    got = {r.seq: r.product_id for r in catalog.resolve_product_names(feed, fx.products(spark)).collect()}
    assert got == {1: 1, 2: None, 3: None}
    picked = reorder.reorder_by_name(fx.products(spark), fx.batches(spark), "Gloves").collect()
    assert [(r.product_id, r.suggested_quantity) for r in picked] == [(1, 205)]
    assert reorder.reorder_by_name(fx.products(spark), fx.batches(spark), "Nothing").count() == 0


def test_results_survive_repartitioning(spark):
    p, b = fx.products(spark), fx.batches(spark)
    base = stock.inventory_kpis(p, b, fx.AS_OF).collect()
    for n in (1, 3, 7):
        assert stock.inventory_kpis(p.repartition(n), b.repartition(n), fx.AS_OF).collect() == base


def test_expiry_cutoff_is_inclusive(spark):
    rows = [fx._batch(1, 1, 5, 5, "2025-07-15", "1", "2025-01-01", "active"),
            fx._batch(2, 1, 5, 5, "2025-07-16", "1", "2025-01-01", "active")]
    got = stock.expiring_batches(fx.batches(spark, rows), dt.date(2025, 6, 15)).collect()
    assert [r.id for r in got] == [1]


def test_location_spellings_fold_together(spark):
    from stockwise.operators.stock import location_key

    df = spark.createDataFrame(
        [("Shelf A1",), ("shelf a1",), ("Shelf A1 ",), (" Shelf  A1",), ("",), (None,), ("Cold Room 2",)],
        "location string",
    )
    got = [r[0] for r in df.select(location_key("location")).collect()]
    assert got == ["shelf a1"] * 4 + ["unassigned", "unassigned", "cold room 2"]


def test_stock_by_location_sums_active_batches_per_place(spark):
    rows = [
        fx._batch(1, 1, 5, 5, None, "1.00", "2025-01-01", "active"),
        fx._batch(2, 1, 5, 3, None, "2.00", "2025-01-02", "active"),
        fx._batch(3, 1, 5, 7, None, "1.00", "2025-01-03", "closed"),
    ]
    located = [r[:10] + (loc,) + r[11:] for r, loc in zip(rows, ["Shelf A1", "shelf a1 ", "Shelf A1"])]
    got = [tuple(r) for r in stock.stock_by_location(fx.products(spark), fx.batches(spark, located)).collect()]
    assert got == [(1, "Gloves", "shelf a1", 2, 8, D("11.00"))]
