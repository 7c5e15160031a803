"""Streams give the batch answer for any split into micro-batches, and a
restart from the checkpoint neither loses nor repeats rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwise.operators import ingest, reorder, stock
from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW
from stockwise.sources import Warehouse, read_feed, read_table
from stockwise.plans.intake_jobs import load_batch_feed, load_product_feed
from stockwise.streaming.common import ChangeLog, read_stream
from stockwise.streaming.intake import stream_load
from stockwise.streaming.figures import live_figures
from stockwise.streaming.monitor import emit_low_stock_alerts, keep_suggestions, stream_low_stock


def split_into_files(df, folder, parts, order=None):
    """Write a table as several files, each a slice of ``order`` (or random)."""
    key = F.col(order) if order else F.rand(7)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def _as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = f"{data_root}/sf0.01"
    return d, read_table(spark, d, "products"), read_table(spark, d, "inventory_batches")


def test_monitor_and_figures_equal_batch_answers_in_any_split(spark, tables, scratch):
    d, products, batches = tables
    src = split_into_files(batches, f"{scratch}/landing", 4)
    stream = read_stream(spark, f"{src}/part=*", "inventory_batches", max_files_per_trigger=1)
    view = stream_low_stock(spark, stream, products, f"{scratch}/monitor")
    low_stream = {r.product_id for r in view.where("is_low").collect()}
    low_batch = {r.product_id for r in stock.low_stock_products(products, batches).collect()}
    assert low_stream == low_batch
    on_hand = {(r.product_id, r.stock) for r in stock.stock_on_hand(products, batches).collect()}
    assert {(r.product_id, r.stock) for r in view.collect()} == on_hand

    stream = read_stream(spark, f"{src}/part=*", "inventory_batches", max_files_per_trigger=1)
    figures = live_figures(spark, stream, products, f"{scratch}/figures", DEFAULT_AS_OF)
    assert figures.collect() == stock.inventory_kpis(products, batches, DEFAULT_AS_OF).collect()


def test_suggestions_stream_ignores_arrival_order(spark, tables, scratch):
    d, products, batches = tables
    src = split_into_files(batches, f"{scratch}/landing", 3)
    stream = read_stream(spark, f"{src}/part=*", "inventory_batches", max_files_per_trigger=1)
    got = _as_set(keep_suggestions(spark, stream, products, f"{scratch}/suggest"))
    assert got == _as_set(reorder.reorder_suggestions(products, batches))


def test_monitor_restart_does_not_double_count(spark, tables, scratch):
    d, products, batches = tables
    landing = f"{scratch}/landing"
    ranked = batches.withColumn("__half", (F.col("id") % 2).cast("int"))
    ranked.where("__half = 0").drop("__half").coalesce(1).write.parquet(f"{landing}/part=001")
    out = f"{scratch}/monitor"
    stream = read_stream(spark, f"{landing}/part=*", "inventory_batches")
    stream_low_stock(spark, stream, products, out)
    ranked.where("__half = 1").drop("__half").coalesce(1).write.parquet(f"{landing}/part=002")
    stream = read_stream(spark, f"{landing}/part=*", "inventory_batches")
    view = stream_low_stock(spark, stream, products, out)
    on_hand = {(r.product_id, r.stock) for r in stock.stock_on_hand(products, batches).collect()}
    assert {(r.product_id, r.stock) for r in view.collect()} == on_hand


@pytest.mark.parametrize("parts", [1, 3])
def test_batch_intake_stream_equals_bulk_load(spark, tables, scratch, parts):
    d, _, batches = tables
    feed = read_feed(spark, d, "batch_feed")
    src = split_into_files(feed, f"{scratch}/landing", parts, order="seq")
    stream = read_stream(spark, f"{src}/part=*", "batch_feed", max_files_per_trigger=1)
    got = stream_load(
        spark, stream, Warehouse(f"{scratch}/wh", base=d),
        lambda s, b, w, load, res, starts: [load_batch_feed(s, b, w, load, res, DEFAULT_NOW, starts[0])],
        "batch", f"{scratch}/run", ("inventory_batches",),
    )
    want = ingest.batch_outcome(batches, feed)
    assert _as_set(got.select(*want.columns)) == _as_set(want)
    stored = Warehouse(f"{scratch}/wh", base=d).read(spark, "inventory_batches")
    assert stored.count() == batches.count() + want.where("id is not null").count()
    assert stored.select("id").distinct().count() == stored.count()


def test_product_intake_stream_equals_bulk_load(spark, tables, scratch):
    d, products, _ = tables
    feed = read_feed(spark, d, "product_feed")
    src = split_into_files(feed, f"{scratch}/landing", 3, order="seq")
    stream = read_stream(spark, f"{src}/part=*", "product_feed", max_files_per_trigger=1)
    got = stream_load(
        spark, stream, Warehouse(f"{scratch}/wh", base=d),
        lambda s, b, w, load, res, starts: [load_product_feed(s, b, w, load, res, DEFAULT_NOW, starts[0])],
        "product", f"{scratch}/run", ("products",),
    )
    want = ingest.product_outcome(products, feed)
    assert _as_set(got.select(*want.columns)) == _as_set(want)


def test_alert_emission_alerts_each_low_product_and_numbers_densely(spark, tables, scratch):
    d, products, batches = tables
    src = split_into_files(batches, f"{scratch}/landing", 3)
    warehouse = Warehouse(f"{scratch}/wh", base=d)
    stream = read_stream(spark, f"{src}/part=*", "inventory_batches", max_files_per_trigger=1)
    emit_low_stock_alerts(spark, stream, products, warehouse, f"{scratch}/monitor", DEFAULT_NOW)
    stored = read_table(spark, d, "alerts")
    start = stored.agg(F.max("id")).first()[0]
    new = warehouse.read(spark, "alerts").where(F.col("id") > start).collect()
    assert sorted(r.id for r in new) == list(range(start + 1, start + 1 + len(new)))
    low_at_end = {r.product_id for r in stock.low_stock_products(products, batches).collect()}
    alerted = {r.product_id for r in new}
    assert low_at_end <= alerted
    assert all(r.alert_type == "LOW_STOCK" and r.batch_id is None and not r.is_read for r in new)
    first_alerts = {}
    for r in sorted(new, key=lambda r: r.id):
        first_alerts.setdefault(r.product_id, r)
    assert len(first_alerts) == len(alerted)


def test_intake_stream_restart_appends_nothing_twice(spark, tables, scratch):
    d, _, batches = tables
    feed = read_feed(spark, d, "batch_feed")
    landing = f"{scratch}/landing"
    first = feed.where("seq % 2 = 0").union(feed.where("seq % 2 = 1")).where(
        F.col("seq") <= feed.approxQuantile("seq", [0.5], 0.0)[0]
    )
    first.coalesce(1).write.parquet(f"{landing}/part=001")
    wh = Warehouse(f"{scratch}/wh", base=d)

    def run():
        stream = read_stream(spark, f"{landing}/part=*", "batch_feed")
        return stream_load(
            spark, stream, wh,
            lambda s, b, w, load, res, starts: [load_batch_feed(s, b, w, load, res, DEFAULT_NOW, starts[0])],
            "batch", f"{scratch}/run", ("inventory_batches",),
        )

    run()
    feed.join(first.select("seq"), "seq", "left_anti").coalesce(1).write.parquet(f"{landing}/part=002")
    got = run()
    want = ingest.batch_outcome(batches, feed)
    assert _as_set(got.select(*want.columns)) == _as_set(want)
    stored = wh.read(spark, "inventory_batches")
    assert stored.count() == batches.count() + want.where("id is not null").count()


def test_alert_emission_matches_a_trigger_by_trigger_simulation(spark, tables, scratch):
    d, products, batches = tables
    src = split_into_files(batches, f"{scratch}/landing", 3)
    warehouse = Warehouse(f"{scratch}/wh", base=d)
    stream = read_stream(spark, f"{src}/part=*", "inventory_batches", max_files_per_trigger=1)
    emit_low_stock_alerts(spark, stream, products, warehouse, f"{scratch}/monitor", DEFAULT_NOW)
    start = read_table(spark, d, "alerts").agg(F.max("id")).first()[0]
    got = sorted((r.product_id, r.message) for r in warehouse.read(spark, "alerts").where(F.col("id") > start).collect())

    catalog = {r.id: (r.name, r.reorder_level) for r in products.collect()}
    stock_now, low_before, want = {}, {}, []
    for i in (1, 2, 3):
        part = spark.read.parquet(f"{src}/part={i:03d}").toPandas()
        part = part[(part.status == "active") & part.product_id.notna()]
        touched = set()
        for pid, q in zip(part.product_id.astype(int), part.quantity_remaining):
            if q == q and q is not None:
                stock_now[pid] = (stock_now.get(pid) or 0) + int(q)
            else:
                stock_now.setdefault(pid, None)
            touched.add(pid)
        for pid in sorted(touched):
            if pid not in catalog:
                continue
            name, level = catalog[pid]
            s = stock_now[pid]
            low = s is not None and level is not None and s <= level
            if low and not low_before.get(pid, False):
                want.append((pid, f"{name} is low on stock ({s} remaining, reorder at {level})"))
            low_before[pid] = low
    assert got == sorted(want)


def test_expiry_alert_stream_alerts_each_expiring_batch_once(spark, tables, scratch):
    from stockwise.operators import alerts
    from stockwise.streaming.monitor import emit_expiry_alerts

    d, products, batches = tables
    src = split_into_files(batches, f"{scratch}/landing", 3)
    warehouse = Warehouse(f"{scratch}/wh", base=d)
    stream = read_stream(spark, f"{src}/part=*", "inventory_batches", max_files_per_trigger=1)
    emit_expiry_alerts(spark, stream, products, warehouse, f"{scratch}/run", DEFAULT_AS_OF, DEFAULT_NOW)
    start = read_table(spark, d, "alerts").agg(F.max("id")).first()[0]
    new = warehouse.read(spark, "alerts").where(F.col("id") > start).collect()
    assert sorted(r.id for r in new) == list(range(start + 1, start + 1 + len(new)))
    want = _as_set(alerts.expiry_alerts(products, batches, DEFAULT_AS_OF).select("batch_id", "message"))
    assert {(r.batch_id, r.message) for r in new} == want and len(new) == len(want)


def test_live_figures_restart_does_not_double_count(spark, tables, scratch):
    d, products, batches = tables
    landing = f"{scratch}/landing"
    halves = batches.withColumn("__half", (F.col("id") % 2).cast("int"))
    halves.where("__half = 0").drop("__half").coalesce(1).write.parquet(f"{landing}/part=001")
    out = f"{scratch}/figures"
    live_figures(spark, read_stream(spark, f"{landing}/part=*", "inventory_batches"), products, out)
    halves.where("__half = 1").drop("__half").coalesce(1).write.parquet(f"{landing}/part=002")
    got = live_figures(spark, read_stream(spark, f"{landing}/part=*", "inventory_batches"), products, out)
    assert got.collect() == stock.inventory_kpis(products, batches, DEFAULT_AS_OF).collect()


def test_late_old_receipt_changes_no_suggestion(spark, scratch):
    from tests import fixtures as fx
    from stockwise.schemas import schema_of

    days = ["2025-01-20"] + [f"2025-02-0{d}" for d in range(1, 6)] + [f"2025-05-0{d}" for d in range(1, 7)]
    recent = [fx._batch(i + 2, 7, 10, 0, None, "1", d, "closed") for i, d in enumerate(days)]
    late = [fx._batch(1, 7, 1000, 0, None, "1", "2025-01-05", "closed")]
    landing = f"{scratch}/landing"
    spark.createDataFrame(recent, schema_of("inventory_batches")).coalesce(1).write.parquet(f"{landing}/part=001")
    spark.createDataFrame(late, schema_of("inventory_batches")).coalesce(1).write.parquet(f"{landing}/part=002")
    products = spark.createDataFrame([fx._product(7, "X", "X", 0)], schema_of("products"))
    stream = read_stream(spark, f"{landing}/part=*", "inventory_batches", max_files_per_trigger=1)
    got = keep_suggestions(spark, stream, products, f"{scratch}/suggest").collect()
    assert [(r.product_id, r.suggested_quantity) for r in got] == [(7, 80)]


def test_change_log_reads_few_triggers(spark, scratch, monkeypatch):
    """Full copies stand in for all triggers before them, which are then not read."""
    monkeypatch.setattr(ChangeLog, "TOGETHER", 3)
    log = ChangeLog(f"{scratch}/log", "id bigint, n bigint", "id")
    rows = lambda df: {r.id: r.n for r in df.collect()}
    assert rows(log.latest(spark)) == {}
    expected, seen = {}, []
    for trigger in range(8):
        seen.append(dict(expected))
        changed = {trigger % 4: trigger, None: trigger}
        for _ in range(2):  # run again after a restart
            assert rows(log.latest(spark, trigger)) == expected
            stored = log.write(spark.createDataFrame(list(changed.items()), log.schema), trigger)
            assert rows(stored) == changed
        expected |= changed
    assert rows(log.latest(spark)) == expected
    assert [rows(log.latest(spark, trigger)) for trigger in range(8)] == seen
    read = {f.split("batch_id=")[1].split("/")[0] for f in log.latest(spark).inputFiles()}
    assert read == {"2", "6", "7"}
