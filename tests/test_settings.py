from stockwise.operators import maintenance
from stockwise.schemas import STORED_TABLES
from stockwise.sources import Warehouse, read_table


def _counts(spark, data_dir):
    return {t: read_table(spark, data_dir, t).count() for t in STORED_TABLES}


def test_backup_copies_every_table(spark, sf0001, scratch):
    got = {r.table_name: r.row_count for r in maintenance.snapshot_tables(spark, sf0001, f"{scratch}/copy").collect()}
    assert got == _counts(spark, sf0001)
    for table in STORED_TABLES:
        a = read_table(spark, sf0001, table)
        b = read_table(spark, f"{scratch}/copy", table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clear_alerts_keeps_other_tables(spark, sf0001, scratch):
    before = _counts(spark, sf0001)
    warehouse = Warehouse(f"{scratch}/wh", base=sf0001)
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in maintenance.purge_tables(spark, warehouse, "alerts").collect()}
    assert rows == {t: (n, 0 if t == "alerts" else n) for t, n in before.items()}
    assert warehouse.read(spark, "alerts").count() == 0
    assert warehouse.read(spark, "products").count() == before["products"]
    assert _counts(spark, sf0001) == before


def test_delete_business_data_keeps_accounts(spark, sf0001, scratch):
    before = _counts(spark, sf0001)
    warehouse = Warehouse(f"{scratch}/wh", base=sf0001)
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in maintenance.purge_tables(spark, warehouse, "business").collect()}
    assert rows == {t: (n, n if t == "users" else 0) for t, n in before.items()}


def test_loads_are_written_once_and_purges_start_a_generation(spark, sf0001, scratch):
    warehouse = Warehouse(f"{scratch}/wh", base=sf0001)
    stored = read_table(spark, sf0001, "suppliers")
    n = stored.count()
    extra = stored.limit(3)
    warehouse.append(extra, "suppliers", "load-1")
    warehouse.append(extra, "suppliers", "load-1")
    assert warehouse.read(spark, "suppliers").count() == n + 3
    assert warehouse.read(spark, "suppliers", exclude_load="load-1").count() == n
    warehouse.empty(spark, "suppliers", "purge-1")
    warehouse.empty(spark, "suppliers", "purge-1")
    assert warehouse.generation(spark, "suppliers") == 1
    assert warehouse.read(spark, "suppliers").count() == 0
    warehouse.append(extra, "suppliers", "load-2")
    assert warehouse.read(spark, "suppliers").count() == 3
    assert read_table(spark, sf0001, "suppliers").count() == n
