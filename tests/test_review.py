import datetime as dt

import numpy as np

from stockwise.operators import forecast, stock
from stockwise.schemas import DEFAULT_AS_OF
from stockwise.sources import read_table
from tests import fixtures as fx


def _months(d):
    return d.year * 12 + d.month - 1


def test_forecast_matches_least_squares_with_zero_months(spark, sf001):
    products = read_table(spark, sf001, "products")
    batches = read_table(spark, sf001, "inventory_batches")
    got = {r.product_id: r for r in forecast.receipt_forecast(products, batches, DEFAULT_AS_OF).collect()}
    pdf = batches.toPandas()
    pdf = pdf[pdf.product_id.notna() & pdf.received_date.notna()]
    pdf = pdf[pdf.received_date.dt.date <= DEFAULT_AS_OF]
    last = _months(DEFAULT_AS_OF)
    catalog = set(products.toPandas().id)
    checked = 0
    for pid, group in pdf.groupby("product_id"):
        if pid not in catalog:
            assert pid not in got
            continue
        idx = group.received_date.apply(lambda t: _months(t.date()))
        first = idx.min()
        y = np.zeros(last - first + 1)
        for m, q in zip(idx, group.quantity_received.fillna(0)):
            y[m - first] += q
        x = np.arange(len(y))
        if len(y) > 1:
            slope, intercept = np.polyfit(x, y, 1)
        else:
            slope, intercept = 0.0, y[0]
        want = max(intercept + slope * len(y), 0.0)
        row = got[int(pid)]
        assert row.history_months == len(y)
        assert abs(row.forecast_quantity - round(want)) <= 1
        assert row.forecast_month == dt.date(2026, 1, 1)
        checked += 1
    assert checked > 100


def test_every_catalog_product_has_a_forecast(spark):
    found = forecast.receipt_forecast(fx.products(spark), fx.batches(spark).limit(0), fx.AS_OF).collect()
    assert len(found) == fx.products(spark).count()
    assert {(r.history_months, r.monthly_mean, r.forecast_quantity) for r in found} == {(0, 0.0, 0)}


def test_double_precision_figures_agree_when_few_batches_expire(spark, data_root):
    d = f"{data_root}/sf0.01"
    products, batches = read_table(spark, d, "products"), read_table(spark, d, "inventory_batches")
    for as_of in (DEFAULT_AS_OF, dt.date(2019, 1, 1)):
        exact = stock.inventory_kpis(products, batches, as_of).collect()[0]
        approx = forecast.approx_inventory_kpis(products, batches, as_of).collect()[0]
        assert abs(approx.total_value - float(exact.total_value)) <= 0.01
        assert approx[1:] == exact[1:]


def test_approximate_figures_on_empty_tables(spark):
    from stockwise.schemas import schema_of

    empty_p = spark.createDataFrame([], schema_of("products"))
    empty_b = spark.createDataFrame([], schema_of("inventory_batches"))
    row = forecast.approx_inventory_kpis(empty_p, empty_b, DEFAULT_AS_OF).collect()[0]
    assert (row.total_value, row.product_count, row.low_stock, row.expiring) == (0.0, 0, 0, 0)
