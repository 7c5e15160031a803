"""The expiry loss forecast against a day-by-day simulation."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from stockwise.operators.expiry_loss import expiry_loss_forecast
from stockwise.operators.reorder import suggestions_by_product
from tests.fixtures import AS_OF, batches, products


def simulate(stock, suggested, as_of):
    """``stock``: [expiry, id, units, cost]; takes each day's units one day after
    the other and throws away what has expired."""
    stock = sorted(([*row] for row in stock), key=lambda r: (r[0] or dt.date.max, r[1]))
    lost, value, taken = 0, D(0), 0
    last = max((r[0] for r in stock if r[0]), default=as_of)
    for d in range(min((min((r[0] for r in stock if r[0]), default=as_of) - as_of).days, 0), (last - as_of).days + 1):
        today = as_of + dt.timedelta(days=d)
        want = max(suggested, 0) * max(d, 0) // 60 - taken
        taken += want
        for row in stock:
            used = min(want, row[2])
            row[2] -= used
            want -= used
        for row in stock:
            if row[0] == today:
                lost, value, row[2] = lost + row[2], value + row[2] * (row[3] or 0), 0
    return lost, value


@pytest.mark.parametrize("block_ids", [1 << 20, 3])
def test_forecast_matches_a_simulation(spark, block_ids):
    """Receipts made up for the test; several expire on one day, so that use
    ends inside a day's batches, and inside a block of ids."""
    draw = random.Random(8)
    rows = []
    for k in range(260):
        product = draw.choice([1, 1, 1, 2, 3, 4, 5, 99, None])
        expiry = draw.choice([None, *(AS_OF + dt.timedelta(days=n) for n in (-9, 0, 1, 7, 20, 20, 45, 90, 200))])
        received = draw.choice([None, *(dt.datetime(2025, m, 3) for m in range(1, 6))])
        cost = draw.choice([None, D("0.5"), D("1.25"), D("3")])
        units = draw.choice([None, 0, 1, 3, 8, 30])
        status = draw.choice(["active"] * 6 + ["closed", None])
        size = draw.choice([5, 40, 90]) if product != 3 else -20
        rows.append((k * 2, product, f"B{k}", size, units, expiry, None, cost, None, received, None, status, None))
    stored = batches(spark, rows)
    suggested = {r.product_id: r.suggested_quantity for r in suggestions_by_product(stored).collect()}
    expected = {}
    for product in range(1, 7):
        held = [(r[5], r[0], r[4], r[7]) for r in rows if r[1] == product and r[11] == "active" and (r[4] or 0) > 0]
        if held:
            expected[product] = (sum(r[2] for r in held), *simulate(held, suggested.get(product, 0), AS_OF))
    got = expiry_loss_forecast(products(spark), stored, AS_OF, block_ids).collect()
    assert {r.product_id: (r.stock, r.lost_units, r.lost_value) for r in got} == expected
    assert any(0 < lost < held for held, lost, _ in expected.values())


def test_nothing_in_stock(spark):
    assert expiry_loss_forecast(products(spark), batches(spark, []), AS_OF).count() == 0
