"""Small hand-built tables with known answers, including odd rows:
NULL levels and costs, orphan batches, expired and closed stock, repeated
names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from stockwise.schemas import schema_of

AS_OF = dt.date(2025, 6, 15)
NOW = dt.datetime(2025, 6, 15, 9, 30, 0)


def _product(pid, sku, name, level):
    return (pid, sku, name, None, None, None, None, None, level, None, None, None, None, None, None)


PRODUCTS = [
    _product(1, "GLV-M", "Gloves", 50),
    _product(2, "SYR-5", "Syringe", 20),
    _product(3, "MSK-1", "Mask", 10),
    _product(4, "SAL-1", "Saline", None),
    _product(5, "GLV-L", "Gloves", 5),
    _product(6, "GZE-1", "Gauze", 0),
]


def _batch(bid, pid, received, remaining, expiry, cost, received_date, status):
    return (
        bid, pid, f"B{bid}", received, remaining,
        dt.date.fromisoformat(expiry) if expiry else None, None,
        D(cost) if cost is not None else None, None,
        dt.datetime.fromisoformat(received_date), None, status, None,
    )


BATCHES = [
    _batch(1, 1, 100, 30, "2025-07-15", "0.50", "2025-01-10", "active"),
    _batch(2, 1, 60, 20, "2025-07-16", "0.55", "2025-01-25", "active"),
    _batch(3, 1, 45, 45, "2025-06-20", "0.60", "2025-04-02", "closed"),
    _batch(4, 2, 40, 21, "2025-01-01", "1.25", "2024-12-31", "active"),
    _batch(5, 4, 10, 10, None, None, "2025-03-01", "active"),
    _batch(6, 5, 8, 2, None, "0.70", "2025-05-05", "closed"),
    _batch(7, 6, 12, 0, "2025-06-01", "2.00", "2025-02-14", "active"),
    _batch(8, 99, 4, 4, "2025-06-30", "3.00", "2025-06-01", "active"),
]


def products(spark):
    return spark.createDataFrame(PRODUCTS, schema_of("products"))


def batches(spark, rows=None):
    return spark.createDataFrame(BATCHES if rows is None else rows, schema_of("inventory_batches"))
