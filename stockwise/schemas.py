"""Declared schemas, defaults and rule constants for the stock tables.

Every table is read with its declared schema, never inferred, so a
missing or retyped column fails at read time instead of deep inside a
query.
"""

from __future__ import annotations

import datetime as dt

# Default parameters of the scheduled jobs: the business date the stock
# figures are computed for, and the timestamp stamped on rows they write.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)

# Days ahead of the business date within which a batch counts as expiring.
EXPIRY_WINDOW_DAYS = 30
# Receipts per product considered by the reorder suggestion, and the
# number of months of demand it suggests ordering.
RECENT_RECEIPTS = 12
REORDER_MONTHS = 2

# The batch status that counts as stock on hand, compared exactly.
ACTIVE_STATUS = "active"
# Account roles accepted on sign-up, and the role given when none is known.
ACCOUNT_ROLES = ("pharmacist", "doctor", "nurse", "admin", "user")
DEFAULT_ROLE = "user"
# Bounds of the purchase order form: items per order and the smallest price.
MIN_ORDER_ITEMS = 1
MAX_ORDER_ITEMS = 10
MIN_UNIT_PRICE = "0.01"

MONEY = "decimal(18,4)"

TABLE_DDL = {
    "users": "id bigint, username string, password string, role string, created_at timestamp_ntz",
    "products": (
        "id bigint, sku string, name string, description string, category string, "
        "subcategory string, unit_price decimal(18,4), cost_price decimal(18,4), "
        "reorder_level bigint, reorder_quantity bigint, max_stock_level bigint, "
        "supplier_id bigint, barcode string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "inventory_batches": (
        "id bigint, product_id bigint, batch_number string, quantity_received bigint, "
        "quantity_remaining bigint, expiry_date date, manufacturing_date date, "
        "cost_per_unit decimal(18,4), supplier_id bigint, received_date timestamp_ntz, "
        "location string, status string, notes string"
    ),
    "purchase_orders": (
        "id bigint, po_number string, supplier_id bigint, order_date date, "
        "expected_delivery date, actual_delivery date, status string, "
        "total_amount decimal(18,4), notes string, priority string, created_at timestamp_ntz"
    ),
    "purchase_order_items": (
        "id bigint, po_id bigint, product_id bigint, quantity_ordered bigint, "
        "quantity_received bigint, unit_price decimal(18,4), total_price decimal(18,4), notes string"
    ),
    "suppliers": (
        "id bigint, name string, contact_person string, email string, phone string, "
        "address string, city string, state string, zip_code string, country string, "
        "payment_terms string, lead_time_days bigint, credit_limit decimal(18,4), tax_id string"
    ),
    "inventory_movements": (
        "id bigint, product_id bigint, batch_id bigint, movement_type string, quantity bigint, "
        "reference_type string, reference_id string, movement_date timestamp_ntz, "
        "notes string, user_id string"
    ),
    "alerts": (
        "id bigint, alert_type string, product_id bigint, batch_id bigint, message string, "
        "severity string, is_read boolean, created_at timestamp_ntz"
    ),
}

FEED_DDL = {
    "account_docs": "path string, value string",
    "account_feed": (
        "seq bigint, username string, password string, role string, created_at timestamp_ntz"
    ),
    "product_feed": (
        "seq bigint, sku string, name string, description string, category string, "
        "subcategory string, unit_price decimal(18,4), cost_price decimal(18,4), "
        "reorder_level bigint, reorder_quantity bigint, max_stock_level bigint, "
        "supplier_id bigint, barcode string"
    ),
    "batch_feed": (
        "seq bigint, product_id bigint, batch_number string, quantity_received bigint, "
        "expiry_date string, manufacturing_date string, cost_per_unit decimal(18,4), "
        "supplier_id bigint, received_date timestamp_ntz, location string, notes string"
    ),
    "order_requests": (
        "seq bigint, supplier_id bigint, requested_at timestamp_ntz, "
        "items array<struct<product_id:bigint, quantity:bigint, unit_price:decimal(18,4)>>"
    ),
}

# The seven tables the settings actions and backups work on, in report order.
STORED_TABLES = (
    "alerts",
    "products",
    "inventory_batches",
    "purchase_orders",
    "purchase_order_items",
    "suppliers",
    "users",
)
# Tables emptied by the "delete business data" action; accounts survive.
BUSINESS_TABLES = (
    "alerts",
    "products",
    "inventory_batches",
    "purchase_orders",
    "purchase_order_items",
    "suppliers",
)


def schema_of(name: str) -> str:
    """The declared schema of a stored table or an input feed, as a DDL string.

    ``spark.read.schema`` and ``createDataFrame`` accept it directly.
    """
    ddl = TABLE_DDL.get(name) or FEED_DDL.get(name)
    if ddl is None:
        raise KeyError(f"unknown table {name!r}")
    return ddl


def columns_of(name: str) -> list[str]:
    """Column names of a stored table or feed, in declared order."""
    return ddl_columns(schema_of(name))


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ", 1)[0] for part in _split_top_level(ddl)]


def _split_top_level(ddl: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    return parts
