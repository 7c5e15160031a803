"""Bulk loads: conform, validate, reject duplicate keys, number and append.

Loads are pure transforms: they return every feed row with a
``reject_reason`` (NULL when accepted) and, separately, the accepted rows
shaped as the stored table. Writing is left to the jobs. Feeds carry a
unique ``seq`` that stands for arrival order, and the outcome is exactly
that of inserting the rows one at a time in ``seq`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import first_reason, sha256_hex, strict_date, wall_clock
from stockwise.operators.ids import assign_ids, start_after_max
from stockwise.operators.keys import first_wins
from stockwise.schemas import ACCOUNT_ROLES, ACTIVE_STATUS, columns_of


# ---------------------------------------------------------------- rule sets


def product_rules() -> Column:
    """First product-form rule a feed row breaks; empty strings and NULL
    numbers pass."""
    return first_reason(
        (F.col("sku").isNull(), "missing_sku"),
        (F.col("name").isNull(), "missing_name"),
        ((F.col("unit_price") < 0) | (F.col("cost_price") < 0), "negative_price"),
        (F.col("reorder_level") < 0, "negative_reorder_level"),
    )


def _bad_date_text(column: str) -> Column:
    return F.col(column).isNotNull() & strict_date(column).isNull()


def batch_rules() -> Column:
    """First receipt rule a batch feed row breaks; NULL numbers pass."""
    return first_reason(
        (F.col("batch_number").isNull(), "missing_batch_number"),
        (F.col("quantity_received") < 1, "bad_quantity"),
        (F.col("cost_per_unit") < 0, "negative_cost"),
        (_bad_date_text("expiry_date") | _bad_date_text("manufacturing_date"), "bad_date"),
    )


def supplier_rules() -> Column:
    """First supplier rule a row breaks; NULL numbers pass."""
    return first_reason(
        (F.col("name").isNull(), "missing_name"),
        (F.col("lead_time_days") < 0, "negative_lead_time"),
        (F.col("credit_limit") < 0, "negative_credit_limit"),
    )


def account_rules() -> Column:
    """First sign-up rule an account row breaks; ' ' is not empty and roles
    are case-sensitive."""
    return first_reason(
        (F.coalesce(F.col("username") == F.lit(""), F.lit(True)), "missing_username"),
        (F.coalesce(F.col("password") == F.lit(""), F.lit(True)), "missing_password"),
        (
            ~F.coalesce(F.col("role").isin(*ACCOUNT_ROLES), F.lit(False)),
            "bad_role",
        ),
    )


def validate_rows(df: DataFrame, key: str, rules: Column, name: str = "reason") -> DataFrame:
    """``key`` plus the first rule each row breaks (NULL when none)."""
    return df.select(key, rules.alias(name))


# ------------------------------------------------------------ conforming


# Defaults a stored row takes when its feed omits the column entirely; a
# column the feed carries keeps its NULLs. "now" stands for the load time.
COLUMN_DEFAULTS = {
    "users": {"role": "user", "created_at": "now"},
    "products": {"created_at": "now", "updated_at": "now"},
    "inventory_batches": {"received_date": "now", "status": "active"},
    "purchase_orders": {"status": "pending", "priority": "normal", "created_at": "now"},
    "purchase_order_items": {},
    "suppliers": {},
    "inventory_movements": {"movement_date": "now"},
    "alerts": {"is_read": False, "created_at": "now"},
}


# What a feed's rows carry where the feed omits the column; other omitted
# columns are NULL.
FEED_DEFAULTS = {
    "account_feed": {"role": "user"},
    "batch_feed": {"cost_per_unit": 0, "location": ""},
    "product_feed": {
        "description": "",
        "category": "",
        "unit_price": 0,
        "cost_price": 0,
        "reorder_level": 0,
        "reorder_quantity": 0,
        "max_stock_level": 0,
    },
}


def complete_feed(feed: DataFrame, name: str) -> DataFrame:
    """``feed`` with the columns that it omits, at their defaults. Columns it
    has stay as they are, NULLs included."""
    defaults, present = FEED_DEFAULTS.get(name, {}), set(feed.columns)
    omitted = {
        column: F.lit(defaults.get(column)).cast(dtype)
        for column, dtype in _ddl_parts(name)
        if column not in present
    }
    return feed.withColumns(omitted) if omitted else feed


def conform_table(df: DataFrame, table: str, now: dt.datetime, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Cast a raw feed to a stored table's schema.

    Columns the feed carries are cast to the declared type (dates must be
    exactly ``YYYY-MM-DD``; other values that do not cast become NULL);
    absent columns take the table's default or NULL. ``cast_error`` names
    the first column whose present value failed to cast. Columns in
    ``keep`` (such as ``seq``) are passed through in front.
    """
    present = set(df.columns)
    defaults = COLUMN_DEFAULTS.get(table, {})
    out, failures = [], []
    for part in _ddl_parts(table):
        name, dtype = part
        if name in present:
            src = F.col(name)
            if dtype == "date":
                value = strict_date(src.cast("string"))
            else:
                value = src.try_cast(dtype)
            failures.append((src.isNotNull() & value.isNull(), name))
        elif name in defaults:
            default = defaults[name]
            value = (wall_clock(now).cast(dtype) if default == "now" else F.lit(default).cast(dtype))
        else:
            value = F.lit(None).cast(dtype)
        out.append(value.alias(name))
    passthrough = [F.col(c) for c in keep if c in present]
    return df.select(*passthrough, *out, first_reason(*failures).alias("cast_error"))


def _ddl_parts(table: str) -> list[tuple[str, str]]:
    from stockwise.schemas import _split_top_level, schema_of

    parts = []
    for piece in _split_top_level(schema_of(table)):
        name, dtype = piece.strip().split(" ", 1)
        parts.append((name, dtype.strip()))
    return parts


def conform_batch_feed(feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Batch feed rows cast to the stored types, flagging failed casts.

    ``cast_error`` names the first date column whose text is present but
    not exactly ``YYYY-MM-DD``; the status takes its default ``active``.
    """
    conformed = conform_table(feed, "inventory_batches", now or dt.datetime(1970, 1, 1))
    return conformed.select(
        "seq", "batch_number", "expiry_date", "manufacturing_date", "status", "cast_error"
    )


# -------------------------------------------------------------- the loads


def decide_rows(
    feed: DataFrame,
    rules: Column,
    keys: list[str],
    reasons: list[str],
    stored: DataFrame,
) -> DataFrame:
    """``(seq, reject_reason)``: the first broken rule, else a key collision
    among the rows that passed the rules."""
    checked = feed.select("seq", *keys, rules.alias("__rule"))
    valid = checked.where(F.col("__rule").isNull()).select("seq", *keys)
    dup = first_wins(valid, keys, reasons, stored)
    return checked.join(dup, "seq", "left").select(
        "seq", F.coalesce(F.col("__rule"), F.col("reject_reason")).alias("reject_reason")
    )


def number_accepted(decided: DataFrame, stored: DataFrame, start: int | None = None) -> DataFrame:
    """``(seq, id)`` for accepted rows: ``start`` (by default the largest
    stored id plus one) plus their rank by seq."""
    accepted = decided.where(F.col("reject_reason").isNull()).select("seq")
    return assign_ids(accepted, ["seq"], start_after_max(stored) if start is None else start)


def product_outcome(existing: DataFrame, feed: DataFrame, start: int | None = None) -> DataFrame:
    """``(seq, id, sku, barcode, reject_reason)`` per product feed row:
    form rules, then SKU and barcode first-wins, ids after the stored ones."""
    feed = complete_feed(feed, "product_feed")
    decided = decide_rows(
        feed,
        product_rules(),
        ["sku", "barcode"],
        ["duplicate_sku", "duplicate_barcode"],
        existing.select("sku", "barcode"),
    )
    ids = number_accepted(decided, existing, start)
    return (
        feed.select("seq", "sku", "barcode")
        .join(decided, "seq")
        .join(ids, "seq", "left")
        .select("seq", "id", "sku", "barcode", "reject_reason")
    )


def accepted_products(feed: DataFrame, outcome: DataFrame, now: dt.datetime) -> DataFrame:
    """Accepted feed rows shaped as stored products, stamped ``now``."""
    ids = outcome.where(F.col("id").isNotNull()).select("seq", "id")
    return complete_feed(feed, "product_feed").join(ids, "seq").select(
        *[
            wall_clock(now).alias(c) if c in ("created_at", "updated_at") else F.col(c)
            for c in columns_of("products")
        ]
    )


def load_products(existing: DataFrame, feed: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(outcome, accepted rows)`` of a product load."""
    outcome = product_outcome(existing, feed)
    return outcome, accepted_products(feed, outcome, now)


def batch_outcome(existing: DataFrame, feed: DataFrame, start: int | None = None) -> DataFrame:
    """``(seq, id, batch_number, expiry_date, reject_reason)`` per batch
    feed row: receipt rules, then batch number first-wins; the parsed
    expiry date is kept for accepted rows only."""
    feed = complete_feed(feed, "batch_feed")
    decided = decide_rows(
        feed, batch_rules(), ["batch_number"], ["duplicate_batch_number"],
        existing.select("batch_number"),
    )
    ids = number_accepted(decided, existing, start)
    return (
        feed.select("seq", "batch_number", strict_date("expiry_date").alias("expiry_date"))
        .join(decided, "seq")
        .join(ids, "seq", "left")
        .select(
            "seq",
            "id",
            "batch_number",
            F.when(F.col("reject_reason").isNull(), F.col("expiry_date")).alias("expiry_date"),
            "reject_reason",
        )
    )


def accepted_batches(feed: DataFrame, outcome: DataFrame, now: dt.datetime) -> DataFrame:
    """Accepted receipts as stored batches: remaining = received, status
    ``active``, a missing received date set to ``now``."""
    ids = outcome.where(F.col("id").isNotNull()).select("seq", "id")
    return complete_feed(feed, "batch_feed").join(ids, "seq").select(
        "id",
        "product_id",
        "batch_number",
        "quantity_received",
        F.col("quantity_received").alias("quantity_remaining"),
        strict_date("expiry_date").alias("expiry_date"),
        strict_date("manufacturing_date").alias("manufacturing_date"),
        "cost_per_unit",
        "supplier_id",
        F.coalesce(F.col("received_date"), wall_clock(now)).alias("received_date"),
        "location",
        F.lit(ACTIVE_STATUS).alias("status"),
        "notes",
    )


def load_batches(existing: DataFrame, feed: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(outcome, accepted rows)`` of a receipt load."""
    outcome = batch_outcome(existing, feed)
    return outcome, accepted_batches(feed, outcome, now)


def supplier_outcome(existing: DataFrame, feed: DataFrame, start: int | None = None) -> DataFrame:
    """``(seq, id, name, reject_reason)`` per supplier feed row; repeated
    names are allowed."""
    decided = feed.select("seq", supplier_rules().alias("reject_reason"))
    ids = number_accepted(decided, existing, start)
    return (
        feed.select("seq", "name")
        .join(decided, "seq")
        .join(ids, "seq", "left")
        .select("seq", "id", "name", "reject_reason")
    )


def accepted_suppliers(feed: DataFrame, outcome: DataFrame) -> DataFrame:
    ids = outcome.where(F.col("id").isNotNull()).select("seq", "id")
    return feed.join(ids, "seq").select(*columns_of("suppliers"))


def load_suppliers(existing: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcome, accepted rows)`` of a supplier load."""
    outcome = supplier_outcome(existing, feed)
    return outcome, accepted_suppliers(feed, outcome)


def account_outcome(
    existing: DataFrame, feed: DataFrame, now: dt.datetime, start: int | None = None
) -> DataFrame:
    """``(seq, id, username, password, role, created_at, reject_reason)``
    per sign-up row: rules, then username first-wins. Accepted rows carry
    the SHA-256 digest of the secret and ``created_at`` (``now`` when
    missing); id, password and created_at are NULL when rejected, so the
    plain secret never leaves this function."""
    feed = complete_feed(feed, "account_feed")
    decided = decide_rows(
        feed, account_rules(), ["username"], ["duplicate_username"], existing.select("username")
    )
    ids = number_accepted(decided, existing, start)
    accepted_row = F.col("reject_reason").isNull()
    return (
        feed.join(decided, "seq")
        .join(ids, "seq", "left")
        .select(
            "seq",
            "id",
            "username",
            F.when(accepted_row, sha256_hex("password")).alias("password"),
            "role",
            F.when(
                accepted_row, F.coalesce(F.col("created_at"), wall_clock(now))
            ).alias("created_at"),
            "reject_reason",
        )
    )


def accepted_accounts(outcome: DataFrame) -> DataFrame:
    return outcome.where(F.col("reject_reason").isNull()).select(*columns_of("users"))


def load_accounts(existing: DataFrame, feed: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(outcome, accepted rows)`` of a sign-up load."""
    outcome = account_outcome(existing, feed, now)
    return outcome, accepted_accounts(outcome)


def reject_duplicate_keys(
    existing: DataFrame, feed: DataFrame, keys: list[str], reasons: list[str]
) -> DataFrame:
    """Key rules alone, over every feed row whatever other rules it breaks:
    ``(seq, reject_reason)``."""
    return first_wins(feed.select("seq", *keys), keys, reasons, existing.select(*keys))


