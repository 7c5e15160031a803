"""Purchase orders: validate requests, number and price headers, explode
lines, list orders with supplier names and audit stored totals.

An order request is ``(seq, supplier_id, requested_at, items)`` where
``items`` is an array of ``(product_id, quantity, unit_price)``. Totals are
exact decimals, never rounded. Order numbers are ``PO-`` plus the request
time as ``yyyyMMdd-HHmmss`` plus ``-<id>``, so two orders in one second
still differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import first_reason
from stockwise.operators.catalog import resolve_names
from stockwise.operators.ids import assign_ids, start_after_max
from stockwise.schemas import MAX_ORDER_ITEMS, MIN_ORDER_ITEMS, MIN_UNIT_PRICE, MONEY

_WIDE = "decimal(38,4)"


def order_rules() -> Column:
    """First order-form rule a request breaks: item count, then item fields.
    Unknown suppliers and products are not errors."""
    items = F.col("items")
    bad_count = items.isNull() | (F.size(items) < MIN_ORDER_ITEMS) | (F.size(items) > MAX_ORDER_ITEMS)
    bad_item = F.exists(
        items,
        lambda x: x.isNull()
        | x["product_id"].isNull()
        | F.coalesce(x["quantity"] < 1, F.lit(True))
        | F.coalesce(x["unit_price"] < F.lit(MIN_UNIT_PRICE).cast(MONEY), F.lit(True)),
    )
    return first_reason((bad_count, "bad_item_count"), (bad_item, "bad_item"))


def validate_order_requests(requests: DataFrame) -> DataFrame:
    return requests.select("seq", order_rules().alias("reason"))


def resolve_order_names(requests: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Requests that name their supplier (``supplier_name``) and products
    (``product_name`` in ``items``), with the ids that order creation takes.

    A name stands for the lowest id carrying exactly that name. An unknown
    supplier becomes NULL, which orders allow; an unknown product becomes
    NULL too, and the order rules then reject the request.
    """
    headers = resolve_names(
        requests.select("seq", "requested_at", "items", F.col("supplier_name").alias("name")),
        suppliers,
        "supplier_id",
    )
    named = requests.select("seq", F.posexplode("items").alias("position", "item")).select(
        "seq", "position", F.col("item.product_name").alias("name"), "item.quantity", "item.unit_price"
    )
    item = F.struct("product_id", F.col("quantity").cast("bigint").alias("quantity"), F.col("unit_price").cast(MONEY).alias("unit_price"))
    lists = (
        resolve_names(named, products, "product_id")
        .groupBy("seq")
        .agg(F.sort_array(F.collect_list(F.struct("position", item.alias("item")))).alias("placed"))
        .select("seq", F.col("placed.item").alias("resolved"))
    )
    none = F.array().cast(f"array<struct<product_id:bigint,quantity:bigint,unit_price:{MONEY}>>")
    return headers.join(lists, "seq", "left").select(
        "seq",
        "supplier_id",
        "requested_at",
        F.when(F.col("items").isNotNull(), F.coalesce("resolved", none)).alias("items"),
    )


def order_total(items: str | Column = "items") -> Column:
    """Exact sum of quantity * unit_price over items; NULL factors add
    nothing, and an empty or NULL list gives 0."""
    col = F.col(items) if isinstance(items, str) else items
    zero = F.lit(0).cast(_WIDE)
    total = F.aggregate(
        F.coalesce(col, F.array().cast("array<struct<product_id:bigint,quantity:bigint,unit_price:decimal(18,4)>>")),
        zero,
        lambda acc, x: (acc + F.coalesce((x["quantity"] * x["unit_price"]).cast(_WIDE), zero)).cast(_WIDE),
    )
    return total.cast(MONEY)


def po_number(requested_at: Column, order_id: Column) -> Column:
    """The request time is written as its clock reads; ``date_format`` would
    move it where the session's time zone skips an hour."""
    clock = F.translate(F.substring(requested_at.cast("string"), 1, 19), " -:", "-")
    return F.concat(F.lit("PO-"), clock, F.lit("-"), order_id.cast("string"))


def _headers(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "seq",
        "id",
        "supplier_id",
        po_number(F.col("requested_at"), F.col("id")).alias("po_number"),
        F.to_date("requested_at").alias("order_date"),
        order_total("items").alias("total_amount"),
        F.lit("pending").alias("status"),
        F.lit("normal").alias("priority"),
    )


def build_po_headers(requests: DataFrame, start: int | DataFrame = 1) -> DataFrame:
    """A numbered, priced header for every request, without validation:
    id = start + number of requests with a smaller seq."""
    numbered = assign_ids(requests, ["seq"], start)
    return _headers(numbered).select(
        "seq", "id", "supplier_id", "po_number", "order_date", "total_amount", "status", "priority"
    )


def build_po_lines(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """One priced line per item of each request, with its header's id and
    1-based position; repeated products stay separate lines."""
    exploded = requests.select("seq", F.posexplode("items").alias("pos", "item"))
    return exploded.join(headers.select("seq", F.col("id").alias("po_id")), "seq").select(
        "po_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity_ordered"),
        F.col("item.unit_price").alias("unit_price"),
        (F.col("item.quantity") * F.col("item.unit_price")).cast(MONEY).alias("total_price"),
        F.lit(None).cast("bigint").alias("quantity_received"),
        "seq",
    )


def order_outcome(
    requests: DataFrame, orders: DataFrame, start: int | None = None, known_supplier: bool = False
) -> DataFrame:
    """One row per request ``(seq, id, po_number, supplier_id, order_date,
    total_amount, status, priority, reject_reason)``: the order-form rules,
    then ids after the largest stored order id in seq order. All but seq,
    supplier_id and reject_reason are NULL when rejected.

    ``known_supplier`` also rejects requests without a supplier id.
    """
    rules = order_rules()
    if known_supplier:
        rules = F.coalesce(rules, first_reason((F.col("supplier_id").isNull(), "unknown_supplier")))
    checked = requests.withColumn("reject_reason", rules)
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    numbered = assign_ids(accepted, ["seq"], start_after_max(orders) if start is None else start)
    headers = _headers(numbered).drop("supplier_id")
    return (
        checked.select("seq", "supplier_id", "reject_reason")
        .join(headers, "seq", "left")
        .select(
            "seq", "id", "po_number", "supplier_id", "order_date", "total_amount", "status",
            "priority", "reject_reason",
        )
    )


def order_headers(requests: DataFrame, outcome: DataFrame) -> DataFrame:
    """Accepted orders shaped as ``purchase_orders``, created at the
    request time."""
    accepted = outcome.where(F.col("id").isNotNull()).drop("supplier_id")
    return accepted.join(requests.select("seq", "supplier_id", "requested_at"), "seq").select(
        "id",
        "po_number",
        "supplier_id",
        "order_date",
        F.lit(None).cast("date").alias("expected_delivery"),
        F.lit(None).cast("date").alias("actual_delivery"),
        "status",
        "total_amount",
        F.lit(None).cast("string").alias("notes"),
        "priority",
        F.col("requested_at").alias("created_at"),
    )


def order_lines(
    requests: DataFrame, outcome: DataFrame, items: DataFrame, start: int | None = None
) -> DataFrame:
    """Lines of accepted orders shaped as ``purchase_order_items``, ids
    after the largest stored line id in (seq, position) order."""
    headers = outcome.where(F.col("id").isNotNull()).select("seq", "id")
    accepted = requests.join(headers.select("seq"), "seq", "left_semi")
    raw = build_po_lines(accepted, headers)
    first = start_after_max(items) if start is None else start
    return assign_ids(raw, ["seq", "position"], first).select(
        "id",
        "po_id",
        "product_id",
        "quantity_ordered",
        "quantity_received",
        "unit_price",
        "total_price",
        F.lit(None).cast("string").alias("notes"),
    )


def create_purchase_orders(
    requests: DataFrame, orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(outcome, headers, lines)`` of an order-creation run."""
    outcome = order_outcome(requests, orders)
    return outcome, order_headers(requests, outcome), order_lines(requests, outcome, items)


def po_listing(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders with their supplier's name, newest ``created_at`` first (NULL
    last), ties by id descending; orders of unknown suppliers drop out."""
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier"))
    return (
        orders.join(names, "supplier_id", "inner")
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
        .select("id", "po_number", "supplier", "order_date", "status", "total_amount")
    )


def orders_unknown_supplier(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders whose supplier id is NULL or names no supplier."""
    ids = suppliers.select(F.col("id").alias("supplier_id"))
    return orders.join(ids, "supplier_id", "left_anti").select(
        "id", "po_number", "supplier_id", "order_date", "total_amount"
    )


def po_total_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from the sum of their
    lines (quantity * unit price, NULL terms skipped, 0 without lines)."""
    lines = items.groupBy("po_id").agg(
        F.sum(F.col("quantity_ordered") * F.col("unit_price")).alias("lines_total"),
        F.count("*").alias("line_count"),
    )
    joined = orders.select("id", "po_number", "total_amount").join(
        lines.withColumnRenamed("po_id", "id"), "id", "left"
    )
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0)).cast(MONEY)
    return joined.select(
        "id",
        "po_number",
        "total_amount",
        lines_total.alias("lines_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    ).where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))


def supplier_delivery_performance(orders: DataFrame, items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier with a delivered order (one that has an ``actual_delivery``):
    how many were delivered and how many of them late, the mean days from order
    to delivery beside the promised ones, and the units ordered and received.

    Lines are summed per order first, so an order counts once however many it
    has, and a supplier of very many orders is summed before any shuffle by
    supplier. Orders of unknown suppliers are left out.
    """
    lines = items.groupBy(F.col("po_id").alias("id")).agg(
        F.sum("quantity_ordered").alias("ordered"), F.sum("quantity_received").alias("received")
    )
    delivered = orders.where("actual_delivery IS NOT NULL AND supplier_id IS NOT NULL").select(
        "id", "supplier_id", "order_date", "expected_delivery", "actual_delivery"
    )
    total = lambda units: F.coalesce(F.sum(units), F.lit(0)).cast("bigint")
    per_supplier = delivered.join(lines, "id", "left").groupBy("supplier_id").agg(
        F.count("*").alias("delivered_orders"),
        F.count_if(F.col("actual_delivery") > F.col("expected_delivery")).alias("late_orders"),
        F.avg(F.datediff("actual_delivery", "order_date")).alias("mean_lead_days"),
        total("ordered").alias("units_ordered"),
        total("received").alias("units_received"),
    )
    directory = suppliers.select(F.col("id").alias("supplier_id"), "name", F.col("lead_time_days").alias("promised_lead_days"))
    return per_supplier.join(directory, "supplier_id").select(
        "supplier_id", "name", "delivered_orders", "late_orders", "mean_lead_days", "promised_lead_days",
        "units_ordered", "units_received",
    )


OPEN_STATUSES = ("pending", "approved", "shipped")


def supplier_order_summary(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: orders placed, orders still open (pending, approved or
    shipped), orders received, their summed total (NULL totals skipped) and
    the latest order date. Suppliers without orders show zeros; orders of
    unknown suppliers are left out."""
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False))).alias("open_orders"),
        F.count_if(F.coalesce(F.col("status") == "received", F.lit(False))).alias("received_orders"),
        F.sum("total_amount").alias("ordered_amount"),
        F.max("order_date").alias("last_order_date"),
    )
    directory = suppliers.select(F.col("id").alias("supplier_id"), "name")
    return directory.join(per_supplier, "supplier_id", "left").select(
        "supplier_id",
        "name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce("received_orders", F.lit(0)).cast("bigint").alias("received_orders"),
        F.coalesce("ordered_amount", F.lit(0)).cast(MONEY).alias("ordered_amount"),
        "last_order_date",
    )
