"""Streaming loads: feed rows arrive over time and are loaded as they come.

Each micro-batch runs the bulk load on its rows, with every row accepted
by earlier micro-batches already stored. Feed rows arrive in ascending
``seq``, so the combined outcome equals one bulk load of the whole feed,
for any split into micro-batches. Accepted rows are appended as one load
per batch id and the outcome is stored per batch id; replaying a batch
after a restart replaces both instead of appending twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.plans.intake_jobs import load_account_feed, load_batch_feed, load_product_feed
from stockwise.plans.purchasing_jobs import create_orders
from stockwise.schemas import DEFAULT_NOW
from stockwise.sources import Warehouse, open_run, stream_source_path
from stockwise.operators.ids import start_after_max
from stockwise.sources.store import complete_attempts
from stockwise.streaming.common import batch_folder, read_batch, read_stream, run_available, write_batch

Loader = Callable[[SparkSession, DataFrame, Warehouse, str, str, tuple[int, ...]], list[DataFrame]]


def stream_load(
    spark: SparkSession,
    feed_stream: DataFrame,
    warehouse: Warehouse,
    loader: Loader,
    label: str,
    out_dir: str,
    id_tables: tuple[str, ...],
    outcome_subdir: str | None = None,
) -> DataFrame:
    """Load a feed stream micro-batch by micro-batch; returns all outcomes.

    ``id_tables`` are the stored tables whose numbering the loader
    continues; the loader returns, in the same order, the DataFrames holding
    the ids it assigned. The stored maximum ids are read when the stream
    starts or restarts, as other jobs may have written meanwhile; every
    trigger then takes its first ids from the previous trigger's record
    instead of rescanning the stored id columns. The loader writes its outcome into the batch's result folder,
    or into ``outcome_subdir`` below it when it also writes other results.
    """
    results_dir = f"{out_dir}/results"
    next_dir = f"{out_dir}/next_ids"
    names = [f"n{i}" for i in range(len(id_tables))]
    schema = ", ".join(f"{n} bigint" for n in names)
    firsts = _first_ids(spark, warehouse, id_tables, names).first()

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(spark, next_dir, schema, batch_id - 1)
        known = before.first() if before is not None else firsts
        starts = tuple(max(pair) for pair in zip(known, firsts))
        assigned = loader(
            spark, batch, warehouse, f"{label}-{batch_id}", batch_folder(results_dir, batch_id), starts
        )
        nexts = [
            df.agg(F.greatest(F.coalesce(F.max("id") + 1, F.lit(start)), F.lit(start)).alias(n))
            for df, start, n in zip(assigned, starts, names)
        ]
        record = nexts[0]
        for other in nexts[1:]:
            record = record.crossJoin(other)
        write_batch(record, next_dir, batch_id)

    run_available(feed_stream, handle, f"{out_dir}/checkpoint")
    paths = sorted(
        path
        for unit, path in complete_attempts(spark, results_dir).items()
        if outcome_subdir is None or unit.endswith(f"/{outcome_subdir}")
    )
    if not paths:
        return spark.createDataFrame([], "seq bigint, reject_reason string")
    return spark.read.parquet(*paths)


def _first_ids(
    spark: SparkSession, warehouse: Warehouse, tables: tuple[str, ...], names: list[str]
) -> DataFrame:
    parts = [
        start_after_max(warehouse.read(spark, table)).toDF(name) for table, name in zip(tables, names)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out


def batch_intake_stream(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run, load_id, warehouse = open_run(spark, source, "batch-intake-stream", run_dir)
    feed = read_stream(spark, stream_source_path(source, "batch_feed"), "batch_feed")
    out = stream_load(
        spark, feed, warehouse,
        lambda s, b, w, load, result, starts: [load_batch_feed(s, b, w, load, result, now, starts[0])],
        load_id, run, ("inventory_batches",),
    )
    return out.select("seq", "id", "batch_number", "expiry_date", "reject_reason")


def product_intake_stream(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run, load_id, warehouse = open_run(spark, source, "product-intake-stream", run_dir)
    feed = read_stream(spark, stream_source_path(source, "product_feed"), "product_feed")
    out = stream_load(
        spark, feed, warehouse,
        lambda s, b, w, load, result, starts: [load_product_feed(s, b, w, load, result, now, starts[0])],
        load_id, run, ("products",),
    )
    return out.select("seq", "id", "sku", "barcode", "reject_reason")


def account_load_stream(
    spark: SparkSession, source: str | Warehouse, now: dt.datetime = DEFAULT_NOW, run_dir: str | None = None
) -> DataFrame:
    run, load_id, warehouse = open_run(spark, source, "account-load-stream", run_dir)
    feed = read_stream(spark, stream_source_path(source, "account_feed"), "account_feed")
    out = stream_load(
        spark, feed, warehouse,
        lambda s, b, w, load, result, starts: [load_account_feed(s, b, w, load, result, now, starts[0])],
        load_id, run, ("users",),
    )
    return out.select("seq", "id", "username", "password", "role", "created_at", "reject_reason")


def order_intake_stream(
    spark: SparkSession, source: str | Warehouse, run_dir: str | None = None
) -> DataFrame:
    run, load_id, warehouse = open_run(spark, source, "order-intake-stream", run_dir)
    feed = read_stream(spark, stream_source_path(source, "order_requests"), "order_requests")
    out = stream_load(
        spark, feed, warehouse,
        lambda s, b, w, load, result, starts: list(create_orders(s, b, w, load, result, starts)),
        load_id, run, ("purchase_orders", "purchase_order_items"), outcome_subdir="outcome",
    )
    return out.select(
        "seq", "id", "po_number", "supplier_id", "order_date", "total_amount", "status", "priority",
        "reject_reason",
    )
