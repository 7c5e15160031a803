"""Dashboard figures kept current with work proportional to each trigger.

A trigger sums its arriving batches per product, as the batch figures do, and
adds the sums to those stored for the products that it touches. Sums are made
before any shuffle, so a product with a large share of the arriving batches is
spread over all tasks. The figures themselves are summed over products when they
are read. Everything is made of Spark's own functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.stock import per_product_figures, summed_kpis
from stockwise.schemas import DEFAULT_AS_OF, EXPIRY_WINDOW_DAYS
from stockwise.sources import Warehouse, open_run, read_table, stream_source_path
from stockwise.streaming.common import ChangeLog, read_stream, run_available

_TOTALS = ("value", "stock", "active_batches", "expiring")
TOTALS_DDL = "product_id bigint, value decimal(38,4), stock bigint, active_batches bigint, expiring bigint"


def _sum(a: Column, b: Column) -> Column:
    """The sum of two totals; NULL only if both are, like a total of nothing."""
    return F.coalesce(a + b, a, b)


def add_to_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The new totals of the products that ``arrived`` has, each with the stock
    and active batches that were stored before it (``old_stock``, ``old_active``)."""
    old = stored.select("product_id", *[F.col(c).alias(f"old_{c}") for c in _TOTALS]).withColumnRenamed("product_id", "old_id")
    both = arrived.join(old, F.col("product_id").eqNullSafe(F.col("old_id")), "left")
    new = [_sum(F.col(c), F.col(f"old_{c}")).cast(arrived.schema[c].dataType).alias(c) for c in _TOTALS]
    return both.select("product_id", *new, "old_stock", F.col("old_active_batches").alias("old_active"))


def live_figures(
    spark: SparkSession,
    batch_stream: DataFrame,
    products: DataFrame,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = EXPIRY_WINDOW_DAYS,
) -> DataFrame:
    """Run the live figures over everything available; returns the current
    ``(total_value, product_count, low_stock, expiring)`` row."""
    totals = ChangeLog(f"{out_dir}/totals", TOTALS_DDL, "product_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = per_product_figures(batch, as_of, days)
        totals.write(add_to_totals(totals.latest(spark, batch_id), arrived).drop("old_stock", "old_active"), batch_id)

    run_available(batch_stream, handle, f"{out_dir}/checkpoint")
    return current_figures(spark, products, out_dir)


def current_figures(spark: SparkSession, products: DataFrame, out_dir: str) -> DataFrame:
    """The figures as of the last trigger of the stream that writes to ``out_dir``."""
    return summed_kpis(products, ChangeLog(f"{out_dir}/totals", TOTALS_DDL, "product_id").latest(spark))


def kpi_stream(
    spark: SparkSession, source: str | Warehouse, as_of: dt.date = DEFAULT_AS_OF, run_dir: str | None = None
) -> DataFrame:
    run = open_run(spark, source, "kpi-stream", run_dir).folder
    batches = read_stream(spark, stream_source_path(source, "inventory_batches"), "inventory_batches")
    return live_figures(spark, batches, read_table(spark, source, "products"), run, as_of)
