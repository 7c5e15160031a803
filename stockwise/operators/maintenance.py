"""Settings actions: row counts, emptying tables, and full backups.

Counts of all tables are one Spark job: each table contributes a one-row
aggregate and the rows are unioned, so only seven numbers reach the
driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.schemas import BUSINESS_TABLES, STORED_TABLES
from stockwise.sources.store import Warehouse
from stockwise.sources.tables import read_table, table_path

PURGE_SCOPES = {
    "alerts": ("alerts",),
    "business": BUSINESS_TABLES,
}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, in the given order."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(i).alias("ord"), "row_count"
        )
        for i, (name, df) in enumerate(tables.items())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("ord").drop("ord")


def purge_tables(
    spark: SparkSession, warehouse: Warehouse, scope: str, purge_id: str | None = None
) -> DataFrame:
    """Empty the tables of a scope: ``alerts`` (the alert log) or
    ``business`` (the six business tables; accounts and stock movements
    survive). Returns ``(table_name, rows_before, rows_after)`` for the
    seven stored tables.

    Emptying starts a new generation of each table, so no stored file is
    deleted. Each purge has an id of its own; to repeat one after a failure,
    without emptying what has arrived since, give it the same ``purge_id``.
    """
    purge_id = purge_id or f"purge-{uuid.uuid4().hex}"
    targets = PURGE_SCOPES[scope]
    before = {
        r["table_name"]: r["row_count"]
        for r in table_counts({t: warehouse.read(spark, t) for t in STORED_TABLES}).collect()
    }
    for table in targets:
        warehouse.empty(spark, table, purge_id)
    after = table_counts({t: warehouse.read(spark, t) for t in STORED_TABLES})
    rows_before = spark.createDataFrame(
        [(t, before[t], i) for i, t in enumerate(STORED_TABLES)],
        "table_name string, rows_before bigint, ord int",
    )
    return (
        rows_before.join(after.withColumnRenamed("row_count", "rows_after"), "table_name")
        .orderBy("ord")
        .select("table_name", "rows_before", "rows_after")
    )


def snapshot_tables(
    spark: SparkSession, source: str | Warehouse, dest_dir: str, tables: tuple[str, ...] = STORED_TABLES
) -> DataFrame:
    """Copy every table into ``dest_dir`` (which must be new) and return
    ``(table_name, row_count)`` counted from the copy."""
    for table in tables:
        read_table(spark, source, table).write.mode("errorifexists").parquet(
            table_path(dest_dir, table)
        )
    return table_counts({t: read_table(spark, dest_dir, t) for t in tables})
