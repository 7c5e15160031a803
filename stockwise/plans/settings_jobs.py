"""Settings actions: clear the alert log, delete business data, back up.

The stored tables of a data folder are never changed: the purge jobs work
on a warehouse that extends the folder, and emptying a table starts a new,
empty generation of it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import maintenance
from stockwise.sources import Warehouse, new_run_dir, open_run


def database_backup(spark: SparkSession, source: str | Warehouse, dest_dir: str | None = None) -> DataFrame:
    dest = dest_dir or f"{new_run_dir(spark, 'backup')}/tables"
    return maintenance.snapshot_tables(spark, source, dest)


def clear_alerts(spark: SparkSession, source: str | Warehouse, run_dir: str | None = None) -> DataFrame:
    run = open_run(spark, source, "clear-alerts", run_dir)
    return maintenance.purge_tables(spark, run.warehouse, "alerts", run.load_id)


def delete_business_data(spark: SparkSession, source: str | Warehouse, run_dir: str | None = None) -> DataFrame:
    run = open_run(spark, source, "delete-business-data", run_dir)
    return maintenance.purge_tables(spark, run.warehouse, "business", run.load_id)
