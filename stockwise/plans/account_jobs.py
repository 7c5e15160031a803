"""Account jobs: registry normalization and sync, sign-up loads, roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators import accounts
from stockwise.sources import Warehouse, new_run_dir, read_feed, read_table


def account_registry_normalize(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return accounts.normalize_accounts(read_feed(spark, source, "account_docs"))


def save_registry(registry: DataFrame, out_dir: str) -> DataFrame:
    """Write the registry as JSON Lines into a new folder and read it back."""
    registry.write.mode("errorifexists").json(out_dir)
    return registry.sparkSession.read.schema(registry.schema).json(out_dir)


def account_registry_sync(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    merged = accounts.upsert_accounts(
        read_feed(spark, source, "account_docs"), read_feed(spark, source, "account_feed")
    )
    out = out_dir or f"{new_run_dir(spark, 'account-registry')}/registry"
    return save_registry(merged, out)


def account_roles(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return accounts.account_roles(
        read_feed(spark, source, "account_docs"),
        read_table(spark, source, "users"),
        read_feed(spark, source, "account_feed"),
    )
