"""Readers for the stored tables and raw feeds, always with declared schemas.

A data folder holds one Parquet file (or folder of files) per table,
named ``<table>.parquet``. Wherever a job takes a data folder it also takes a
``Warehouse``, and then reads what other jobs have written there.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from stockwise.schemas import schema_of

if TYPE_CHECKING:
    from stockwise.sources.store import Warehouse


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_folder(source: str | Warehouse) -> str:
    """The folder that feeds arrive in: the data folder itself, or the one
    that a warehouse extends."""
    folder = source if isinstance(source, str) else source.base
    if folder is None:
        raise ValueError("this warehouse extends no data folder, so it has no feeds")
    return folder


def read_table(spark: SparkSession, source: str | Warehouse, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference)."""
    if not isinstance(source, str):
        return source.read(spark, name)
    return spark.read.schema(schema_of(name)).parquet(table_path(source, name))


def read_feed(spark: SparkSession, source: str | Warehouse, name: str) -> DataFrame:
    """Read a raw input feed with its declared schema (no inference)."""
    return read_table(spark, landing_folder(source), name)


def stream_source_path(source: str | Warehouse, name: str) -> str:
    """A path a file stream source can watch for one table.

    Spark's file source lists a folder; the brace glob also lets it watch a
    table stored as a single Parquet file, without matching neighbours.
    """
    return f"{landing_folder(source).rstrip('/')}/{{{name}.parquet}}"
